"""Streaming job entry points. Each processes all available observations in a folder into a temporary target."""

from pyspark.sql import DataFrame, SparkSession

from kintrace.dates import STANDARD_DATES, ReportDates
from kintrace.sources.records import read_records, table_path
from kintrace.storage.workspace import scratch_folder
from kintrace.streaming import caseloads, episodes, followup, line_list, tracing
from kintrace.streaming.runner import Target, read_obs_stream


def _read_obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_obs_stream(spark, table_path(folder, "obs"))


def _target(spark: SparkSession) -> Target:
    return Target(scratch_folder(spark, "stream"))


def stream_contact_line_list(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Update the line list incrementally as observations arrive."""
    return line_list.keep_line_list(
        _read_obs(spark, folder), read_records(spark, folder), dates, _target(spark)
    )


def stream_followup_snapshot(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each person's latest offer, acceptance, card number, referral and treatment start."""
    return followup.keep_followup_snapshot(
        _read_obs(spark, folder), dates, _target(spark)
    )


def stream_daily_test_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tests and positive results per facility and day, updating past days as late data arrives."""
    return tracing.keep_daily_test_counts(_read_obs(spark, folder), _target(spark))


def stream_distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate tracing answers, which devices may resend under new IDs."""
    return tracing.keep_distinct_answers(_read_obs(spark, folder), _target(spark))


def stream_positive_contact_alerts(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Emit one alert per contact who is recorded as positive and linked to an enrolled patient."""
    records = read_records(spark, folder)
    return followup.keep_positive_contact_alerts(
        _read_obs(spark, folder), records, dates, _target(spark)
    )


def stream_acceptance_to_test(spark: SparkSession, folder: str) -> DataFrame:
    """Match each accepted test offer to the first result within two weeks, if any."""
    return tracing.keep_acceptance_outcomes(_read_obs(spark, folder), _target(spark))


def stream_tracing_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each person's tracing visits into episodes."""
    return episodes.keep_tracing_episodes(_read_obs(spark, folder), _target(spark))


def stream_worker_caseloads(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients allocated to each worker."""
    return caseloads.keep_worker_caseloads(_read_obs(spark, folder), _target(spark))
