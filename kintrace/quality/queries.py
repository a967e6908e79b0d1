"""Entry points that run the data quality checks on a folder of source records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from kintrace.dates import STANDARD_DATES, ReportDates
from kintrace.plans.queries import contact_line_list
from kintrace.plans.report import build_report_rows
from kintrace.quality import integrity, observations, omissions, report_checks
from kintrace.sources.records import read_records
from kintrace.storage.workspace import scratch_folder


def obs_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per quarantined observation and violated rule. Valid rows are written to a clean table."""
    result = observations.validate_obs(
        read_records(spark, folder), f"{scratch_folder(spark, 'checked')}/obs"
    )
    return result.quarantine.select(
        "us", "obs_id", explode("rules").alias("rule"), "concept_id"
    )


def same_day_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return people with conflicting answers to the same question on the same day."""
    return observations.same_day_conflicts(read_records(spark, folder).obs)


def resubmitted_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate forms resubmitted under a new id, each with the id of its original."""
    return observations.resubmitted_forms(read_records(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count records that reference a person, encounter or parent observation missing from their facility."""
    return integrity.orphan_references(read_records(spark, folder))


def obs_group_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve nested observations to their root, flagging those with a voided or missing ancestor."""
    return integrity.resolve_obs_group_roots(read_records(spark, folder).obs)


def report_width_violations(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Find report values that exceed the destination table's declared column widths."""
    return report_checks.find_width_violations(
        build_report_rows(read_records(spark, folder), dates)
    )


def cascade_inconsistencies(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Find line list rows with inconsistent follow-up steps."""
    return report_checks.cascade_inconsistencies(
        contact_line_list(spark, folder, dates)
    )


def chart_audit_sample(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return a deterministic 5% sample of the line list, stratified by facility and test outcome."""
    return report_checks.chart_audit_sample(contact_line_list(spark, folder, dates))


def untraced_enrolments(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return enrolled patients who do not qualify as index patients, with the reason. Their contacts are not traced."""
    return omissions.untraced_enrolments(read_records(spark, folder), dates)


def unknown_worker_ids(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return mistyped worker ids that leave patients unallocated in the report, with a suggested correction."""
    return omissions.unknown_worker_ids(read_records(spark, folder), dates)


def locator_gaps(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return enrolled index patients whose card number, address or phone should be collected at the next visit."""
    return omissions.locator_gaps(read_records(spark, folder), dates)


def unlisted_contacts(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return contacts excluded from the line list, with the exclusion reason."""
    return omissions.unlisted_contacts(read_records(spark, folder), dates)


def listed_known_positives(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return contacts listed for a test despite an earlier positive result."""
    obs = read_records(spark, folder).obs
    return omissions.listed_known_positives(
        contact_line_list(spark, folder, dates), obs, dates
    )


def undecided_family_contacts(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return excluded parents and children where an age is unknown or exactly 15, for clinician review."""
    return omissions.undecided_family_contacts(read_records(spark, folder), dates)
