"""Restatement of a closed period's metrics due to late-arriving and voided records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from kintrace.dates import ReportDates
from kintrace.functions import outcomes
from kintrace.functions.calendar import in_date_range
from kintrace.functions.observations import is_active_as_of
from kintrace.plans.line_list import contact_line_list
from kintrace.sources.records import Records


def get_records_as_of(records: Records, as_of_date: date) -> Records:
    """Return a point-in-time snapshot of encounters and observations at the end of `as_of_date`.

    Only observations have a void timestamp, so a currently voided encounter is also voided in the snapshot.
    """
    return records.replacing(
        obs=records.obs.where(is_active_as_of(as_of_date)).withColumn("voided", lit(0)),
        encounter=records.encounter.where(
            in_date_range("date_created", last=as_of_date)
        ),
    )


def period_restatement(records: Records, dates: ReportDates) -> DataFrame:
    """Compare each facility's contact, tested and positive counts as of the monitoring date with current data."""
    metrics = records.facility.select("us")
    for suffix, snapshot in (
        ("then", get_records_as_of(records, dates.monitoring)),
        ("now", records),
    ):
        counts = (
            contact_line_list(snapshot, dates)
            .groupBy("us")
            .agg(count("*"), *outcomes.result_counts())
        )
        metric_cols = [
            f"{metric}_{suffix}" for metric in ("contacts", "tested", "positive")
        ]
        metrics = metrics.join(counts.toDF("us", *metric_cols), "us", "left")
    return metrics.fillna(0)
