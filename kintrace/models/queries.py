"""Query entry points that fit each model to a folder of records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kintrace.analytics.workers import caseload_counts
from kintrace.dates import STANDARD_DATES, ReportDates
from kintrace.functions.calendar import month_range
from kintrace.models import contact_risk, forecast
from kintrace.models import worker_segments as segmentation
from kintrace.plans.queries import contact_line_list
from kintrace.sources.records import read_records


def positivity_risk_model(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Predict each listed contact's probability of testing positive, so that workers can prioritise visits."""
    return contact_risk.predict_positivity_risk(
        contact_line_list(spark, folder, dates)
    ).contacts


def not_found_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each listed contact's probability of not being found, training on the first three quarters of 2024."""
    scores = contact_risk.predict_not_found_risk(
        contact_line_list(spark, folder),
        trained_through=date(2024, 9, 30),
        settled_through=date(2024, 12, 31),
    )
    return scores.contacts


def worker_segments(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Cluster field workers into four segments by their caseload outcomes, for planning supervision."""
    return segmentation.segment_workers(
        caseload_counts(contact_line_list(spark, folder, dates))
    )


def allocation_forecast(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each facility's forecast and actual patient allocations for the window's last three periods."""
    months = month_range(dates.start, dates.monitoring)[-3:]
    return forecast.forecast_allocations(read_records(spark, folder), months)
