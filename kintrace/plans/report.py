"""Build the report from the line list: add district and reporting period, and filter to publishable facilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from kintrace.dates import ReportDates
from kintrace.functions.calendar import reporting_period
from kintrace.plans.facilities import count_district_listings, build_facility_lookup
from kintrace.plans.line_list import contact_line_list
from kintrace.sources.records import Records


def is_publishable() -> Column:
    """Return a predicate that is true when the facility matches exactly one org-unit row."""
    return col("district_rows").eqNullSafe(1)


def build_enriched_line_list(records: Records, dates: ReportDates) -> DataFrame:
    """Build the line list with district and reporting period, including facilities that fail `is_publishable`."""
    return (
        contact_line_list(records, dates)
        .join(count_district_listings(records.org_units), "us", "left")
        .withColumn("periodo_alocacao", reporting_period("allocationDate"))
    )


def build_report_rows(records: Records, dates: ReportDates) -> DataFrame:
    """Build the publishable report rows, without `id` and `sync_date`, which are assigned at load time."""
    return (
        build_enriched_line_list(records, dates)
        .where(is_publishable())
        .drop("district_rows")
    )


def build_run_audit(records: Records, line_list: DataFrame) -> DataFrame:
    """Return each facility's status (loaded, empty or failed), failure reason and row counts, with no patient data."""
    rows_found = coalesce("count", lit(0))
    reason = (
        when(col("location_id").isNull(), "no_default_location")
        .when(rows_found == 0, None)
        .when(col("district_rows") == 0, "no_district")
        .when(col("district_rows") > 1, "ambiguous_district")
    )
    status = (
        when(reason.isNotNull(), "failed")
        .when(rows_found == 0, "empty")
        .otherwise("loaded")
    )
    return (
        build_facility_lookup(records.facility, records.org_units)
        .join(line_list.groupBy("us").count(), "us", "left")
        .select(
            "us",
            status.alias("status"),
            reason.alias("reason"),
            rows_found.alias("rows_found"),
            when(status == "loaded", rows_found).otherwise(0).alias("rows_published"),
        )
    )
