"""Query entry points that compute programme metrics from a directory of records."""

from pyspark.sql import DataFrame, SparkSession

from kintrace.analytics import (
    activity,
    cascade,
    estimates,
    index_patients,
    restatement,
    results,
    workers,
)
from kintrace.dates import STANDARD_DATES, ReportDates
from kintrace.plans.queries import contact_line_list
from kintrace.plans.report import build_report_rows
from kintrace.sources.records import read_records
from kintrace.storage.workspace import scratch_folder


def testing_cascade(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Count contacts at each cascade step (listed, allocated, offered, accepted, tested, positive) at four levels."""
    return cascade.testing_cascade(
        build_report_rows(read_records(spark, folder), dates)
    )


def positivity_by_group(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Aggregate contact test results by relationship type, sex and age band, with all subtotals."""
    return cascade.positivity_by_group(contact_line_list(spark, folder, dates))


def not_found_breakdown(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Count allocated contacts who were not found, by district and reason."""
    return cascade.not_found_breakdown(
        build_report_rows(read_records(spark, folder), dates)
    )


def neighbourhood_hotspots(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return the top five neighbourhoods per district by number of positive contacts."""
    records = read_records(spark, folder)
    return cascade.neighbourhood_hotspots(
        build_report_rows(records, dates), records.person_address
    )


def treatment_linkage(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Report linkage to care for contacts who tested positive."""
    return cascade.treatment_linkage(
        contact_line_list(spark, folder, dates), read_records(spark, folder), dates
    )


def time_to_test_curve(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Compute each facility's Kaplan-Meier curve of time from allocation to test."""
    return cascade.time_to_test_curve(contact_line_list(spark, folder, dates), dates)


def index_case_roster(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """List enrolled index patients with their contact counts."""
    return index_patients.index_case_roster(read_records(spark, folder), dates)


def origin_service_yield(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Count contacts and new positives by originating service and test site."""
    return index_patients.origin_service_yield(read_records(spark, folder), dates)


def eligibility_attrition(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Count the contacts remaining after each eligibility rule, per facility."""
    return index_patients.eligibility_attrition(read_records(spark, folder), dates)


def shared_contacts(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Find contacts named by multiple index patients."""
    return index_patients.shared_contacts(read_records(spark, folder), dates.cutoff)


def worker_caseloads(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Report each field worker's caseload and results, ranked within the facility."""
    return workers.worker_caseloads(contact_line_list(spark, folder, dates))


def overdue_contacts(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return worker queues of contacts untested 30 days after allocation, and write them partitioned by facility."""
    queues = workers.overdue_contacts(
        contact_line_list(spark, folder, dates), dates.monitoring
    )
    workers.write_facility_extracts(
        queues, f"{scratch_folder(spark, 'handouts')}/queues"
    )
    return queues


def allocation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's worker assignments with their validity intervals."""
    return workers.allocation_history(read_records(spark, folder).obs)


def tests_credited_to_workers(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Attribute contact tests to the worker assigned to the index patient on the test date."""
    return workers.tests_credited_to_workers(read_records(spark, folder), dates)


def seroconversions(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Find people who tested negative and later positive."""
    return results.seroconversions(read_records(spark, folder).obs, dates.monitoring)


def partner_retests_due(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Find partners whose last test was negative and is at least 90 days old."""
    return results.partner_retests_due(read_records(spark, folder), dates)


def period_close_backfill(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Count people by test status as of each past period close."""
    return results.period_close_backfill(read_records(spark, folder).obs, dates)


def period_restatement(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Compare each facility's metrics as of the monitoring date with the values restated from current data."""
    return restatement.period_restatement(read_records(spark, folder), dates)


def period_activity_trend(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Count allocated patients per facility and reporting period, including empty periods."""
    return activity.period_activity_trend(read_records(spark, folder), dates)


def facility_entry_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each facility's data entry gaps of five days or more, with the resulting backlog."""
    return activity.facility_entry_gaps(read_records(spark, folder).obs)


def approx_people_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct people seen, using HLL sketches stored per facility and month."""
    summary_table = estimates.people_summaries_table(
        spark, scratch_folder(spark, "summaries")
    )
    summary_table.replace(estimates.people_summaries(read_records(spark, folder).obs))
    return estimates.estimate_distinct_people(summary_table.read())


def approx_entry_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of each facility's data entry delay."""
    return estimates.estimate_entry_delays(read_records(spark, folder).obs)


def approx_heavy_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: catch-all person records and dominant concepts with at least 1% of observations."""
    return estimates.find_heavy_hitters(read_records(spark, folder).obs)
