"""Entry points that run the line list and its intermediate steps on a folder of source records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kintrace.dates import STANDARD_DATES, ReportDates
from kintrace.plans import (
    allocations,
    contacts,
    eligibility,
    facilities,
    followup,
    forms,
    line_list,
    people,
)
from kintrace.sources.records import read_records

# The second enrolment quarter of 2024, followed up for one more quarter.
PAST_QUARTER = ReportDates(
    start=date(2024, 3, 21),
    cutoff=date(2024, 6, 20),
    monitoring=date(2024, 9, 20),
    as_of=date(2024, 9, 30),
)


def contact_line_list(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return the contacts of enrolled index patients who are eligible for a test offer, with follow-up to date."""
    return line_list.contact_line_list(read_records(spark, folder), dates)


def line_list_past_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line list for a past quarter, with separate dates for enrolment, follow-up and ages."""
    return contact_line_list(spark, folder, PAST_QUARTER)


def facility_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each facility's default location and district."""
    records = read_records(spark, folder)
    return facilities.build_facility_lookup(records.facility, records.org_units)


def index_cases(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each index patient's latest index-testing form."""
    return forms.index_cases(read_records(spark, folder), dates.cutoff).drop(
        "gender", "birthdate"
    )


def index_form_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return all index-testing forms, pivoted into typed columns."""
    return forms.index_form_pivot(read_records(spark, folder))


def latest_encounters(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each patient's latest encounter of each type, including ties."""
    return forms.get_latest_encounters(
        read_records(spark, folder).encounter, dates.cutoff
    )


def index_contacts(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return the partners, parents and children of index patients."""
    return contacts.get_index_contacts(read_records(spark, folder), dates.cutoff)


def baseline_tests(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each person's last test result before the reporting window."""
    return followup.get_baseline_tests(read_records(spark, folder).obs, dates)


def followup_tests(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each person's latest test result if it is newer than their baseline."""
    return followup.get_followup_tests(read_records(spark, folder).obs, dates)


def followup_snapshot(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each person's latest offer, acceptance, card number, referral and treatment start."""
    return followup.followup_snapshot(read_records(spark, folder).obs, dates)


def latest_not_found(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return the latest not-found reason for each person."""
    return followup.latest_not_found(read_records(spark, folder).obs, dates)


def worker_allocations(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each patient's latest field worker allocation."""
    return allocations.get_worker_allocations(read_records(spark, folder), dates)


def not_found_reasons(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each contact's not-found reasons recorded since their index patient was allocated."""
    return line_list.get_not_found_reasons(read_records(spark, folder), dates)


def person_details(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return each person's age, current name, card number, address and phone."""
    return people.get_person_details(read_records(spark, folder), dates.as_of)


def eligible_pairs(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return the index patient and contact pairs that qualify for a test offer."""
    return eligibility.get_eligible_pairs(read_records(spark, folder), dates)
