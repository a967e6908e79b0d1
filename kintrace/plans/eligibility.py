"""Determine which contacts of each index patient are eligible for a test."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kintrace import codes
from kintrace.dates import ReportDates
from kintrace.functions.calendar import age_in_years, day_of, in_date_range
from kintrace.operators.joins import skew_join
from kintrace.plans.contacts import LINK_COLUMNS, join_links
from kintrace.plans.followup import get_baseline_tests
from kintrace.plans.forms import index_cases
from kintrace.plans.people import get_demographics
from kintrace.schemas import CONTACT_KEY, PATIENT_KEY, PERSON_KEY
from kintrace.sources.records import Records

CONTACT_COLUMN_MAPPING = {
    "person_id": "conviventePersonId",
    "age": "personContactAge",
    "gender": "personContactGender",
}


class EligibilityRule(NamedTuple):
    """The predicates of one rule. Only `link` depends on the index patient; the others depend only on the contact."""

    link: Column
    needs_test: Column
    contact_age: Column


def rules() -> dict[str, EligibilityRule]:
    """Return the eligibility rules by contact type.

    Partners are tested unless known to be positive; parents and children only if their status is unknown.
    Both age bounds are exclusive, so someone aged exactly 15 is neither a child nor an adult.
    """
    link_type = col("relationship")
    baseline_result = col("hivTestResultId")
    index_age = col("personIndexAge")
    contact_age = col("personContactAge")
    is_family = link_type.isin(*codes.FAMILY_LINKS)
    status_unknown = baseline_result.isNull() | (baseline_result == codes.UNKNOWN)
    return {
        "partner": EligibilityRule(
            link=link_type == codes.PARTNER_LINK,
            needs_test=status_unknown | (baseline_result == codes.NEGATIVE),
            contact_age=lit(True),
        ),
        "parent": EligibilityRule(
            link=is_family & (index_age < codes.ADULT_AGE),
            needs_test=status_unknown,
            contact_age=contact_age > codes.ADULT_AGE,
        ),
        "child": EligibilityRule(
            link=is_family & (index_age > codes.ADULT_AGE),
            needs_test=status_unknown,
            contact_age=contact_age.isNull() | (contact_age < codes.ADULT_AGE),
        ),
    }


def qualifies() -> Column:
    """Return whether a patient-contact pair satisfies any eligibility rule."""
    return reduce(
        or_,
        (rule.link & rule.needs_test & rule.contact_age for rule in rules().values()),
    )


def needs_test() -> Column:
    """Return whether the contact's baseline result requires a test for this link type, regardless of age."""
    rules_by_name = rules()
    partner_rule = rules_by_name["partner"]
    family_rule = rules_by_name["child"]
    return when(partner_rule.link, partner_rule.needs_test).otherwise(
        family_rule.needs_test
    )


def get_enrolments(cohort_member: DataFrame, dates: ReportDates) -> DataFrame:
    """Return each patient's first enrolment date in the tracing cohort from the start date through the cutoff."""
    in_cohort = col("cohort_id") == codes.TRACING_COHORT
    return (
        cohort_member.where(
            in_cohort & in_date_range("date_created", dates.start, dates.cutoff)
        )
        .groupBy(PATIENT_KEY)
        .agg(F.min(day_of("date_created")).alias("enrolled_on"))
    )


def index_patients(records: Records, dates: ReportDates) -> DataFrame:
    """Return `index_cases` with the report's age and gender columns, and `enrolled_on` (null if not enrolled)."""
    return (
        index_cases(records, dates.cutoff)
        .join(get_enrolments(records.cohort_member, dates), PATIENT_KEY, "left")
        .withColumn("personIndexAge", age_in_years("birthdate", dates.as_of))
        .withColumnRenamed("gender", "personIndexGender")
    )


def get_enrolled_cases(records: Records, dates: ReportDates) -> DataFrame:
    """Return the `index_patients` who are enrolled in the tracing cohort."""
    return index_patients(records, dates).where(col("enrolled_on").isNotNull())


def assess_link_eligibility(
    patients: DataFrame, records: Records, dates: ReportDates
) -> DataFrame:
    """Return the links of index `patients`, flagging whether the contact is `registered` and the pair `qualifies`."""
    contacts = (
        get_demographics(records.person, dates.as_of)
        .join(get_baseline_tests(records.obs, dates), PERSON_KEY, "left")
        .withColumn("registered", lit(True))
        .withColumnsRenamed(CONTACT_COLUMN_MAPPING)
    )
    is_registered = col("registered").isNotNull()
    return skew_join(
        join_links(patients, records), contacts, CONTACT_KEY, "left"
    ).withColumns(
        {
            "registered": is_registered,
            "qualifies": is_registered & qualifies().eqNullSafe(True),
        }
    )


def get_eligible_pairs(records: Records, dates: ReportDates) -> DataFrame:
    """Return the distinct links from enrolled index patients to registered contacts that satisfy a rule."""
    return (
        assess_link_eligibility(get_enrolled_cases(records, dates), records, dates)
        .where("qualifies")
        .select(*LINK_COLUMNS, "hivTestResultId", "personIndexAge", "personContactAge")
        .distinct()
    )
