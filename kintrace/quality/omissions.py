"""Find records that the report's rules silently exclude or overlook, so that data clerks can correct them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    translate,
    trim,
    when,
)

from kintrace import codes
from kintrace.dates import ReportDates
from kintrace.functions.calendar import in_date_range
from kintrace.functions.observations import obs_day, is_not_voided
from kintrace.functions.text import (
    join_true_names,
    has_text,
    is_valid_card,
    collation_key,
    null_to_empty,
)
from kintrace.operators.joins import skew_join
from kintrace.plans import eligibility
from kintrace.plans.allocations import (
    WORKER_KEY,
    get_window_allocations,
    build_worker_directory,
)
from kintrace.plans.facilities import get_index_form_types
from kintrace.plans.followup import get_first_positives
from kintrace.plans.forms import index_cases
from kintrace.plans.people import add_locators
from kintrace.schemas import CONTACT_KEY, PATIENT_KEY
from kintrace.sources.records import Records


def untraced_enrolments(records: Records, dates: ReportDates) -> DataFrame:
    """Return enrolled patients who do not qualify as index patients, with the reason. Their contacts are not traced."""
    form_types = get_index_form_types(records.facility).withColumnRenamed(
        "location_id", "own_location"
    )
    form_counts = (
        records.encounter.where(
            is_not_voided() & in_date_range("encounter_datetime", last=dates.cutoff)
        )
        .join(form_types, ["us", "encounter_type"])
        .groupBy(PATIENT_KEY)
        .agg(count_if(col("location_id") == col("own_location")).alias("own_forms"))
    )
    reason = (
        when(col("patient_voided").isNull(), "not_a_patient")
        .when(col("patient_voided") != 0, "patient_voided")
        .when(col("own_forms").isNull(), "no_index_form")
        .when(col("own_forms") == 0, "form_at_other_location")
        .otherwise("latest_form_lacks_site")
    )
    return (
        eligibility.get_enrolments(records.cohort_member, dates)
        .join(index_cases(records, dates.cutoff), PATIENT_KEY, "left_anti")
        .join(
            records.person.withColumnRenamed("person_id", "patient_id"),
            PATIENT_KEY,
            "left",
        )
        .join(form_counts, PATIENT_KEY, "left")
        .select("us", "patient_id", "enrolled_on", reason.alias("reason"))
    )


def unknown_worker_ids(records: Records, dates: ReportDates) -> DataFrame:
    """Return worker ids in allocations that match no named account, with a suggested correction."""
    workers = build_worker_directory(records)
    normalized_id = collation_key(trim("system_id")).alias("loose")
    suggestions = workers.groupBy(normalized_id, "us").agg(
        F.min("system_id").alias("probably_meant")
    )
    unmatched_ids = (
        get_window_allocations(records.obs, dates)
        .groupBy(WORKER_KEY)
        .agg(
            count("*").alias("allocations"),
            count_distinct("person_id").alias("patients"),
            F.max(obs_day()).alias("last_used"),
        )
        .join(workers, WORKER_KEY, "left_anti")
    )
    return skew_join(
        unmatched_ids.select("*", normalized_id), suggestions, ["loose", "us"], "left"
    ).select(
        "us", "system_id", "allocations", "patients", "last_used", "probably_meant"
    )


def locator_gaps(records: Records, dates: ReportDates) -> DataFrame:
    """Return enrolled index patients missing a valid card number, address or phone, which workers need for tracing."""
    patients = eligibility.get_enrolled_cases(records, dates).withColumnRenamed(
        "patient_id", "person_id"
    )
    missing_fields = join_true_names(
        {
            "address": ~has_text(translate("address", ";", "")),
            "card": ~is_valid_card(null_to_empty("identifier")),
            "phone": col("phone").isNull(),
        }
    )
    return (
        add_locators(patients, records)
        .select(
            "us",
            col("person_id").alias("patient_id"),
            "enrolled_on",
            missing_fields.alias("missing"),
        )
        .where(col("missing").isNotNull())
    )


def unlisted_contacts(records: Records, dates: ReportDates) -> DataFrame:
    """Return contacts excluded from the line list, with the first eligibility check that their best link fails."""
    failure_conditions = {
        "not_registered": ~col("registered"),
        "index_not_enrolled": col("enrolled_on").isNull(),
        "status_already_known": ~eligibility.needs_test(),
        "ages_do_not_fit": ~col("qualifies"),
    }
    failure_indices = [
        when(condition, i) for i, condition in enumerate(failure_conditions.values())
    ]
    return (
        eligibility.assess_link_eligibility(
            eligibility.index_patients(records, dates), records, dates
        )
        .groupBy(CONTACT_KEY)
        .agg(
            F.max(coalesce(*failure_indices, lit(len(failure_conditions)))).alias(
                "tests_passed"
            )
        )
        .where(col("tests_passed") < len(failure_conditions))
        .select(
            "us",
            "conviventePersonId",
            get(lit(list(failure_conditions)), "tests_passed").alias("reason"),
        )
    )


def listed_known_positives(
    line_list: DataFrame, obs: DataFrame, dates: ReportDates
) -> DataFrame:
    """Return listed contacts who tested positive before the window but whose baseline comes from a later test date."""
    prior_positives = get_first_positives(obs, None, dates.start - timedelta(days=1))
    return line_list.join(
        prior_positives.withColumnRenamed("person_id", "conviventePersonId"),
        CONTACT_KEY,
    ).select(
        "us",
        "conviventePersonId",
        "patient_id",
        "first_positive",
        "hivTestResult",
        "hivTestDate",
    )


def undecided_family_contacts(records: Records, dates: ReportDates) -> DataFrame:
    """Return family contacts who need a test but fail the age rule where an age is unknown or equals the threshold."""
    index_age = col("personIndexAge")
    contact_age = col("personContactAge")
    reason = (
        when(index_age.isNull(), "index_age_unknown")
        .when(index_age == codes.ADULT_AGE, "index_at_age_limit")
        .when(contact_age.isNull(), "contact_age_unknown")
        .when(contact_age == codes.ADULT_AGE, "contact_at_age_limit")
    )
    return (
        eligibility.assess_link_eligibility(
            eligibility.get_enrolled_cases(records, dates), records, dates
        )
        .where(
            col("registered")
            & eligibility.needs_test()
            & ~col("qualifies")
            & reason.isNotNull()
        )
        .select(
            "us",
            "patient_id",
            "conviventePersonId",
            index_age,
            contact_age,
            reason.alias("reason"),
        )
        .distinct()
    )
