"""Build the contact line list: one row per contact eligible for a test offer, with follow-up to date.

The obs table is only scanned and aggregated; its raw rows are never joined on person. Details are left-joined
to one row per person, so Spark can prune the scans and joins for unselected columns.
Large person-level tables are prefiltered at scan time to the people who can appear on the list.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, when

from kintrace import schemas
from kintrace.dates import ReportDates
from kintrace.functions.calendar import descending_time_key
from kintrace.functions.text import null_to_empty
from kintrace.operators.joins import skew_join
from kintrace.plans import allocations, eligibility, followup, people
from kintrace.plans.contacts import get_contact_pairs, join_links, get_traced_links
from kintrace.schemas import CONTACT_KEY, PATIENT_KEY, PERSON_KEY
from kintrace.sources.records import Records

# Index patient columns propagated to each link.
_INDEX_COLUMNS = (
    "data_aceita",
    "data_testagem",
    "local_teste",
    "indexOrigemCi",
    "personIndexAge",
    "personIndexGender",
)


def index_priority_order() -> list[Column]:
    """Return the sort keys that pick the index patient for a shared contact: most recent first, then lowest id."""
    return [descending_time_key("data_aceita").alias("recency"), col("patient_id")]


def preferred_link_aggregates(
    rules: Mapping[str, eligibility.EligibilityRule], extra_columns: Sequence[str]
) -> list[Column]:
    """Return one aggregate per rule that selects a contact's preferred matching link, including `extra_columns`.

    Aggregating to one row per contact before joining contact details prevents skew in later joins when thousands
    of patients link to the same contact.
    """
    link = struct(
        *index_priority_order(),
        "relationship",
        col("relacionamentoComIndice").isNull().alias("unlabelled"),
        "relacionamentoComIndice",
        *extra_columns,
    )
    return [F.min(when(rule.link, link)).alias(name) for name, rule in rules.items()]


def best_eligible_link(rules: Mapping[str, eligibility.EligibilityRule]) -> Column:
    """Return the top-ranked link from `preferred_link_aggregates` whose rule the contact meets, or null if none."""
    return least(
        *[
            when(rule.needs_test & rule.contact_age, col(name))
            for name, rule in rules.items()
        ]
    )


def contact_facts(dates: ReportDates) -> dict[str, followup.Fact]:
    """Return the facts to aggregate from a contact's own observations."""
    return (
        followup.result_facts(dates)
        | followup.tracing_facts(dates)
        | followup.reason_facts(dates)
    )


def contact_columns() -> dict[str, Column]:
    """Return the line list columns derived only from `contact_facts`."""
    return (
        followup.baseline_columns()
        | followup.followup_test_columns()
        | followup.tracing_columns()
    )


def final_columns() -> dict[str, Column]:
    """Return the line list columns computed after contact and index patient details are joined."""
    return {
        "personContactId": col("conviventePersonId"),
        "hivTestResultAfter": null_to_empty("hivTestResultAfter"),
        "notFoundReason": followup.reasons_since("allocationDate"),
    }


def _get_enrolled_patients(records: Records, dates: ReportDates) -> DataFrame:
    return eligibility.get_enrolments(records.cohort_member, dates).withColumnRenamed(
        "patient_id", "person_id"
    )


def _get_candidate_contacts(records: Records, dates: ReportDates) -> DataFrame:
    """Return everyone linked to an enrolled patient: a superset of the contacts that reads no forms or observations."""
    enrolled = eligibility.get_enrolments(records.cohort_member, dates)
    links = skew_join(
        get_traced_links(records.relationship), enrolled, PATIENT_KEY, "left_semi"
    )
    return links.withColumnRenamed("conviventePersonId", "person_id")


def _get_eligible_contacts(records: Records, dates: ReportDates) -> DataFrame:
    """Return one row per eligible contact, with their details and selected index patient link.

    Form answers are looked up by encounter id regardless of their person id, so they are not prefiltered by person.
    """
    rules = eligibility.rules()
    contact_records = records.about(partial(_get_candidate_contacts, records, dates))
    patient_records = records.about(
        partial(_get_enrolled_patients, records, dates)
    ).replacing(obs=records.obs)
    eligible_contacts = (
        join_links(eligibility.get_enrolled_cases(patient_records, dates), records)
        .groupBy(col("conviventePersonId").alias("person_id"), "us")
        .agg(*preferred_link_aggregates(rules, _INDEX_COLUMNS))
        .join(people.get_demographics(contact_records.person, dates.as_of), PERSON_KEY)
        .withColumnsRenamed(
            {"age": "personContactAge", "gender": "personContactGender"}
        )
        .join(
            followup.aggregate_facts(contact_records.obs, contact_facts(dates)),
            PERSON_KEY,
            "left",
        )
        .withColumns(contact_columns())
        .withColumn("chosen", best_eligible_link(rules))
        .where(col("chosen").isNotNull())
        .select("*", "chosen.*")
    )
    return people.add_full_name(eligible_contacts, contact_records).withColumnsRenamed(
        {"person_id": "conviventePersonId", "full_name": "personContactName"}
    )


def _get_index_details(records: Records, dates: ReportDates) -> DataFrame:
    enrolled = _get_enrolled_patients(records, dates)
    patient_records = records.about(lambda: enrolled)
    return (
        people.add_locators(
            people.add_full_name(enrolled, patient_records), patient_records
        )
        .join(
            followup.aggregate_facts(
                patient_records.obs, followup.treatment_facts(dates)
            ),
            PERSON_KEY,
            "left",
        )
        .join(allocations.get_current_allocations(records, dates), PERSON_KEY, "left")
        .withColumn("artStartDate", followup.treatment_start())
        .withColumnsRenamed(
            {
                "person_id": "patient_id",
                "full_name": "personIndexName",
                "identifier": "nidIndex",
                "address": "indexAddress",
                "phone": "telefone",
            }
        )
    )


def contact_line_list(records: Records, dates: ReportDates) -> DataFrame:
    """Build the line list for all facilities in `records`."""
    pairs = skew_join(
        _get_eligible_contacts(records, dates),
        _get_index_details(records, dates),
        PATIENT_KEY,
        "left",
    )
    return pairs.withColumns(final_columns()).to(schemas.LINE_LIST)


def get_not_found_reasons(records: Records, dates: ReportDates) -> DataFrame:
    """Return the not-found reasons recorded since the patient's allocation, per index patient and contact pair."""
    worker_allocations = allocations.get_worker_allocations(
        records, dates
    ).withColumnRenamed("person_id", "patient_id")
    reasons = followup.aggregate_facts(records.obs, followup.reason_facts(dates))
    pairs = skew_join(
        get_contact_pairs(records, dates.cutoff),
        worker_allocations,
        PATIENT_KEY,
        "left",
    )
    return skew_join(
        pairs,
        reasons.withColumnsRenamed(eligibility.CONTACT_COLUMN_MAPPING),
        CONTACT_KEY,
        "left",
    ).select(
        "us",
        "patient_id",
        "conviventePersonId",
        followup.reasons_since("allocationDate").alias("notFoundReason"),
    )
