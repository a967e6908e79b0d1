"""Aggregation of incoming rows from all record tables into per-subject facts in Spark's state store.

Each row becomes an *entry* for one or more *subjects*: a person, form, allocation or account. A single streaming
aggregation keeps one row of *facts* per subject. This also joins a form to its answers and an allocation to its child
observations, regardless of arrival order. Every fact is a max or min, so entries are partially aggregated before the
shuffle, duplicates have no effect, and even a hot key such as a catch-all person needs only one small state row.
Links are complete on arrival, so they bypass the state store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from kintrace import codes
from kintrace.dates import ReportDates
from kintrace.functions.calendar import day_of, in_date_range
from kintrace.functions.observations import is_allocation, is_not_voided
from kintrace.operators.shape import union_by_name
from kintrace.plans import followup, people
from kintrace.plans.contacts import get_labelled_links
from kintrace.plans.forms import (
    answer_aggregates,
    is_index_form_answer,
    get_local_index_forms,
)
from kintrace.plans.line_list import contact_facts
from kintrace.sources.records import Records

PERSON = "person"
FORM = "form"
ALLOCATION = "allocation"
ACCOUNT = "account"
LINK = "link"

# Subject ID, facility, subject kind and the effective date of its entries.
SUBJECT_KEY = ["subject", "us", "kind", "due"]
# Observation columns used to compute facts.
ANSWER_COLUMNS = [
    "obs_id",
    "concept_id",
    "obs_datetime",
    "value_coded",
    "value_datetime",
    "value_text",
]
# Person facts from the non-observation tables, each aggregated with max.
REGISTRATION_COLUMNS = ["details", "name", "identifier", "address", "phone"]


def observed_facts(dates: ReportDates) -> dict[str, followup.Fact]:
    """Return the definitions of facts derived from a person's own observations, from the start date onward."""
    return contact_facts(dates.open_ended()) | followup.treatment_facts(
        dates.open_ended()
    )


def obs_subjects(initial_dates: ReportDates, due: Column) -> Column:
    """Return an array of an observation's subjects, each with its owner's `person_id` if the row provides it."""
    null_id = lit(None).cast("long")
    first_day = lit(initial_dates.monitoring)

    def build_subject(
        kind: str,
        id_col: str,
        owner_id: Column = col("person_id"),
        due: Column = first_day,
    ) -> Column:
        fields = {
            "subject": col(id_col),
            "kind": lit(kind),
            "due": due,
            "person_id": owner_id,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    subjects = [
        (
            followup.is_relevant_to(observed_facts(initial_dates)),
            build_subject(PERSON, "person_id", due=due),
        ),
        (is_index_form_answer(), build_subject(FORM, "encounter_id", null_id)),
        (
            is_allocation() & in_date_range("obs_datetime", initial_dates.start),
            build_subject(ALLOCATION, "obs_id"),
        ),
        (
            col("obs_group_id").isNotNull(),
            build_subject(ALLOCATION, "obs_group_id", null_id),
        ),
    ]
    # This form supports codegen. Filtering a single array would make Spark interpret every condition for every row.
    return concat(
        *[
            when(condition, array(subject)).otherwise(array())
            for condition, subject in subjects
        ]
    )


def build_obs_entries(obs: DataFrame, subjects: Column) -> DataFrame:
    """Explode observations into one entry per subject. Routine observations have no subject and are dropped."""
    return obs.select("us", *ANSWER_COLUMNS, inline(subjects))


def build_registration_entries(
    records: Records, initial_dates: ReportDates
) -> DataFrame:
    """Build entries from all clinical tables except observations. The tables must be all streaming or all static."""

    def to_entries(
        kind: str, df: DataFrame, id_col: str, owner_col: str, **facts: Column
    ) -> DataFrame:
        columns = {
            "subject": col(id_col),
            "kind": lit(kind),
            "person_id": col(owner_col),
            **facts,
        }
        return df.select("us", *[value.alias(name) for name, value in columns.items()])

    def to_person_entries(
        df: DataFrame, id_col: str = "person_id", **facts: Column
    ) -> DataFrame:
        return to_entries(
            PERSON, df.where(col(id_col).isNotNull()), id_col, id_col, **facts
        )

    is_enrolled = (col("cohort_id") == codes.TRACING_COHORT) & in_date_range(
        "date_created", initial_dates.start
    )
    name = struct(
        is_not_voided().alias("name_stands"), "person_name_id", *people.NAME_PARTS
    )
    identifier = struct("patient_identifier_id", "identifier")
    link = struct("patient_id", "relationship", "relacionamentoComIndice")
    forms = get_local_index_forms(records, initial_dates.open_ended().cutoff)
    accounts = records.user_account
    entries = [
        to_person_entries(
            records.person, details=struct("gender", "birthdate", "patient_voided")
        ),
        to_person_entries(records.person_name, name=name),
        to_person_entries(
            records.patient_identifier.where(is_not_voided()),
            "patient_id",
            identifier=identifier,
        ),
        to_person_entries(
            records.person_address.where(is_not_voided()),
            address=struct("person_address_id", *people.ADDRESS_PARTS),
        ),
        to_person_entries(
            people.get_phone_numbers(records.person_attribute), phone=col("phone")
        ),
        to_person_entries(
            records.cohort_member.where(is_enrolled),
            "patient_id",
            enrolled_on=day_of("date_created"),
        ),
        to_person_entries(accounts, is_staff=lit(True)),
        to_entries(
            ACCOUNT,
            accounts,
            "user_id",
            "person_id",
            account=struct("user_id", "system_id", "username"),
        ),
        to_entries(
            FORM,
            forms,
            "encounter_id",
            "patient_id",
            encounter_datetime=col("encounter_datetime"),
        ),
        to_entries(
            LINK,
            get_labelled_links(records),
            "conviventePersonId",
            "conviventePersonId",
            link=link,
        ),
    ]
    return union_by_name(entries).withColumn("due", lit(initial_dates.monitoring))


def _registration_aggregates() -> list[Column]:
    max_columns = (
        "person_id",
        *REGISTRATION_COLUMNS,
        "is_staff",
        "account",
        "encounter_datetime",
    )
    return [
        *[F.max(name).alias(name) for name in max_columns],
        F.min("enrolled_on").alias("enrolled_on"),
    ]


def preaggregate_registrations(registrations: DataFrame) -> DataFrame:
    """Reduce static `build_registration_entries` output to one entry per subject, without changing the facts."""
    return append_links(
        aggregate_subject_facts(registrations, _registration_aggregates()),
        registrations,
    )


def fact_aggregates(initial_dates: ReportDates) -> list[Column]:
    """Return the aggregate expressions for `aggregate_subject_facts`."""
    is_person = col("kind") == PERSON
    is_allocation_entry = col("kind") == ALLOCATION
    allocation = struct("obs_datetime", "obs_id", col("value_text").alias("system_id"))
    return [
        *_registration_aggregates(),
        *[
            fact.pick(where=is_person & fact.where).alias(name)
            for name, fact in observed_facts(initial_dates).items()
        ],
        *answer_aggregates(),
        F.max(
            when(is_allocation_entry & col("person_id").isNotNull(), allocation)
        ).alias("allocation"),
        F.max(when(is_allocation_entry & col("person_id").isNull(), True)).alias(
            "has_children"
        ),
    ]


def aggregate_subject_facts(entries: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Aggregate facts per subject, keeping those with a known `person_id`. `entries` may be a streaming DataFrame."""
    return (
        entries.where(~is_link())
        .groupBy(SUBJECT_KEY)
        .agg(*aggregates)
        .where(col("person_id").isNotNull())
    )


def is_link() -> Column:
    """Return whether an entry is a link between two people rather than a subject entry."""
    return col("kind") == LINK


def append_links(subject_facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Union the fact rows with the links in `entries`. Links are not deduplicated."""
    return union_by_name(
        [
            subject_facts,
            entries.where(is_link()).select(*SUBJECT_KEY, "person_id", "link"),
        ]
    )
