"""Link index patients to their contacts: partners, parents and children."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from kintrace import codes
from kintrace.operators.joins import skew_join
from kintrace.plans.facilities import get_link_labels
from kintrace.plans.forms import index_cases
from kintrace.schemas import PATIENT_KEY
from kintrace.sources.records import Records

LINK_COLUMNS = [
    "us",
    "patient_id",
    "conviventePersonId",
    "relationship",
    "relacionamentoComIndice",
]


def get_traced_links(relationship: DataFrame) -> DataFrame:
    """Return each link of a traced type once per direction, as `patient_id` and `conviventePersonId`."""

    def directed_link(patient_col: str, contact_col: str) -> Column:
        return struct(
            col(patient_col).alias("patient_id"),
            col(contact_col).alias("conviventePersonId"),
            lit(contact_col == "person_a").alias("contact_is_a"),
        )

    both_directions = array(
        directed_link("person_a", "person_b"), directed_link("person_b", "person_a")
    )
    return relationship.where(col("relationship").isin(*codes.TRACED_LINKS)).select(
        "us", "relationship", inline(both_directions)
    )


def get_labelled_links(records: Records) -> DataFrame:
    """Return each traced link in both directions, labelled with the contact's relationship to the patient.

    Links whose type the facility does not define are dropped. Duplicate links are preserved.
    """
    label = when(col("contact_is_a"), col("a_is_to_b")).otherwise(col("b_is_to_a"))
    return (
        get_traced_links(records.relationship)
        .join(get_link_labels(records.facility), ["us", "relationship"])
        .withColumn("relacionamentoComIndice", label)
        .select(LINK_COLUMNS)
    )


def join_links(patients: DataFrame, records: Records) -> DataFrame:
    """Join `patients` to their links from `get_labelled_links`, returning one row per link."""
    return skew_join(get_labelled_links(records), patients, PATIENT_KEY)


def get_index_contacts(records: Records, cutoff: date) -> DataFrame:
    """Return one row per index patient, contact, link type and label."""
    return (
        join_links(index_cases(records, cutoff), records)
        .select(LINK_COLUMNS)
        .distinct()
    )


def get_contact_pairs(records: Records, cutoff: date) -> DataFrame:
    """Return one row per index patient and contact, regardless of link type."""
    links = join_links(index_cases(records, cutoff), records)
    return links.select("us", "patient_id", "conviventePersonId").distinct()
