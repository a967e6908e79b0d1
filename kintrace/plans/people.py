"""Resolve each person's current name, card number, address and phone from versioned records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from kintrace import codes
from kintrace.functions.calendar import age_in_years
from kintrace.functions.observations import is_not_voided
from kintrace.functions.text import full_name, has_text
from kintrace.operators.latest import latest_per_key
from kintrace.schemas import PERSON_KEY
from kintrace.sources.records import Records

NAME_PARTS = ("given_name", "middle_name", "family_name")
NAME_PRIORITY_COLUMNS = ("name_stands", "person_name_id")
# Neighbourhood, block and street.
ADDRESS_PARTS = ("address6", "address5", "address1")


def _get_current_version(
    versions: DataFrame, version_column: str, *value_columns: str
) -> DataFrame:
    """Return `value_columns` from each person's non-voided row with the highest id. Entry timestamps are ignored."""
    non_voided = versions.where(is_not_voided() & col("person_id").isNotNull())
    return latest_per_key(
        non_voided.select(*PERSON_KEY, version_column, *value_columns),
        PERSON_KEY,
        [version_column],
    ).select("us", "person_id", *value_columns)


def get_preferred_names(person_name: DataFrame) -> DataFrame:
    """Return each person's current name, falling back to their latest voided one (`name_stands` is then false)."""
    names = person_name.select(
        *PERSON_KEY, is_not_voided().alias("name_stands"), "person_name_id", *NAME_PARTS
    )
    return latest_per_key(names, PERSON_KEY, NAME_PRIORITY_COLUMNS)


def get_current_names(person_name: DataFrame) -> DataFrame:
    """Return the parts of each person's current name."""
    return (
        get_preferred_names(person_name)
        .where("name_stands")
        .select("us", "person_id", *NAME_PARTS)
    )


def get_current_identifiers(patient_identifier: DataFrame) -> DataFrame:
    """Return each person's current card number."""
    identifiers = patient_identifier.withColumnRenamed("patient_id", "person_id")
    return _get_current_version(identifiers, "patient_identifier_id", "identifier")


def get_current_addresses(person_address: DataFrame) -> DataFrame:
    """Return the parts of each person's current address."""
    return _get_current_version(person_address, "person_address_id", *ADDRESS_PARTS)


def get_phone_numbers(person_attribute: DataFrame) -> DataFrame:
    """Return all non-voided, non-blank phone numbers."""
    is_phone = col("person_attribute_type_id") == codes.PHONE_ATTRIBUTE
    return person_attribute.where(
        is_not_voided() & is_phone & has_text("value")
    ).select("us", "person_id", col("value").alias("phone"))


def get_current_phones(person_attribute: DataFrame) -> DataFrame:
    """Return one phone number per person. Attributes are unversioned, so the maximum is used for determinism."""
    return (
        get_phone_numbers(person_attribute)
        .groupBy(PERSON_KEY)
        .agg(F.max("phone").alias("phone"))
    )


def get_demographics(person: DataFrame, as_of: date) -> DataFrame:
    """Return each person's gender and their age on `as_of`."""
    return person.select(
        "us", "person_id", "gender", age_in_years("birthdate", as_of).alias("age")
    )


def add_full_name(people: DataFrame, records: Records) -> DataFrame:
    """Add `full_name` to a DataFrame with one row per person. A missing current name yields two spaces."""
    return (
        people.join(get_current_names(records.person_name), PERSON_KEY, "left")
        .withColumn("full_name", full_name(*NAME_PARTS))
        .drop(*NAME_PARTS)
    )


def add_locators(people: DataFrame, records: Records) -> DataFrame:
    """Add `identifier`, `address` and `phone` to a DataFrame with one row per person. A missing address yields ''."""
    return (
        people.join(
            get_current_identifiers(records.patient_identifier), PERSON_KEY, "left"
        )
        .join(get_current_addresses(records.person_address), PERSON_KEY, "left")
        .join(get_current_phones(records.person_attribute), PERSON_KEY, "left")
        .withColumn("address", concat_ws("; ", *ADDRESS_PARTS))
        .drop(*ADDRESS_PARTS)
    )


def get_person_details(records: Records, as_of: date) -> DataFrame:
    """Return each person's current details. Whitespace and case are not normalized."""
    people = add_locators(
        add_full_name(get_demographics(records.person, as_of), records), records
    )
    return people.select(
        "us",
        "person_id",
        "gender",
        "age",
        "full_name",
        "identifier",
        "address",
        "phone",
    )
