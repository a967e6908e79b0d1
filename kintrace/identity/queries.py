"""Surrogate key and identity resolution queries that run over a folder of records."""

from pyspark.sql import DataFrame, SparkSession

from kintrace.dates import STANDARD_DATES, ReportDates
from kintrace.identity import duplicates, elsewhere, masters, warehouse_keys
from kintrace.identity.linkage import Linkage
from kintrace.sources.records import read_records


def obs_warehouse_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign gap-free surrogate keys across facilities to every observation, its person and its parent."""
    return warehouse_keys.obs_warehouse_keys(read_records(spark, folder))


def duplicate_person_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate registrations by birthdate and fuzzy name matching."""
    return duplicates.duplicate_person_candidates(read_records(spark, folder))


def approx_similar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate registrations within a facility by name similarity alone."""
    return duplicates.similar_names(read_records(spark, folder).person_name)


def cross_facility_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Link patient records by shared card numbers so that each person is counted once."""
    return masters.cross_facility_identities(
        read_records(spark, folder).patient_identifier
    )


def seen_at_other_facilities(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Return the report's index patients and contacts who have visited, or tested positive at, another facility."""
    return elsewhere.seen_at_other_facilities(read_records(spark, folder), dates)


def probabilistic_person_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve one identity per person using learned weights for names, birthdates, addresses, phones and cards."""
    return Linkage(read_records(spark, folder)).identities()


def linkage_field_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linkage model's learned field weights, for review before its identities are used."""
    return Linkage(read_records(spark, folder)).field_weights()
