"""A container for the source tables of all facilities, used as the input to every query plan."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, transform, when
from pyspark.sql.types import StructType

from kintrace import codes
from kintrace.functions.observations import has_concept
from kintrace.functions.text import collation_key
from kintrace.operators.key_filter import apply_runtime_filter
from kintrace.operators.shape import SchemaMismatchError
from kintrace.schemas import PATIENT_KEY, PERSON_KEY, SOURCE_TABLES
from kintrace.sources.footers import find_missing_columns

# Maps each table whose rows belong to a single person to the key columns that identify that person.
_SUBJECT_KEYS = {
    **dict.fromkeys(
        ("obs", "person", "person_name", "person_address", "person_attribute"),
        PERSON_KEY,
    ),
    **dict.fromkeys(("encounter", "patient_identifier"), PATIENT_KEY),
}


class Records:
    """Source tables exposed as attributes. Tables are loaded lazily, so a plan only lists the files it reads."""

    obs: DataFrame
    encounter: DataFrame
    person: DataFrame
    relationship: DataFrame
    person_name: DataFrame
    patient_identifier: DataFrame
    person_address: DataFrame
    person_attribute: DataFrame
    cohort_member: DataFrame
    user_account: DataFrame
    facility: DataFrame
    org_units: DataFrame

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def replacing(self, **tables: DataFrame) -> Records:
        """Return a copy with the given tables replaced."""
        return Records(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    def of_facilities(self, facilities: Collection[str] | None) -> Records:
        """Filter to the given facilities, or keep all if None. The predicate is pushed down to every scan."""
        if facilities is None:
            return self
        facility_filter = col("us").isin(list(facilities))

        def load_filtered_table(name: str) -> DataFrame:
            df = self.table(name)
            return (
                df.where(facility_filter) if "us" in SOURCE_TABLES[name].names else df
            )

        return Records(load_filtered_table)

    def about(self, get_people: Callable[[], DataFrame]) -> Records:
        """Prefilter tables to the people from `get_people`. Downstream joins must still exclude everyone else.

        A runtime filter drops most other rows from large tables at scan time, before any shuffle. Small tables are
        left unfiltered.
        """
        get_keys = cache(lambda: get_people().select(PERSON_KEY))

        def load_filtered_table(name: str) -> DataFrame:
            df = self.table(name)
            key_columns = _SUBJECT_KEYS.get(name)
            return (
                apply_runtime_filter(
                    df, lambda: get_keys().toDF(*key_columns), key_columns
                )
                if key_columns
                else df
            )

        return Records(load_filtered_table)

    def with_loose_text_keys(self) -> Records:
        """Return a copy with worker IDs and location names normalized for case- and accent-insensitive matching.

        Plans compare strings exactly. Use this for sites whose data entry relies on an insensitive database collation.
        """
        value_text = when(
            has_concept(codes.ALLOCATION), collation_key("value_text")
        ).otherwise(col("value_text"))

        def normalize_field(array_column: str, field: str) -> Column:
            return transform(
                array_column,
                lambda entry: entry.withField(field, collation_key(entry[field])),
            )

        location_columns = {
            "properties": normalize_field("properties", "property_value"),
            "locations": normalize_field("locations", "name"),
        }
        return self.replacing(
            obs=self.obs.withColumn("value_text", value_text),
            user_account=self.user_account.withColumn(
                "system_id", collation_key("system_id")
            ),
            facility=self.facility.withColumns(location_columns),
        )

    def facility_names(self) -> list[str]:
        """Return the source database names, sorted by code point."""
        return sorted(row.us for row in self.facility.select("us").collect())


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table under `base_dir`, which may be a single Parquet file or a directory."""
    return f"{base_dir}/{name}.parquet"


def read_validated_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table with `schema`. Raise if any file is missing a column, which Spark would read as null."""
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    if missing := find_missing_columns(
        spark, table_path(base_dir, name), df.inputFiles(), schema.names
    ):
        raise SchemaMismatchError(
            f"{name}: {'; '.join(f'{column} is missing' for column in missing)}"
        )
    return df if df.columns == schema.names else df.to(schema)


def read_records(spark: SparkSession, base_dir: str) -> Records:
    """Read a directory of Parquet tables using the declared schemas. Tables may use any partitioning."""
    return Records(
        lambda name: read_validated_table(spark, base_dir, name, SOURCE_TABLES[name])
    )
