"""Readers for manually maintained files and extracts with facility-specific schemas."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kintrace.operators.shape import conform_to_schema, union_by_name
from kintrace.schemas import SOURCE_TABLES


def read_extracts(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> DataFrame:
    """Union Parquet extracts whose columns differ in order, presence or type, conforming them to `schema` by name.

    Extracts with the same schema share one scan, so plan size scales with distinct schemas rather than facilities.
    """
    paths_by_schema = defaultdict(list)
    for path in paths:
        paths_by_schema[spark.read.parquet(path).schema].append(path)
    return union_by_name(
        conform_to_schema(spark.read.schema(file_schema).parquet(*file_paths), schema)
        for file_schema, file_paths in paths_by_schema.items()
    )


def read_org_units(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained list of facilities and districts from CSV (with a header) or Parquet."""
    reader = spark.read.schema(SOURCE_TABLES["org_units"])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)
