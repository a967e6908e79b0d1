"""Conform DataFrames to declared schemas, and union DataFrames with different columns."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
    StructType,
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can read it without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.createDataFrame([], schema).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, matching names case-insensitively and filling missing ones with null."""
    columns = {name.lower(): col(f"`{name}`") for name in df.columns}
    return df.select(
        *[
            columns.get(field.name.lower(), lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast like `DataFrame.to` for nullable columns, but avoid rebuilding structs that already match the schema."""
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    types_match = all(
        dtypes.get(field.name.lower()) in (None, field.dataType.simpleString())
        for field in schema
    )
    if not types_match or not any(
        isinstance(field.dataType, StructType) for field in schema
    ):
        return df.to(schema)
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name.lower() not in dtypes
    }
    return df.withColumns(missing).selectExpr(*[f"`{name}`" for name in schema.names])


def _type_family(data_type: DataType) -> str:
    if isinstance(data_type, NumericType | BooleanType):
        return "number"
    return "time" if isinstance(data_type, DatetimeType) else data_type.typeName()


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Apply `conform_to_schema`, but raise `SchemaMismatchError` on missing columns or incompatible types."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif _type_family(actual) != _type_family(field.dataType):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")
    return conform_to_schema(df, schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to stack")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced tree of unions keeps the plan shallow when there are hundreds of sources.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )
