"""Split rows into clean and quarantine tables in a single pass over the input."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


class ValidationResult(NamedTuple):
    """The clean and quarantine tables, read back from storage."""

    clean: DataFrame
    quarantine: DataFrame


def write_screened(
    df: DataFrame, output_dir: str, is_invalid: Column, error_columns: Sequence[str]
) -> ValidationResult:
    """Write each row to the `table=clean` or `table=quarantine` partition of a new directory.

    `error_columns` describe why a row is invalid. They are dropped from the returned clean table.
    """
    labeled_df = df.withColumn(
        "table", when(is_invalid, "quarantine").otherwise("clean")
    )
    labeled_df.write.partitionBy("table").parquet(output_dir)
    written_df = df.sparkSession.read.schema(labeled_df.schema).parquet(output_dir)
    return ValidationResult(
        clean=written_df.where(col("table") == "clean").drop("table", *error_columns),
        quarantine=written_df.where(col("table") == "quarantine").drop("table"),
    )
