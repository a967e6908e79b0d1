"""Change detection between snapshots of a keyed table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from kintrace.functions.text import join_true_names


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with its two versions as the structs `old` and `new`.

    `change` is 'insert', 'delete', 'update' or 'unchanged'. For updates, `changed_columns` lists the columns
    that differ, in code point order. Value comparisons are null-safe.
    """
    row = struct(*new_df.columns)
    before, after = col("old"), col("new")
    changed_cols = join_true_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in sorted(new_df.columns)}
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before != after, "update")
        .otherwise("unchanged")
    )
    return (
        old_df.select(*key_cols, row.alias("old"))
        .join(new_df.select(*key_cols, row.alias("new")), list(key_cols), "full")
        .withColumn("change", change_type)
        .withColumn("changed_columns", when(col("change") == "update", changed_cols))
    )


def add_last_changed_version(
    versions: Mapping[Any, DataFrame], key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return the latest snapshot, with `output_col` set to the version that last inserted or updated each row."""
    (version, first_df), *later_versions = versions.items()
    row = struct(*first_df.columns)
    tracked = first_df.select(
        *key_cols, row.alias("row"), lit(version).alias(output_col)
    )
    for version, snapshot in later_versions:
        joined = snapshot.select(*key_cols, row.alias("new")).join(
            tracked, list(key_cols), "left"
        )
        last_changed = when(col("new") == col("row"), col(output_col)).otherwise(
            lit(version)
        )
        tracked = joined.select(
            *key_cols, col("new").alias("row"), last_changed.alias(output_col)
        )
    return tracked.select("row.*", output_col)
