"""Compute row numbers and ranks without a window over an entire table or group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from kintrace.functions import ColumnOrName
from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add row numbers 1..N as `output_col`, sorted by `order_by`, which must not have ties.

    Each task numbers one range partition, which is then offset by the row count of the preceding partitions.
    The sorted rows are materialized first, so a task retry cannot change the partition boundaries. Only one
    summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_number = 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return sorted_df.withColumn(output_col, col(output_col) + offset).drop("_range")


def add_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`. Null is a valid group key.

    Positions are computed from a global row number, relative to the group's first row, so a large group can
    span many tasks.
    """
    numbered = add_row_number(df, [*group_cols, *order_by], "position").withColumn(
        "_group", struct(*group_cols)
    )
    group_stats = numbered.groupBy("_group").agg(
        F.min("position").alias("_first"), count("*").alias("group_size")
    )
    return (
        skew_join(numbered, group_stats, ["_group"])
        .withColumn("position", col("position") - col("_first") + 1)
        .drop("_group", "_first")
    )


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group, by descending `count_col`, as `output_col`. Null is a valid group key.

    The rank is 1 plus the number of rows in the group with a greater count. The window runs only over distinct
    counts, of which there are fewer than the square root of twice their sum.
    """
    keyed_df = materialize(df).withColumn("_group", struct(*group_cols))
    higher_counts = (
        Window.partitionBy("_group")
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        keyed_df.groupBy(count_col, "_group")
        .agg(count("*").alias("_rows"))
        .select(
            count_col,
            "_group",
            (coalesce(F.sum("_rows").over(higher_counts), lit(0)) + 1).alias(
                output_col
            ),
        )
    )
    return skew_join(keyed_df, ranks, [count_col, "_group"]).select(
        *df.columns, output_col
    )
