"""Collapse runs of equal values in a time series into validity intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from kintrace.functions.calendar import day_of
from kintrace.storage.workspace import materialize


def build_validity_intervals(
    events: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per run of equal values, with its number `spell`, `valid_from` and `valid_to`.

    `valid_to` is the start of the next run. `events` must have one row per key and timestamp, and no nulls in
    `value_col`. To avoid processing a key's full series in one task, runs are detected within each day and then
    merged across day boundaries using one summary row per day.
    """
    day_key = [*keys, "_day"]
    day_window = Window.partitionBy(*day_key).orderBy(time_col)
    runs = materialize(
        events.withColumn("_day", day_of(time_col))
        .withColumn(
            "_starts", ~lag(value_col).over(day_window).eqNullSafe(col(value_col))
        )
        .where("_starts")
        .withColumns(
            {
                "_run": row_number().over(day_window),
                "_next_run": lead(time_col).over(day_window),
            }
        )
    )
    daily_summary = runs.groupBy(*day_key).agg(
        count("*").alias("_runs"),
        F.min(struct(time_col, value_col, "_next_run")).alias("_first"),
        max_by(value_col, time_col).alias("_last_value"),
    )

    key_window = Window.partitionBy(*keys).orderBy("_day")
    earlier_days = key_window.rowsBetween(Window.unboundedPreceding, -1)
    later_days = (
        Window.partitionBy(*keys)
        .orderBy(desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_run = col("_first")
    carried_over = col("_carried")
    first_new_start = when(carried_over == 1, first_run["_next_run"]).otherwise(
        first_run[time_col]
    )
    day_boundaries = daily_summary.withColumn(
        "_carried",
        lag("_last_value")
        .over(key_window)
        .eqNullSafe(first_run[value_col])
        .cast("int"),
    ).select(
        *day_key,
        carried_over,
        coalesce(F.sum(col("_runs") - carried_over).over(earlier_days), lit(0)).alias(
            "_earlier_spells"
        ),
        F.min(first_new_start).over(later_days).alias("_next_spell"),
    )
    return (
        runs.join(day_boundaries, day_key)
        .where(col("_run") > carried_over)
        .select(
            *keys,
            (col("_earlier_spells") + col("_run") - carried_over).alias("spell"),
            value_col,
            col(time_col).alias("valid_from"),
            coalesce("_next_run", "_next_spell").alias("valid_to"),
        )
    )
