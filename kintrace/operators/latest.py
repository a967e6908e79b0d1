"""Select the latest rows per key using aggregation, so no single task has to hold a key's full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from kintrace.operators.joins import skew_join


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. The remaining columns break ties, so the result is deterministic."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    fields = ", ".join(f"`{name}`" for name in (*order_by, *other_cols))
    return (
        df.groupBy(*keys)
        .agg(expr(f"max(struct({fields})) AS _row"))
        .select(*keys, "_row.*")
    )


def latest_with_ties(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows at each key's latest `time_col`, with the number of tied rows in `tied`."""
    timestamp_counts = df.groupBy(*keys, time_col).agg(count("*").alias("tied"))
    return skew_join(
        df, latest_per_key(timestamp_counts, keys, [time_col]), [*keys, time_col]
    )
