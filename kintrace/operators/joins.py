"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can spread a hot key in `df` over many tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A lookup that was just aggregated by the same keys fails the first
    condition, an aggregation after the join fails the second, and the hot key ends up in one task. Adding
    a hash of the keys as an extra join key meets both. A lookup that Spark measures as small is still broadcast.
    """
    key_hash = xxhash64(*_coerce_join_keys(df, lookup, keys))
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def _coerce_join_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> Sequence[Column | str]:
    """Cast the join keys to the types Spark compares them in, as equal values of different types hash differently."""
    left_types, right_types = (
        {field.name.lower(): field.dataType for field in side.schema}
        for side in (df, lookup)
    )
    if all(left_types.get(key.lower()) == right_types.get(key.lower()) for key in keys):
        return keys
    common_schema = df.select(*keys).union(lookup.select(*keys)).schema
    return [col(field.name).cast(field.dataType) for field in common_schema]
