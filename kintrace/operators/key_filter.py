"""Bloom filtering of a large table against a set of keys, without shuffling the table.

The keys are summarised in a blocked Bloom filter: a table of at most `NUM_SLOTS` integer pairs regardless of the number
of keys, so it is safe to broadcast. The false positive rate grows beyond roughly ten million keys, but there are never
false negatives.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from kintrace.storage.workspace import estimate_size_bytes

SLOT_BITS = 20
NUM_SLOTS = 1 << SLOT_BITS
# The top bits of a hash select the slot, and the 6-bit groups at these offsets select three bits within it.
BIT_OFFSETS = (0, 6, 12)

_SCAN_SIZE_THRESHOLD_CONF = (
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
)


def build_bloom_filter(keys: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter as a table with the `_bits` mask of each non-empty `_slot`."""
    return keys.groupBy(_slot(key_hash).alias("_slot")).agg(
        bit_or(_bits(key_hash)).alias("_bits")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that might match `keys` and rows that definitely do not. Key column types must match."""
    key_hash = xxhash64(*key_cols)
    probed = df.join(
        broadcast(build_bloom_filter(keys, key_hash)),
        _slot(key_hash) == col("_slot"),
        "left",
    )
    might_match = col("_bits").bitwiseAND(_bits(key_hash)).eqNullSafe(_bits(key_hash))
    return probed.where(might_match).drop("_slot", "_bits"), probed.where(
        ~might_match
    ).drop("_slot", "_bits")


def apply_runtime_filter(
    df: DataFrame, get_keys: Callable[[], DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Prefilter a scan ahead of a join, keeping all rows that match `get_keys()` plus a few false positives.

    Spark injects its own runtime filter only for single columns that come directly from another scan. Like Spark's,
    this filter is skipped, and `get_keys` is never called, if the scan is below the session's scan size threshold.
    """
    spark = df.sparkSession
    threshold = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_SCAN_SIZE_THRESHOLD_CONF)
    )
    return (
        df
        if estimate_size_bytes(df) < threshold
        else split_by_bloom_filter(df, get_keys(), key_cols)[0]
    )


def _slot(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 64 - SLOT_BITS)


def _bits(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in BIT_OFFSETS
    )
    return reduce(
        lambda mask, position: mask.bitwiseOR(_bit_mask(position)),
        positions,
        lit(0).cast("long"),
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)
