"""Bloom filter joins of a corpus to a table that matches few of its rows, without shuffling the unmatched texts."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, xxhash64

from kintrace.operators.joins import skew_join
from kintrace.operators.key_filter import (
    BIT_OFFSETS,
    SLOT_BITS,
    NUM_SLOTS,
    build_bloom_filter,
    split_by_bloom_filter,
)
from kintrace.storage.workspace import estimate_size_bytes

# With this many keys, the filter's false positive rate is about 50%.
FILTER_CAPACITY = 32 * NUM_SLOTS


def split_by_key(
    rows: DataFrame, lookup: DataFrame, key: str = "doc_key"
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidates, whose key may be in `lookup`, and rows whose key definitely is not.

    If the keys would saturate the filter, a second scan of the rows is not worthwhile and all rows are candidates.
    The keys are counted only if the estimated size of `lookup` is large enough to hold that many.
    """
    key_count = approx_count_distinct(xxhash64(key))
    if (
        estimate_size_bytes(lookup) > FILTER_CAPACITY
        and lookup.agg(key_count).first()[0] > FILTER_CAPACITY
    ):
        return rows, rows.where(lit(False))
    return split_by_bloom_filter(rows, lookup, [key])


def sparse_join(
    rows: DataFrame, lookup: DataFrame, how: str = "inner", key: str = "doc_key"
) -> DataFrame:
    """Run an inner, left_semi, left or left_anti join. `lookup` is read several times, so it should be materialized."""
    candidates, unmatched = split_by_key(rows, lookup, key)
    joined = skew_join(candidates, lookup, [key], how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


@dataclass(frozen=True)
class HashFilter:
    """The same Bloom filter for use inside a Python task, over values that are already well-mixed 64-bit hashes."""

    slots: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.slots[hashes >> (64 - SLOT_BITS)]
        return np.all(
            [slots >> (hashes >> offset & 63) & 1 for offset in BIT_OFFSETS], axis=0
        )


def build_hash_filter(df: DataFrame, column: str) -> HashFilter:
    """Build a `HashFilter` from the hashes in `column`.

    This is not a method because the class is serialized to executors and must not reference the rest of the library.
    """
    populated_slots = build_bloom_filter(df, col(column)).toArrow()
    slots = np.zeros(NUM_SLOTS, np.int64)
    slots[populated_slots["_slot"].to_numpy()] = populated_slots["_bits"].to_numpy()
    return HashFilter(slots.view(np.uint64))
