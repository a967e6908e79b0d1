"""Similarity self-join: find record pairs with equal or similar values without an all-pairs comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from kintrace.operators.joins import skew_join
from kintrace.operators.key_filter import split_by_bloom_filter
from kintrace.storage.workspace import (
    materialize,
    estimate_size_bytes,
    estimate_num_tasks,
)

# A bucket (the values that share a signature) is large if it holds more values than this.
_LARGE_BUCKET_THRESHOLD = 32


def find_similar_records(
    records: DataFrame,
    signatures: Column,
    score: Callable[[Column, Column], Column],
    accept: Callable[[Column], Column],
    subkeys: Callable[[DataFrame], DataFrame] | None = None,
    tile_size: int = 200,
) -> DataFrame:
    """Return the `record` pairs (`a` < `b`) whose `value`s match, with the `score` and one of the two values.

    Values are deduplicated first, so signatures are computed only for distinct values. Equal values always match.
    Other values are compared only if their `signatures`, an array of hashes computed from `value`, have an
    element in common.

    Buckets are never capped or dropped. Large buckets are subdivided by `subkeys`, which maps each `value_id` to
    `subkey` rows such that matching values share at least one. Any group still larger than `tile_size` (values
    sharing a signature, or records sharing a value) is split into tiles that are spread across tasks.
    """
    records = materialize(records.select("record", "value"))
    values = materialize(
        records.groupBy("value")
        .agg(count("*").alias("copies"))
        .withColumn("value_id", monotonically_increasing_id())
    )
    value_struct = struct("value", _num_tiles("copies", tile_size).alias("tiles"))
    candidates = _generate_candidate_pairs(
        _buckets(values, signatures, subkeys), tile_size
    )
    for side in ("a", "b"):
        lookup = values.select(
            col("value_id").alias(f"id_{side}"), value_struct.alias(f"value_{side}")
        )
        candidates = skew_join(candidates, lookup, [f"id_{side}"]).drop(f"id_{side}")
    duplicates = values.where(col("copies") > 1).select(
        value_struct.alias("value_a"), value_struct.alias("value_b")
    )
    matches = (
        candidates.unionByName(duplicates)
        .withColumn("score", score(col("value_a.value"), col("value_b.value")))
        .where(accept(col("score")))
    )
    return _expand_to_record_pairs(materialize(matches), records, values, tile_size)


def prefix_filter_subkeys(
    values: DataFrame, elements: Column, threshold: float
) -> DataFrame:
    """Generate `subkeys` by prefix filtering, for sets that match at a Jaccard similarity of at least `threshold`.

    If a match can lack at most k of a set's elements, it must share one of the set's k + 1 rarest elements.
    This prefix seldom includes the frequent elements that cause large buckets.
    """
    exploded = values.select(
        "value_id", size(elements).alias("size"), explode(elements).alias("subkey")
    )
    max_missing = floor((1 - threshold) * col("size") + 1e-9)
    rarity_rank = row_number().over(
        Window.partitionBy("value_id").orderBy("count", "subkey")
    )
    ranked = skew_join(
        exploded, exploded.groupBy("subkey").count(), ["subkey"]
    ).withColumn("rarity", rarity_rank)
    return ranked.where(col("rarity") <= max_missing + 1).select("value_id", "subkey")


def _num_tiles(size_col: str, tile_size: int) -> Column:
    return ceil(col(size_col) / tile_size)


def _explode_tiles(num_tiles_col: str) -> Column:
    return explode(sequence(lit(0), col(num_tiles_col) - 1))


def _filter_shared_signatures(signatures_df: DataFrame) -> DataFrame:
    """Keep the rows whose `signature` occurs more than once, and add its `count`."""
    bucket_sizes = materialize(
        signatures_df.groupBy("signature").count().where(col("count") > 1)
    )
    return materialize(skew_join(signatures_df, bucket_sizes, ["signature"]))


def _find_shared_signatures(values: DataFrame, signatures: Column) -> DataFrame:
    """Like `_filter_shared_signatures`, but compute the signatures from materialized values.

    Signatures are many times larger than the values and nearly all unique, so they are computed twice rather than
    materialized: once without ids for counting, and once for a Bloom filter that drops most unique ones before the join.
    """
    signature = explode(signatures).alias("signature")
    # A value has about as many signatures as bytes.
    num_tasks = estimate_num_tasks(values.sparkSession, estimate_size_bytes(values))
    signatures_df = (
        values.select("value")
        .repartition(num_tasks, "value")
        .select(signature)
        .repartition(num_tasks, "signature")
    )
    bucket_sizes = materialize(
        signatures_df.groupBy("signature").count().where(col("count") > 1)
    )
    prefiltered, _ = split_by_bloom_filter(
        values.select("value_id", signature), bucket_sizes, ["signature"]
    )
    return materialize(skew_join(prefiltered, bucket_sizes, ["signature"]))


def _buckets(
    values: DataFrame,
    signatures: Column,
    subkeys: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    buckets = _find_shared_signatures(values, signatures)
    large_buckets = buckets.where(col("count") > _LARGE_BUCKET_THRESHOLD)
    if subkeys is None or large_buckets.isEmpty():
        return buckets
    sub_buckets = large_buckets.join(
        subkeys(values.join(large_buckets, "value_id", "left_semi")), "value_id"
    ).select("value_id", xxhash64("signature", "subkey").alias("signature"))
    return buckets.where(col("count") <= _LARGE_BUCKET_THRESHOLD).unionByName(
        _filter_shared_signatures(materialize(sub_buckets))
    )


def _generate_candidate_pairs(buckets: DataFrame, tile_size: int) -> DataFrame:
    tiled = buckets.withColumn("tiles", _num_tiles("count", tile_size)).select(
        "signature",
        pmod(xxhash64("value_id"), "tiles"),
        _explode_tiles("tiles"),
        "value_id",
    )
    left = tiled.toDF("signature", "tile_a", "tile_b", "id_a")
    right = tiled.toDF("signature", "tile_b", "tile_a", "id_b")
    # Force a sort-merge join: a broadcast join would leave all of a bucket's tiles in the task that read them.
    return (
        left.join(right.hint("merge"), ["signature", "tile_a", "tile_b"])
        .where(col("id_a") < col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )


def _expand_to_record_pairs(
    matches: DataFrame, records: DataFrame, values: DataFrame, tile_size: int
) -> DataFrame:
    skewed_values = values.where(col("copies") > tile_size).select("value", "copies")
    record_tile = coalesce(
        pmod(xxhash64("record"), _num_tiles("copies", tile_size)), lit(0)
    )
    matched_values = matches.select(
        explode(array("value_a.value", "value_b.value")).alias("value")
    )
    records, _ = split_by_bloom_filter(records, matched_values, ["value"])
    tiled_records = skew_join(records, skewed_values, ["value"], "left").select(
        "value", record_tile.alias("tile"), "record"
    )
    for side in ("a", "b"):
        tiled_matches = matches.withColumn(
            "value", col(f"value_{side}.value")
        ).withColumn("tile", _explode_tiles(f"value_{side}.tiles"))
        matches = skew_join(
            tiled_matches,
            tiled_records.withColumnRenamed("record", side).hint("merge"),
            ["value", "tile"],
        )
    return matches.where(
        (col("value_a") != col("value_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "value", "score"
    )
