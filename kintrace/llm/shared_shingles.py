"""Find the texts that share enough shingles with the corpus to have a similar text, and sort those shingles by rarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    length,
    listagg,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kintrace.llm import blocks
from kintrace.llm.key_filter import split_by_key
from kintrace.llm.set_relations import Threshold
from kintrace.llm.shingles import ShingleSets
from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize

_SHINGLES_PER_SHARD = 1 << 20
_NO_OWNER = 0
_TOKEN_COUNT_DTYPE = np.dtype([("token", np.int64), ("count", np.int64)])


def summarize_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_key`, `n_shingles`, shingle set `digest`, and number of sampled shingles (`screened`)."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks.row_blocks(batches):
            sets = ShingleSets.of(block["text"], width)
            sampled_counts = blocks.segment_sums(
                _is_sampled(sets.hashes).astype(np.int64), sets.bounds
            )
            columns = [block["doc_key"], sets.sizes, sets.digests(), sampled_counts]
            yield pa.record_batch(
                columns, ["doc_key", "n_shingles", "digest", "screened"]
            )

    key_field = "doc_key struct<id: long, hash: long>"
    digest_field = "digest struct<high: long, low: long>"
    return texts.mapInArrow(
        summarize_batches,
        f"{key_field}, n_shingles long, {digest_field}, screened long",
    )


def build_ordered_token_sets(
    nodes: DataFrame, texts: DataFrame, width: int, threshold: Threshold
) -> DataFrame:
    """Return the `nodes` that may meet the threshold, with the `tokens` they share with other candidates, rarest first.

    `nodes` must be materialized, with one `summarize_shingles` row per distinct set, plus its `node` id and `copies`.
    """
    candidates = materialize(
        _prefilter_nodes(nodes, texts, width, threshold).select(
            "node", "doc_key", "n_shingles", "copies"
        )
    )

    def sort_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in blocks.block_slices(batch["counted"])
        ):
            data, bounds = blocks.flatten_strings(block["counted"])
            token_counts = data.view(_TOKEN_COUNT_DTYPE)
            bounds = bounds // _TOKEN_COUNT_DTYPE.itemsize
            sets = np.split(token_counts, bounds[1:-1])
            sorted_tokens = [
                entries["token"][np.lexsort((entries["token"], entries["count"]))]
                for entries in sets
            ]
            yield block.drop_columns("counted").append_column(
                "tokens", blocks.to_list_array(np.concatenate(sorted_tokens), bounds)
            )

    node_texts = (
        split_by_key(texts, candidates)[0]
        .dropDuplicates(["doc_key"])
        .join(candidates, "doc_key")
        .select("node", "text")
    )
    shared_chunks = _find_shared_shingles(
        node_texts, width, _estimate_num_shards(candidates, col("n_shingles"))
    )
    shared_by_node = (
        shared_chunks.groupBy("node")
        .agg(listagg("counted").alias("counted"))
        .join(candidates.drop("doc_key"), "node")
    )
    eligible = shared_by_node.where(
        threshold.may_link(
            length("counted") / _TOKEN_COUNT_DTYPE.itemsize, col("n_shingles")
        )
    )
    return eligible.mapInArrow(
        sort_tokens, "node long, n_shingles long, copies long, tokens array<long>"
    )


def _estimate_num_shards(nodes: DataFrame, shingle_count: Column) -> int:
    return math.ceil(
        (nodes.agg(F.sum(shingle_count)).first()[0] or 1) / _SHINGLES_PER_SHARD
    )


def _find_shared_shingles(
    node_texts: DataFrame, width: int, num_shards: int
) -> DataFrame:
    """Return chunks of the shingles that each `node` shares with other nodes, packed with global counts in `counted`.

    Each block of texts sends its distinct shingles, their counts and their node ids (`holders`) to the shards. A shard
    skewed by a common shingle is split into parts, each of which gets all the counts but only its own node ids.
    """

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.row_blocks(batches):
            sets = ShingleSets.of(block["text"], width)
            order = np.argsort(sets.hashes)
            hashes = sets.hashes[order]
            node_ids = block["node"].to_numpy()[blocks.segment_ids(sets.bounds)[order]]
            hash_bounds = _run_bounds(hashes)
            token_counts = np.rec.fromarrays(
                [hashes[hash_bounds[:-1]].view(np.int64), np.diff(hash_bounds)],
                _TOKEN_COUNT_DTYPE,
            )
            shard_ids = ((hashes[hash_bounds[:-1]] >> 32) * num_shards >> 32).view(
                np.int64
            )
            shard_bounds = _run_bounds(shard_ids)
            node_bounds = hash_bounds[shard_bounds]
            columns = [
                shard_ids[shard_bounds[:-1]],
                _pack_arrays(token_counts, shard_bounds),
                _pack_arrays(node_ids, node_bounds),
                np.diff(node_bounds),
            ]
            yield pa.record_batch(columns, ["shard", "counted", "holders", "held"])

    def aggregate_counts(part: pa.Table) -> pa.Table:
        partial_counts = _unpack_arrays(part["counted"], _TOKEN_COUNT_DTYPE)
        local_rows = part.drop_null()
        tokens, token_ids = np.unique(partial_counts["token"], return_inverse=True)
        totals = np.rec.fromarrays(
            [tokens, np.bincount(token_ids, partial_counts["count"])],
            _TOKEN_COUNT_DTYPE,
        )
        entries_per_row = (
            pc.binary_length(part["counted"]).to_numpy() // _TOKEN_COUNT_DTYPE.itemsize
        )
        is_local = np.repeat(part["holders"].is_valid().to_numpy(), entries_per_row)
        token_ids = np.repeat(token_ids, partial_counts["count"] * is_local)
        node_ids = _unpack_arrays(local_rows["holders"], np.int64)
        order = np.flatnonzero(totals["count"][token_ids] > 1)
        order = order[np.argsort(node_ids[order])]
        bounds = _run_bounds(node_ids[order])
        return pa.table(
            {
                "node": node_ids[order[bounds[:-1]]],
                "counted": _pack_arrays(totals[token_ids[order]], bounds),
            }
        )

    sharded = materialize(
        node_texts.mapInArrow(
            shard_batches, "shard long, counted binary, holders binary, held long"
        )
    )
    part_counts = sharded.groupBy("shard").agg(
        ceil(F.sum("held") / (2 * _SHINGLES_PER_SHARD)).alias("parts")
    )
    sharded = skew_join(sharded, materialize(part_counts), ["shard"]).withColumn(
        "own", pmod(F.hash("holders"), col("parts"))
    )
    sharded = sharded.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    sharded = sharded.selectExpr(
        "shard", "part", "counted", "if(part = own, holders, NULL) AS holders"
    )
    grouped = sharded.repartition(num_shards, "shard", "part").groupBy("shard", "part")
    return grouped.applyInArrow(aggregate_counts, "node long, counted binary")


def _is_sampled(hashes: np.ndarray) -> np.ndarray:
    """Sample half of all shingles by hash, which is enough to show that a typical text has too many unique ones."""
    return hashes >> 63 == 0


def _prefilter_nodes(
    nodes: DataFrame, texts: DataFrame, width: int, threshold: Threshold
) -> DataFrame:
    """Drop the nodes that provably have too many unique shingles to meet the threshold. No similar pair is lost.

    Shingles are shuffled as packed arrays to evenly sized shards. A shingle that repeats within a block of texts sends
    only one marker entry to its shard, so common shingles do not cause skew.
    """
    num_shards = _estimate_num_shards(nodes, col("screened") * col("copies"))

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.row_blocks(batches):
            yield _shard_sampled_shingles(
                ShingleSets.of(block["text"], width),
                block["holder"].to_numpy(),
                num_shards,
            )

    def count_shared(shard: pa.Table) -> pa.Table:
        hashes, owner_ids = (
            _unpack_arrays(shard[name], np.int64) for name in ("hashes", "holders")
        )
        order = np.argsort(hashes)
        distinct_owners, counts = np.unique(
            owner_ids[order[_is_repeated(blocks.run_starts(hashes[order]))]],
            return_counts=True,
        )
        return pa.table({"holder": distinct_owners, "shared": counts})

    owner_id = xxhash64("doc_key").alias("holder")
    sharded = texts.select(owner_id, "text").mapInArrow(
        shard_batches, "shard long, hashes binary, holders binary"
    )
    partial_counts = (
        sharded.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(count_shared, "holder long, shared long")
    )
    shared_counts = partial_counts.groupBy("holder").agg(
        F.sum("shared").alias("shared")
    )
    n_unique = col("screened") - coalesce("shared", lit(0))
    with_counts = nodes.select("*", owner_id).join(shared_counts, "holder", "left")
    return with_counts.where(
        threshold.may_link(col("n_shingles") - n_unique, col("n_shingles"))
    )


def _shard_sampled_shingles(
    sets: ShingleSets, owner_ids: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Group a block's sampled shingles by shard. Those repeated in the block all go to one shard chosen per block."""
    sampled = np.flatnonzero(_is_sampled(sets.hashes))
    sampled = sampled[np.argsort(sets.hashes[sampled])]
    hashes, row_ids = (
        sets.hashes[sampled].view(np.int64),
        blocks.segment_ids(sets.bounds)[sampled],
    )
    is_run_start = blocks.run_starts(hashes)
    is_repeated = _is_repeated(is_run_start)
    marker_hashes = hashes[is_run_start & is_repeated]
    shard_ids = np.concatenate(
        [
            np.where(is_repeated, owner_ids.sum() % num_shards, hashes % num_shards),
            marker_hashes % num_shards,
        ]
    )
    hashes = np.concatenate([hashes, marker_hashes])
    row_ids = np.pad(row_ids, (0, len(marker_hashes)), constant_values=len(owner_ids))

    order = np.argsort(shard_ids * (len(owner_ids) + 1) + row_ids)
    bounds = _run_bounds(shard_ids[order])
    packed = [
        _pack_arrays(values, bounds)
        for values in (hashes[order], np.append(owner_ids, _NO_OWNER)[row_ids[order]])
    ]
    return pa.record_batch(
        [shard_ids[order[bounds[:-1]]], *packed], ["shard", "hashes", "holders"]
    )


def _is_repeated(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that belong to a run of length two or more."""
    return ~(is_run_start & np.append(is_run_start, True)[1:])


def _run_bounds(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(blocks.run_starts(values)), len(values))


def _pack_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of `values` into one binary value, which Spark can shuffle without per-element overhead."""
    return blocks.to_string_array(
        np.frombuffer(values.tobytes(), np.uint8), bounds * values.itemsize
    ).view(pa.binary())


def _unpack_arrays(packed: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return blocks.flatten_strings(packed.combine_chunks())[0].view(kind)
