"""Split texts into excerpts so that identical byte windows always fall in excerpts with the same anchor.

A window's *anchor* depends only on its content, and consecutive windows with the same anchor form an *excerpt*. There
are three kinds of anchor, used in turn to subdivide the excerpts of a hot anchor (one shared by too many excerpts).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kintrace.llm import blocks
from kintrace.llm.hashing import byte_gram_hashes, mix64, sliding_minima, span_hashes

# The minimum n-gram hash in a window. Within a hot anchor's group, n-grams found in the group's samples are ignored, so
# each near-duplicate is anchored where it differs from the others.
KIND_MINIMIZER = 0
# The single anchor for a group's windows whose n-grams all occur in its samples. Few distinct such windows exist.
KIND_SAMPLED = 1
# A hash of the whole window, which cannot be subdivided further.
KIND_WHOLE_WINDOW = 2

_EXCERPTS_SCHEMA = (
    "doc_key struct<id: long, hash: long, reading: int>, "
    "start long, end long, anchor long, kind long, content long, periodic boolean"
)
# N-grams must be long enough that unrelated texts share none, and short enough that an excerpt covers many windows.
_SHORT_GRAM, _LONGEST_GRAM = 16, 64
_CHUNK_BYTES = blocks.BLOCK_BYTES // 8
_MAX_HASH = np.iinfo(np.uint64).max


def extract_excerpts(texts: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Split each `text` into excerpts, returning their `doc_key`, `start`, `end`, `anchor`, `kind` and `content` hash.

    The key's `reading` field indexes `window_sizes`, and texts with different `reading` values never share an anchor.
    Only `periodic` excerpts can contain the same window twice. When the input texts are themselves excerpts of a hot
    anchor, they use that anchor as their id and also carry its `kind` and `samples` from its group.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, window in group_by_reading(
                batch, batch["doc_key"].field("reading"), window_sizes
            ):
                chunks = (
                    _split_overlapping_chunks(block, window)
                    for block in blocks.row_blocks([group], _CHUNK_BYTES)
                )
                yield from (
                    _extract_block_excerpts(block, window)
                    for block in blocks.row_blocks(chunks, _CHUNK_BYTES)
                )

    return texts.mapInArrow(extract_partition, _EXCERPTS_SCHEMA)


def group_by_reading(
    batch: pa.RecordBatch, readings: pa.Array, window_sizes: Sequence[int]
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield the rows and window size for each distinct value in `readings`."""
    distinct_readings = readings.unique().to_pylist()
    for reading in distinct_readings:
        yield (
            batch
            if len(distinct_readings) == 1
            else batch.filter(readings.to_numpy() == reading)
        ), window_sizes[reading]


def _split_overlapping_chunks(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split each text into chunks with an `offset` column, overlapping so that every window falls in exactly one."""
    data, bounds = blocks.flatten_strings(batch["text"])
    chunk_counts = np.diff(bounds) // _CHUNK_BYTES + 1
    text_indices = np.repeat(np.arange(len(batch)), chunk_counts)
    offsets = _CHUNK_BYTES * blocks.concat_ranges(0 * chunk_counts, chunk_counts)
    if len(text_indices) > len(batch):
        starts = bounds[text_indices] + offsets
        ends = np.minimum(starts + _CHUNK_BYTES + window - 1, bounds[text_indices + 1])
        chunks = pa.array(
            [data[start:end].tobytes() for start, end in zip(starts, ends)]
        )
        batch = (
            batch.drop_columns("text").take(text_indices).append_column("text", chunks)
        )
    return batch.append_column("offset", pa.array(offsets))


def _extract_block_excerpts(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, bounds = blocks.flatten_strings(batch["text"])
    gram_size = max(min(window // 2, _SHORT_GRAM), min(window // 6, _LONGEST_GRAM), 1)
    grams = byte_gram_hashes(data, gram_size)
    use_window_hash = np.zeros(len(batch), bool)
    group_ids = batch["doc_key"].field("reading").to_numpy().astype(np.uint64)
    if "samples" in batch.schema.names:
        group_ids = batch["doc_key"].field("id").to_numpy().view(np.uint64)
        use_window_hash = batch["kind"].to_numpy() == KIND_SAMPLED
        salted_grams = grams + group_ids[blocks.segment_ids(bounds)[: len(grams)]]
        grams[
            np.isin(
                salted_grams, _sampled_grams(group_ids, batch["samples"], gram_size)
            )
        ] = _MAX_HASH
    anchors = sliding_minima(grams, window - gram_size + 1)
    # If the anchor slides out of the window on the next step but the excerpt continues, it contains that anchor twice.
    anchor_expires = grams[: len(anchors)] == anchors
    if use_window_hash.any():
        window_hash_mask = use_window_hash[blocks.segment_ids(bounds)[: len(anchors)]]
        anchors = np.where(window_hash_mask, byte_gram_hashes(data, window), anchors)
        anchor_expires = anchor_expires | window_hash_mask

    text_indices, starts, ends = _find_anchor_runs(anchors, bounds, window)
    first_expiry, last_expiry = np.searchsorted(
        np.flatnonzero(anchor_expires), [starts, ends - window]
    )
    base_offsets = bounds[:-1] - batch["offset"].to_numpy()
    return pa.record_batch(
        {
            "doc_key": batch["doc_key"].take(text_indices),
            "start": starts - base_offsets[text_indices],
            "end": ends - base_offsets[text_indices],
            "anchor": mix64(anchors[starts] + group_ids[text_indices]).view(np.int64),
            "kind": np.select(
                [use_window_hash[text_indices], anchors[starts] == _MAX_HASH],
                [KIND_WHOLE_WINDOW, KIND_SAMPLED],
                KIND_MINIMIZER,
            ),
            "content": span_hashes(data, starts, ends - starts).view(np.int64),
            "periodic": first_expiry < last_expiry,
        }
    )


def _sampled_grams(
    group_ids: np.ndarray, samples: pa.Array, gram_size: int
) -> np.ndarray:
    """Return the n-gram hashes of all samples, each salted with its group id."""
    return np.concatenate(
        [
            byte_gram_hashes(np.frombuffer(sample, np.uint8), gram_size) + group_id
            for group_id, row_index in zip(*np.unique(group_ids, return_index=True))
            for sample in samples[row_index].as_py()
        ]
    )


def _find_anchor_runs(
    anchors: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the text index and start and end byte offsets of each same-anchor run, capped at `window` windows."""
    is_run_start = blocks.run_starts(anchors)
    is_run_start[bounds[bounds < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts, len(anchors))[1:], bounds[text_indices + 1] - window + 1
    )
    split_counts = np.maximum(-((starts - stops) // window), 0)
    starts = np.repeat(starts, split_counts) + window * blocks.concat_ranges(
        np.zeros_like(split_counts), split_counts
    )
    return (
        np.repeat(text_indices, split_counts),
        starts,
        np.minimum(np.repeat(stops, split_counts), starts + window) + window - 1,
    )
