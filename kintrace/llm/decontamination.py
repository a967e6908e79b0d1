"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its minimum-hash k-gram. Identical windows select the same k-gram, so joining
document and benchmark item fingerprints finds every shared window. Each fingerprint carries its context words, which
are used to expand a match to the full windows around it and look those up among the benchmark's windows. This compares
the actual words, so hash collisions cannot cause false positives. It also avoids a many-to-many join when a phrase
occurs in many documents and many items.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from kintrace.llm import blocks
from kintrace.llm.blocks import Words
from kintrace.llm.corpus import doc_key, to_keyed_rows, valid_utf8_text
from kintrace.llm.hashing import gram_hashes, mix64, sliding_minima, span_hashes
from kintrace.llm.key_filter import HashFilter, build_hash_filter, sparse_join
from kintrace.llm.spans import merge_spans, total_length
from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize

_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: long, window: int, start: long, context: array<string>>>"
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for detecting shared spans of `window` words. The k-gram size `gram` only affects performance: shorter
    k-grams produce fewer fingerprints but more spurious candidate matches.
    """

    window: int = 10
    gram: int = 7


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, the word `spans` it shares with benchmark items, and those `item_ids`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word matches if it is part
    of a sequence equal to `window` consecutive words of an item, or to an entire shorter item. Spans are maximal,
    zero-based and end-exclusive. `n_hit` is their total length, and `contaminated` is true if there are any.

    Null texts in either table are treated as empty. Duplicate `item_id` values are listed once, and items with a null
    id still match but are not listed. Duplicate documents each get an output row. An empty benchmark matches nothing.
    """
    word_counts, matches, item_lists = _find_shared_spans(docs, benchmark, config)
    doc_spans = matches.groupBy("doc_key", "holders").agg(
        collect_set("span").alias("spans")
    )
    doc_spans = skew_join(
        doc_spans.withColumn("spans", merge_spans(col("spans"))),
        item_lists,
        ["holders"],
    )
    doc_spans = doc_spans.groupBy("doc_key").agg(
        flatten(collect_list("spans")).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
    doc_spans = doc_spans.withColumn("spans", merge_spans(col("spans")))
    spans, item_ids = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    return skew_join(word_counts, doc_spans, ["doc_key"], "left").select(
        col("doc_key.id").alias("doc_id"),
        "n_words",
        total_length(spans).alias("n_hit"),
        (size(spans) > 0).alias("contaminated"),
        spans,
        item_ids,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    _, matches, _ = _find_shared_spans(docs, benchmark, config)
    return sparse_join(
        to_keyed_rows(docs),
        materialize(matches.select("doc_key").distinct()),
        "left_anti",
    ).select("row.*")


def _find_shared_spans(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, ...]:
    """Return three DataFrames: each row's `doc_key` and `n_words`; each key's matching windows, which may overlap, as a
    `span` and `holders` (a hash of the matching item ids); and a lookup table from `holders` to `item_ids`.

    The corpus is scanned once. A fixed-size filter of benchmark fingerprints prunes non-matches before the shuffle.
    """
    item_fingerprints = materialize(
        _winnow(benchmark.select("item_id", valid_utf8_text()), config)
    )
    item_fingerprints = item_fingerprints.select("item_id", inline("prints"))
    window_sizes = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]
    prefilter = _BenchmarkFilter(
        window_sizes, build_hash_filter(item_fingerprints, "fingerprint")
    )
    winnowed_docs = materialize(
        _winnow(docs.select(doc_key(), valid_utf8_text()), config, prefilter)
    )

    passages = (
        _expand_to_windows(item_fingerprints)
        .groupBy("passage")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    passages = materialize(passages.withColumn("holders", xxhash64("item_ids")))
    doc_fingerprints = winnowed_docs.select("doc_key", inline("prints"))
    candidates = skew_join(
        doc_fingerprints,
        item_fingerprints.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    matches = skew_join(
        _expand_to_windows(candidates),
        passages.select("passage", "holders"),
        ["passage"],
    )
    item_lists = passages.select("holders", "item_ids").distinct()
    return (
        winnowed_docs.drop("prints"),
        matches.select("doc_key", "span", "holders"),
        item_lists,
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per full window around it, with the window's `passage` text and `span`."""
    offset, window = col("offset"), col("window")
    windows = fingerprints.withColumn(
        "offset", explode(sequence(lit(0), size("context") - window))
    )
    start = col("start") + offset
    span = struct(start.alias("start"), (start + window).alias("end"))
    return windows.withColumns(
        {
            "passage": concat_ws(" ", F.slice("context", offset + 1, window)),
            "span": span,
        }
    )


@dataclass(frozen=True)
class _BenchmarkFilter:
    """Document prefilter: the benchmark's window sizes (`windows`) and a membership filter of its `fingerprints`."""

    windows: Sequence[int]
    fingerprints: HashFilter


def _winnow(
    texts: DataFrame, config: WinnowingConfig, prefilter: _BenchmarkFilter | None = None
) -> DataFrame:
    """Fingerprint each text, returning its first column, `n_words` and `prints`. Pass `prefilter` for documents only."""
    key_field = texts.schema[0]

    def select_fingerprints(words: Words) -> Iterator[np.ndarray]:
        hashes = span_hashes(words.data, words.starts, words.sizes)
        window_sizes = np.minimum(words.counts, config.window)
        for window in (
            prefilter.windows
            if prefilter
            else np.unique(window_sizes[window_sizes > 0]).tolist()
        ):
            counts = (
                words.counts
                if prefilter
                else np.where(window_sizes == window, words.counts, 0)
            )
            starts = blocks.concat_ranges(
                words.bounds[:-1], np.maximum(counts - window + 1, 0)
            )
            positions, fingerprints = _select_min_grams(
                hashes, starts, window, min(window, config.gram)
            )
            mask = (
                prefilter.fingerprints.may_hold(fingerprints)
                if prefilter
                else slice(None)
            )
            yield np.stack(
                [
                    positions,
                    fingerprints.view(np.int64),
                    np.full_like(positions, window),
                ]
            )[:, mask]

    def winnow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.row_blocks(batches):
            words = _split_lowercase_words(block["text"])
            selected = np.concatenate(
                [np.empty((3, 0), np.int64), *select_fingerprints(words)], axis=1
            )
            fingerprints = _attach_context(
                words, *selected[:, selected[0].argsort()], config.gram
            )
            yield pa.record_batch(
                {
                    key_field.name: block[key_field.name],
                    "n_words": words.counts,
                    "prints": fingerprints,
                }
            )

    return texts.mapInArrow(
        winnow_partition,
        f"{key_field.name} {key_field.dataType.simpleString()}, n_words long, prints {_FINGERPRINTS_SCHEMA}",
    )


def _split_lowercase_words(texts: pa.Array) -> Words:
    data, bounds = blocks.flatten_strings(texts)
    letter_mask = blocks.is_ascii_letter(data)
    return Words.find(
        data | letter_mask.view(np.uint8) << 5,
        bounds,
        letter_mask | (data - ord("0") < 10) | (data >= 0x80),
    )


def _select_min_grams(
    hashes: np.ndarray, starts: np.ndarray, window: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of the minimum-hash k-grams (leftmost on ties) of the windows at `starts`."""
    grams = gram_hashes(hashes, gram_size)
    sort_keys = grams >> 32 << 32 | np.arange(len(grams), dtype=np.uint64)
    positions = (
        sliding_minima(sort_keys, window - gram_size + 1)[starts] & 0xFFFFFFFF
    ).view(np.int64)
    positions = positions[blocks.run_starts(positions)]
    return positions, mix64(grams[positions] + window)


def _attach_context(
    words: Words,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    window_sizes: np.ndarray,
    gram_size: int,
) -> pa.Array:
    """Group fingerprints by text, adding the words of all windows around each as a `context` beginning at `start`."""
    bounds = np.searchsorted(positions, words.bounds)
    text_indices = blocks.segment_ids(bounds)
    local_positions = positions - words.bounds[text_indices]
    lookback = np.minimum(np.maximum(window_sizes - gram_size, 0), local_positions)
    sizes = lookback + np.minimum(
        window_sizes, words.bounds[text_indices + 1] - positions
    )
    fields = {
        "fingerprint": fingerprints,
        "window": window_sizes.astype(np.int32),
        "start": local_positions - lookback,
        "context": blocks.to_list_array(
            words.strings(blocks.concat_ranges(positions - lookback, sizes)),
            blocks.sizes_to_bounds(sizes),
        ),
    }
    return blocks.to_list_array(pa.record_batch(fields).to_struct_array(), bounds)
