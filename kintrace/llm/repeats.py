"""Remove long repeated substrings using matching statistics over run-length indexes.

An index of the whole corpus would not fit on one machine, so the corpus is sharded to co-locate equal substrings.
Texts are split into excerpts such that equal substrings have equal anchors, and each anchor is processed independently:

* Most anchors occur once, so their excerpts contain no repeats. Only their hashes are shuffled.
* Identical excerpts are reduced to two copies, and the result is joined back to every occurrence.
* All excerpts of an anchor go into one run-length index, whose matching statistics identify the shared substrings.
* An anchor with too many distinct excerpts for one index is split by finer anchors and processed recursively.

A text has up to two encodings (*readings*): raw bytes and a short hash per word. Both go through the same jobs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from kintrace.llm import blocks
from kintrace.llm.corpus import doc_id, doc_key, text_or_empty
from kintrace.llm.excerpts import (
    KIND_MINIMIZER,
    KIND_WHOLE_WINDOW,
    group_by_reading,
    extract_excerpts,
)
from kintrace.llm.key_filter import sparse_join, split_by_key
from kintrace.llm.run_length_index import RunLengthIndex
from kintrace.llm.shingles import word_hashes
from kintrace.llm.spans import slice_bytes, remove_spans, merge_spans, total_length
from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize, materialized

_EXCERPT_KEY = ["anchor", "content"]
_SAMPLES_PER_ANCHOR = 16
_EARLY_SPLIT = 8
_AS_BYTES, _AS_WORDS = 0, 1
_BYTES_PER_WORD = 2
# Anchors are batched into one index up to roughly this size, so that its arrays still fit in the CPU cache.
_SHARD_BYTES = 1 << 16


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting repeated substrings of at least `min_length` bytes.

    An anchor is split before its distinct excerpts exceed `index_bytes`, which bounds task memory and never affects
    the result. A long passage of short words can fall below `min_length`. If `passage_words` is set, repeated
    sequences of that many words are also reported, ignoring case and whitespace. There are no false negatives, and
    two different words have a 1 in 65,536 chance of a hash collision.
    """

    min_length: int = 400
    index_bytes: int = 2 << 20
    passage_words: int | None = None

    @property
    def windows(self) -> list[int]:
        """The minimum match length in bytes for each reading."""
        return [
            self.min_length,
            *([self.passage_words * _BYTES_PER_WORD] if self.passage_words else []),
        ]


def remove_repeats(docs: DataFrame, rules: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `spans` of removed bytes, `n_removed` and `kept` bytes.

    A byte is removed if it lies in a substring of `min_length` UTF-8 bytes that also starts at another position in any
    document, overlapping or not. All occurrences are removed, including the first, and repeats are detected on the
    original input. `text` is `kept` with the replacement character wherever a removal splits a character. If enabled
    in `rules`, `passages` holds the maximal spans of repeated word sequences as word offsets. These are not removed.

    Null text is treated as empty. Duplicate rows count as repeats of each other, and each gets an output row. Null ids
    pass through. Long texts are processed in chunks, so a Python worker needs only a few times their size in memory.
    """
    texts = docs.select(
        doc_id(), doc_key(), text_or_empty().cast("binary").alias("text")
    )
    readings = _tag_with_reading(texts, _AS_BYTES)
    span_aggs = [_merge_spans(_AS_BYTES).alias("spans")]
    passage_cols = []
    if rules.passage_words:
        readings = readings.union(
            _tag_with_reading(_encode_as_word_hashes(texts.drop("doc_id")), _AS_WORDS)
        )
        span_aggs.append(
            transform(_merge_spans(_AS_WORDS), _to_word_span).alias("passages")
        )
        passage_cols.append(coalesce("passages", array()).alias("passages"))
    repeated_spans = _find_repeated_spans(
        _find_recurring_excerpts(readings, rules), readings, rules
    )
    repeated_spans = repeated_spans.select("doc_key.*", "start", "end").withColumn(
        "doc_key", struct("id", "hash")
    )

    text = col("text")
    spans = coalesce("spans", array())
    kept_bytes = when(size(spans) > 0, remove_spans(text, spans)).otherwise(text)
    return sparse_join(
        texts, materialize(repeated_spans.groupBy("doc_key").agg(*span_aggs)), "left"
    ).select(
        "doc_id",
        length(text).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        spans.alias("spans"),
        kept_bytes.alias("kept"),
        make_valid_utf8(kept_bytes.cast("string")).alias("text"),
        *passage_cols,
    )


def _tag_with_reading(texts: DataFrame, reading: int) -> DataFrame:
    return texts.select(
        col("doc_key").withField("reading", lit(reading)).alias("doc_key"), "text"
    )


def _encode_as_word_hashes(texts: DataFrame) -> DataFrame:
    """Replace each word with a short hash and materialize the result."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.row_blocks(batches):
            yield pa.record_batch(
                {"doc_key": block["doc_key"], "text": _hash_words(block["text"])}
            )

    return materialize(texts.mapInArrow(encode_batches, texts.schema))


def _hash_words(texts: pa.Array) -> pa.Array:
    hashed_chunks = map(word_hashes, blocks.iter_chunks(texts))
    hash_bytes, word_counts = zip(
        *[
            (hashes.astype(f"<u{_BYTES_PER_WORD}").view(np.uint8), counts)
            for hashes, counts in hashed_chunks
        ]
    )
    return blocks.to_string_array(
        np.concatenate(hash_bytes),
        _BYTES_PER_WORD * blocks.sizes_to_bounds(sum(word_counts)),
    ).view(pa.binary())


def _to_word_span(span: Column) -> Column:
    start = ceil(span["start"] / _BYTES_PER_WORD)
    end = floor(span["end"] / _BYTES_PER_WORD)
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(reading: int) -> Column:
    """Return an aggregate expression that merges a document's spans for the given reading."""
    return merge_spans(
        collect_set(when(col("reading") == reading, struct("start", "end")))
    )


def _find_recurring_excerpts(texts: DataFrame, rules: RepeatConfig) -> DataFrame:
    """Materialize the excerpts whose anchor recurs. The rest are deleted from disk before any text is shuffled."""
    with materialized(extract_excerpts(texts, rules.windows)) as excerpts:
        anchors = excerpts.groupBy("anchor").agg(_may_match().alias("recurs"))
        with materialized(
            anchors.where("recurs").select("anchor")
        ) as recurring_anchors:
            return materialize(
                sparse_join(excerpts, recurring_anchors, "left_semi", key="anchor")
            )


def _find_repeated_spans(
    excerpts: DataFrame, texts: DataFrame, rules: RepeatConfig
) -> DataFrame:
    """Return spans, keyed by `doc_key`, that cover the repeated substrings in the materialized `excerpts`."""
    candidates = materialize(_deduplicate_excerpts(excerpts, rules).where("indexed"))
    matches = _indexed_matches(
        _attach_excerpt_bytes(candidates.where("NOT crowded"), texts), rules
    )
    if not candidates.where("crowded").isEmpty():
        crowded_excerpts = materialize(
            _attach_excerpt_bytes(candidates.where("crowded"), texts)
        )
        matches = matches.unionByName(_crowded_matches(crowded_excerpts, rules))
    start, end = (col("start") + col(offset) for offset in ("first", "last"))
    return skew_join(excerpts, matches, _EXCERPT_KEY).select(
        "doc_key", start.alias("start"), end.alias("end")
    )


def _may_match() -> Column:
    """Aggregate whether an anchor may have a match. A `periodic` excerpt has its anchor twice and may match itself."""
    return (count("*") > 1) | bool_or("periodic")


def _deduplicate_excerpts(excerpts: DataFrame, rules: RepeatConfig) -> DataFrame:
    """Return one location per distinct excerpt, its number of `copies`, and two flags for its anchor.

    `indexed` means the anchor may have matches, and `crowded` means it exceeds the size limit and must be split.
    """
    location = F.min(struct("doc_key", "start", "end")).alias("place")
    deduplicated = excerpts.groupBy(*_EXCERPT_KEY, "periodic", "kind").agg(
        count("*").alias("copies"), location
    )
    deduplicated = deduplicated.select("*", "place.*").drop("place")
    capacity = lit(
        [rules.index_bytes * window / rules.min_length for window in rules.windows]
    )[F.max("doc_key.reading")]
    # The first split is cheap and balances the tasks. The second emits one row per window, so it is a last resort.
    size_limit = when(
        F.max("kind") == KIND_MINIMIZER, capacity / _EARLY_SPLIT
    ).otherwise(capacity)
    is_crowded = (F.max("kind") != KIND_WHOLE_WINDOW) & (
        F.sum(col("end") - col("start")) > size_limit
    )
    needs_index = _may_match() | (F.max("copies") > 1)
    anchor_flags = deduplicated.groupBy("anchor").agg(
        needs_index.alias("indexed"), is_crowded.alias("crowded")
    )
    return skew_join(deduplicated, anchor_flags, ["anchor"])


def _attach_excerpt_bytes(excerpts: DataFrame, texts: DataFrame) -> DataFrame:
    """Slice each excerpt's bytes from its source text. Only referenced texts are shuffled, each at most once."""
    excerpts_by_doc = excerpts.groupBy("doc_key").agg(
        collect_list(
            struct(*_EXCERPT_KEY, "kind", "crowded", "copies", "start", "end")
        ).alias("excerpts")
    )
    source_docs = (
        split_by_key(texts, excerpts)[0]
        .dropDuplicates(["doc_key"])
        .join(excerpts_by_doc, "doc_key")
    )
    with_text = transform(
        "excerpts",
        lambda x: x.withField("text", slice_bytes(col("text"), x["start"], x["end"])),
    )
    return source_docs.select("doc_key.reading", inline(with_text)).drop("start", "end")


def _indexed_matches(bodies: DataFrame, rules: RepeatConfig) -> DataFrame:
    """Return the offset range, from `first` up to `last`, covered by each excerpt's long matches.

    An excerpt is shorter than twice the minimum match length, so all its matches overlap and each copy gets one span.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _align_batches_to_anchors(
            blocks.row_blocks(batches, min(rules.index_bytes, _SHARD_BYTES))
        ):
            for shard, window in group_by_reading(
                block, block["reading"], rules.windows
            ):
                yield _find_long_matches(shard, window)

    partitioned = bodies.select(*_EXCERPT_KEY, "reading", "copies", "text").repartition(
        "anchor"
    )
    output_schema = "anchor long, content long, first long, last long"
    return partitioned.sortWithinPartitions("reading", "anchor").mapInArrow(
        match_batches, output_schema
    )


def _find_long_matches(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, bounds = blocks.flatten_strings(shard["text"])
    index = RunLengthIndex.build(data, bounds, twice=shard["copies"].to_numpy() > 1)
    match_lengths = index.matching_statistics()[: len(data)]
    starts = np.flatnonzero(match_lengths >= window)
    row_ids = np.searchsorted(bounds, starts, side="right") - 1
    first_matches = np.flatnonzero(blocks.run_starts(row_ids))
    row_ids = row_ids[first_matches]
    ends = np.maximum.reduceat(starts + match_lengths[starts], first_matches)
    matched_keys = shard.select(_EXCERPT_KEY).take(row_ids)
    first_offsets = pa.array(starts[first_matches] - bounds[row_ids])
    return matched_keys.append_column("first", first_offsets).append_column(
        "last", pa.array(ends - bounds[row_ids])
    )


def _align_batches_to_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no anchor crosses a batch boundary. Each anchor's rows must be contiguous."""
    pending = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        if last_anchor_start := int(np.argmax(anchors == anchors[-1])):
            yield pa.concat_batches([*pending, batch[:last_anchor_start]])
            pending = []
        pending.append(batch[last_anchor_start:])
    if pending:
        yield pa.concat_batches(pending)


def _crowded_matches(bodies: DataFrame, rules: RepeatConfig) -> DataFrame:
    """Like `_indexed_matches`, for anchors with too many distinct excerpts, typically caused by near-duplicates.

    The excerpts are treated as a separate corpus and split by finer anchors.
    """
    bucket = pmod("content", lit(_SAMPLES_PER_ANCHOR)).alias("slot")
    samples = bodies.groupBy("anchor", bucket).agg(
        min_by("text", "content").alias("text")
    )
    samples = materialize(
        samples.groupBy("anchor").agg(collect_list("text").alias("samples"))
    )
    excerpt_doc_key = struct(
        col("anchor").alias("id"), col("content").alias("hash"), "reading"
    ).alias("doc_key")
    replicated = bodies.withColumn(
        "copy", explode(sequence(lit(1), least("copies", lit(2))))
    )
    with_samples = skew_join(replicated, samples, ["anchor"], "left").select(
        excerpt_doc_key, "text", "kind", "samples"
    )
    excerpts = materialize(extract_excerpts(with_samples, rules.windows))
    spans = _find_repeated_spans(
        excerpts, bodies.select(excerpt_doc_key, "text"), rules
    )
    match_ranges = spans.groupBy("doc_key.id", "doc_key.hash").agg(
        F.min("start"), F.max("end")
    )
    return match_ranges.toDF(*_EXCERPT_KEY, "first", "last")
