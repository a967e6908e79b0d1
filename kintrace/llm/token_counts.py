"""Per-field or per-section token counts that sum to the document's token count.

Encoding sections separately yields different tokens than a model sees, because tokens merge across section boundaries.
Each document is therefore encoded once in full, and the tokens' character spans are interval-joined to the sections. A
token that overlaps multiple sections is assigned by an `AllocationRule`. The join runs within a task, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    size,
    split,
    struct,
    transform,
    when,
)

from kintrace.functions import ColumnOrName, as_column
from kintrace.llm import blocks
from kintrace.llm.corpus import doc_id
from kintrace.llm.encoding import Encoder, EncodingConfig, broadcast_encoder

_RESULT_SCHEMA = (
    "doc_id long, section long, name string, start long, end long, "
    "tokens double, crossing_tokens long, doc_tokens long"
)


class AllocationRule(StrEnum):
    """How to allocate a token that overlaps multiple sections."""

    FIRST = "first"
    LAST = "last"
    # Assign to the section with the largest character overlap; ties go to the first.
    LARGEST = "largest"
    # Split across sections in proportion to character overlap.
    SPLIT = "split"


def paragraph_sections(text: ColumnOrName = "text") -> Column:
    """Split a text into sections after each run of newlines. The first is named `lead` and the rest `body`."""
    paragraphs = split(
        coalesce(as_column(text).cast("string"), lit("")), r"(?<=\n)(?=[^\n])"
    )
    return transform(
        paragraphs,
        lambda paragraph, i: _section_struct(
            when(i == 0, "lead").otherwise("body"), paragraph
        ),
    )


def field_sections(names: Sequence[str], separator: str = "\n") -> Column:
    """Build one section per named column. Each separator counts towards the preceding field."""
    suffixes = [separator] * (len(names) - 1) + [""]
    texts = [
        concat_ws("", col(name).cast("string"), lit(suffix))
        for name, suffix in zip(names, suffixes)
    ]
    return array(
        *[_section_struct(lit(name), text) for name, text in zip(names, texts)]
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: AllocationRule = AllocationRule.LARGEST,
    encoding: EncodingConfig = EncodingConfig(),
) -> DataFrame:
    """Return one row per `doc_id` and zero-based `section`, with its `name`, character span and `tokens` count.

    `sections` is an array of `name` and `text` structs, as returned by `paragraph_sections` or `field_sections`. The
    document is the concatenation of those texts. `tokens` sums to `doc_tokens`, and `crossing_tokens` counts the tokens
    that a section shares with another.

    A null or empty section has zero tokens, and a row with no sections gets one empty section with a null name. Null
    and duplicate ids are preserved, and each row is counted independently. With byte-level BPE, long documents are
    encoded in chunks without affecting the tokenization.
    """
    get_encoder, rule = broadcast_encoder(
        docs.sparkSession, tokenizer_path, encoding
    ), AllocationRule(rule)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.row_blocks(batches):
            yield _count_block_tokens(block, get_encoder(), rule)

    null_string = lit(None).cast("string")
    typed_sections = transform(
        sections,
        lambda s: _section_struct(s["name"].cast("string"), s["text"].cast("string")),
    )
    df = docs.select(doc_id(), typed_sections.alias("sections"))
    filled_sections = when(size("sections") > 0, col("sections")).otherwise(
        array(_section_struct(null_string, null_string))
    )
    texts = transform(
        filled_sections["text"], lambda text: make_valid_utf8(coalesce(text, lit("")))
    )
    df = df.select(
        "doc_id", filled_sections["name"].alias("names"), texts.alias("texts")
    )
    lengths = transform("texts", lambda text: length(text)).alias("lengths")
    return df.select(
        "doc_id", "names", lengths, concat_ws("", "texts").alias("text")
    ).mapInArrow(count_partition, _RESULT_SCHEMA)


def _section_struct(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


def _count_block_tokens(
    block: pa.RecordBatch, encoder: Encoder, rule: AllocationRule
) -> pa.RecordBatch:
    """Count tokens per section, using block-wide character offsets so that one interval join covers all documents."""
    section_bounds = blocks.sizes_to_bounds(block["lengths"].value_lengths().to_numpy())
    offsets = blocks.sizes_to_bounds(block["lengths"].flatten().to_numpy())
    doc_offsets = offsets[section_bounds]
    doc_idx = blocks.segment_ids(section_bounds)

    chunk_offsets, counts = doc_offsets[:-1], []
    for chunk in blocks.iter_chunks(block["text"], encoder.next_cut):
        tokens = encoder.spans(chunk)
        chunk_start, doc_end = (
            np.repeat(positions, np.diff(tokens.bounds))
            for positions in (chunk_offsets, doc_offsets[1:])
        )
        # Tokenizers that trim offsets give whitespace an empty span. Treat it as the one character at that position.
        starts = np.minimum(chunk_start + tokens.starts, doc_end - 1)
        ends = np.maximum(chunk_start + tokens.ends, starts + 1)
        counts.append(
            [np.diff(tokens.bounds), *_allocate_tokens(starts, ends, offsets, rule)]
        )
        chunk_offsets = chunk_offsets + pc.utf8_length(chunk).to_numpy()
    doc_tokens, section_tokens, crossing_tokens = map(sum, zip(*counts))
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_idx),
            "section": np.arange(len(doc_idx)) - section_bounds[doc_idx],
            "name": block["names"].flatten(),
            "start": offsets[:-1] - doc_offsets[doc_idx],
            "end": offsets[1:] - doc_offsets[doc_idx],
            "tokens": section_tokens,
            "crossing_tokens": crossing_tokens,
            "doc_tokens": doc_tokens[doc_idx],
        }
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, ...]:
    """Return the allocated and boundary-crossing token counts for each section delimited by `offsets`."""
    n_sections = len(offsets) - 1
    first = np.searchsorted(offsets, starts, "right") - 1
    last = np.searchsorted(offsets, ends) - 1
    contained_counts = np.bincount(first[first == last], minlength=n_sections).astype(
        float
    )

    crossing = np.flatnonzero(first != last)
    n_spanned = last[crossing] - first[crossing] + 1
    token = np.repeat(crossing, n_spanned)
    section = blocks.concat_ranges(first[crossing], n_spanned)
    overlap = np.minimum(ends[token], offsets[section + 1]) - np.maximum(
        starts[token], offsets[section]
    )
    if rule == AllocationRule.SPLIT:
        weights = overlap / (ends[token] - starts[token])
    else:
        sort_key = {
            AllocationRule.FIRST: section,
            AllocationRule.LAST: -section,
            AllocationRule.LARGEST: -overlap,
        }[rule]
        weights = np.zeros(len(token))
        weights[np.lexsort((sort_key, token))[blocks.run_starts(token)]] = 1
    return contained_counts + np.bincount(section, weights, n_sections), np.bincount(
        section[overlap > 0], minlength=n_sections
    )
