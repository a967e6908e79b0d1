"""Tests for encoding, the token store and token counts, against a reference tokenizer run on whole texts."""

import zlib
from collections import Counter
from itertools import accumulate, chain, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from kintrace.llm import addressable_codes, blocks
from kintrace.llm.encoding import (
    Encoder,
    EncodingConfig,
    CachingEncoder,
    resolve_tokenizer_path,
)
from kintrace.llm.queries import TOKENIZER, paragraph_token_counts, stored_token_ids
from kintrace.llm.token_counts import (
    AllocationRule,
    count_tokens,
    field_sections,
    paragraph_sections,
)
from kintrace.llm.token_store import (
    CHUNK_WIDTHS,
    read_token_store,
    lookup_tokens,
    write_token_store,
)
from tests.comparison import collect_row_counts, table
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000\u0301'.,1aZé×日🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25)


def load_reference_tokenizer(name=TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def encode():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(resolve_tokenizer_path(TOKENIZER)).read_text()
    assert CachingEncoder.suits(tokenizer_json)
    return Encoder(tokenizer_json), CachingEncoder(
        tokenizer_json, EncodingConfig(remembered_pieces=64)
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        EDGE_CASE_FRAGMENTS.map("".join) | st.text(max_size=30), min_size=1, max_size=6
    )
)
def test_caching_preserves_token_ids_and_offsets(encoders, texts):
    texts = pa.array(texts)
    uncached, cached = (
        [*encoder.ids(texts), *vars(encoder.spans(texts)).values()]
        for encoder in encoders
    )
    assert [values.tolist() for values in cached] == [
        values.tolist() for values in uncached
    ]


@pytest.mark.parametrize("kind", [Encoder, CachingEncoder])
def test_special_tokens_are_parsed_unless_specials_as_text_is_set(encode, kind):
    tokenizer_json = Path(resolve_tokenizer_path(TOKENIZER)).read_text()
    text = "a <|endoftext|> b"
    configs = EncodingConfig(), EncodingConfig(specials_as_text=True)
    as_token, as_text = (
        kind(tokenizer_json, config).ids(pa.array([text]))[0].tolist()
        for config in configs
    )
    assert as_token == encode(text).ids
    assert (len(as_token), len(as_text)) == (4, 9)


@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (8,) * 4, (1, 2, 1, 4) * 4])
@pytest.mark.parametrize("count", [1, 511, 512, 513, 5000])
def test_addressable_codes_round_trip_and_support_random_access(widths, count):
    rng = np.random.default_rng(count)
    values = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        np.uint32
    )
    levels = addressable_codes.encode(values, widths)
    positions = rng.permutation(count)
    assert addressable_codes.decode(levels, count).tolist() == values.tolist()
    assert (
        addressable_codes.values_at(levels, positions).tolist()
        == values[positions].tolist()
    )


def test_small_values_use_fewer_levels_and_widths_must_sum_to_32():
    assert (
        len(addressable_codes.encode(np.array([0, 255], np.uint32), CHUNK_WIDTHS)) == 1
    )
    assert (
        len(addressable_codes.encode(np.array([0, 50_256], np.uint32), CHUNK_WIDTHS))
        == 3
    )
    with pytest.raises(ValueError, match="add up to 32"):
        addressable_codes.validate_widths((8, 8))


def test_token_store_round_trips_edge_cases_and_supports_random_access(
    spark, encode, tmp_path, as_if_large
):
    rng, path = Random(4), str(tmp_path)
    rows = [
        *make_edge_case_rows(),
        *[
            (doc_id, make_random_text(rng, 30))
            for doc_id in rng.sample(range(10**12), 300)
        ],
    ]
    write_token_store(
        documents(spark, rows), path, resolve_tokenizer_path(TOKENIZER), end_id=70_000
    )
    stored_rows = read_token_store(spark, path).orderBy("start").collect()
    expected = Counter((doc_id, *encode(text).ids, 70_000) for doc_id, text in rows)
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == sorted(
        (n for n, _ in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]

    token_ids = list(chain.from_iterable(row.ids for row in stored_rows))
    valid_positions = {
        0,
        len(token_ids) - 1,
        *rng.sample(range(len(token_ids)), 2000),
        *(row.start for row in stored_rows),
    }
    positions_df = table(
        spark,
        [(pos,) for pos in [*valid_positions, 0, -1, len(token_ids), None]],
        "position long",
    )
    assert collect_row_counts(lookup_tokens(positions_df, path)) == Counter(
        (pos, token_ids[pos]) for pos in valid_positions
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, []), path, resolve_tokenizer_path(TOKENIZER), end_id=2
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER), end_id=2
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    assert (
        count_tokens(
            documents(spark, []),
            paragraph_sections(),
            resolve_tokenizer_path(TOKENIZER),
        ).collect()
        == []
    )


def test_sample_checksums_and_counts_match_reference(spark, sample, encode):
    ids_by_doc = {
        doc_id: encode(text).ids
        for doc_id, text in sorted(
            read_sample_rows(sample("sf0.01"), "documents", "doc_id", "text")
        )
    }
    starts = accumulate((len(ids) + 1 for ids in ids_by_doc.values()), initial=0)
    checksums = [zlib.crc32(np.array([*ids, 2], "<u4")) for ids in ids_by_doc.values()]
    expected = zip(
        ids_by_doc, starts, (len(ids) + 1 for ids in ids_by_doc.values()), checksums
    )
    assert collect_row_counts(stored_token_ids(spark, sample("sf0.01"))) == Counter(
        expected
    )
    counts_df = (
        paragraph_token_counts(spark, sample("sf0.01"))
        .groupBy("doc_id", "doc_tokens")
        .sum("tokens")
    )
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, len(ids), len(ids)) for doc_id, ids in ids_by_doc.items()
    )


def reference_token_allocation(offsets, parts, rule):
    spans = list(pairwise(accumulate(map(len, parts), initial=0)))
    token_counts = [0.0] * len(parts)
    crossing_counts = [0] * len(parts)
    for start, end in offsets:
        overlaps = {
            n: size
            for n, (low, high) in enumerate(spans)
            if (size := min(end, high) - max(start, low)) > 0
        }
        target_section = {
            "first": min(overlaps),
            "last": max(overlaps),
            "largest": max(overlaps, key=overlaps.get),
        }.get(rule)
        for section, size in overlaps.items():
            token_counts[section] += (
                size / (end - start) if rule == "split" else section == target_section
            )
            crossing_counts[section] += len(overlaps) > 1
    return [
        (*span, round(num_tokens, 6), num_crossing)
        for span, num_tokens, num_crossing in zip(spans, token_counts, crossing_counts)
    ]


@pytest.mark.parametrize(
    ("name", "rule"),
    [
        *[(TOKENIZER, rule) for rule in AllocationRule],
        ("word_bpe_49k.json", AllocationRule.SPLIT),
    ],
)
def test_tokens_crossing_section_boundaries_follow_allocation_rule(spark, name, rule):
    rng = Random(5)
    encode = load_reference_tokenizer(name)
    texts = [
        f"{make_random_text(rng, 8)} international  information 日本 🙂"
        for _ in range(40)
    ]
    boundaries = [sorted(rng.choices(range(len(text)), k=14)) for text in texts]
    split_texts = [
        [text[start:end] for start, end in pairwise([0, *offsets, None])]
        for text, offsets in zip(texts, boundaries)
    ]
    rows = [
        (doc_id, [("part", part or None) for part in parts])
        for doc_id, parts in enumerate(split_texts)
    ]
    docs_df = table(
        spark, rows, "doc_id long, parts array<struct<name: string, text: string>>"
    )
    section_counts = (
        count_tokens(docs_df, col("parts"), resolve_tokenizer_path(name), rule)
        .orderBy("doc_id", "section")
        .collect()
    )
    expected = [
        row
        for parts in split_texts
        for row in reference_token_allocation(
            encode("".join(parts)).offsets, parts, rule
        )
    ]
    assert [
        (row.start, row.end, round(row.tokens, 6), row.crossing_tokens)
        for row in section_counts
    ] == expected


def test_section_counts_sum_to_total_for_edge_cases(spark, encode):
    section_counts = count_tokens(
        documents(spark, make_edge_case_rows()),
        paragraph_sections(),
        resolve_tokenizer_path(TOKENIZER),
    ).collect()
    totals = Counter(
        (doc_id, len(encode(text))) for doc_id, text in make_edge_case_rows()
    )
    assert (
        Counter(
            (row.doc_id, row.doc_tokens) for row in section_counts if row.name == "lead"
        )
        == totals
    )
    assert sum(row.tokens for row in section_counts) == sum(
        num_tokens for _, num_tokens in totals.elements()
    )


def test_fields_and_paragraphs_as_sections(spark):
    docs_df = documents(
        spark, [(1, "One\n\nTwo three\n", None), (2, None, "A title")], "title string"
    )

    def collect_spans(sections):
        counts_df = count_tokens(
            docs_df, sections, resolve_tokenizer_path(TOKENIZER)
        ).orderBy("doc_id", "section")
        return [
            (row.name, row.start, row.end, row.tokens) for row in counts_df.collect()
        ]

    assert collect_spans(paragraph_sections()) == [
        ("lead", 0, 5, 3),
        ("body", 5, 15, 3),
        ("lead", 0, 0, 0),
    ]
    expected_field_spans = [
        ("title", 0, 1, 0),
        ("text", 1, 16, 6),
        ("title", 0, 8, 3),
        ("text", 8, 8, 0),
    ]
    assert collect_spans(field_sections(["title", "text"], " ")) == expected_field_spans
    assert (
        collect_spans(when(col("doc_id") == 1, F.slice(paragraph_sections(), 1, 0)))
        == [(None, 0, 0, 0)] * 2
    )


def test_chunking_preserves_token_counts(spark, monkeypatch):
    rng = Random(6)
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows()[:5],
            *((n, "".join(rng.choices(TEXT_FRAGMENTS, k=2000))) for n in range(9)),
        ],
    )
    expected = collect_row_counts(
        count_tokens(docs_df, paragraph_sections(), resolve_tokenizer_path(TOKENIZER))
    )
    monkeypatch.setattr(blocks, "PIECE_BYTES", 97)
    assert (
        collect_row_counts(
            count_tokens(
                docs_df, paragraph_sections(), resolve_tokenizer_path(TOKENIZER)
            )
        )
        == expected
    )
