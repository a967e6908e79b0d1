"""Tests for the run-length index and repeated substring removal, using brute-force references."""

import hashlib
import re
from collections import Counter
from itertools import compress
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kintrace.llm import blocks, repeats
from kintrace.llm.queries import repeated_substrings
from kintrace.llm.repeats import RepeatConfig, remove_repeats
from kintrace.llm.run_length_index import RunLengthIndex
from tests.comparison import collect_row_counts
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)

TEXT_FRAGMENTS = ["a", "b", "a" * 31, "ab" * 16, make_random_text(Random(1), 7, "ab")]
LONG_REPEATS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=4).map("".join)


def build_index(texts):
    return RunLengthIndex.build(*blocks.flatten_strings(pa.array(texts, pa.string())))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("ab\x00", max_size=40) | LONG_REPEATS, min_size=1, max_size=5))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert build_index(texts).matching_statistics().tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=20) | LONG_REPEATS, st.booleans()),
        min_size=1,
        max_size=5,
    )
)
def test_duplicate_flag_is_equivalent_to_indexing_string_twice(flagged_texts):
    texts, is_duplicate = zip(*flagged_texts)
    flagged_index = RunLengthIndex.build(
        *blocks.flatten_strings(pa.array(texts)), np.array(is_duplicate)
    )
    duplicated_index = build_index([*texts, *compress(texts, is_duplicate)])
    assert (
        flagged_index.matching_statistics().tolist()
        == duplicated_index.matching_statistics().tolist()
    )


def test_duplicates_add_at_most_two_runs():
    text = make_random_text(Random(8), 300)
    assert len(build_index([text] * 50).symbols) <= len(build_index([text]).symbols) + 2


def brute_force_remove_repeats(rows, length):
    """Yield each row's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        keep_mask = bytearray(b"\1" * len(text))
        for start, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                keep_mask[start : start + length] = bytes(length)
        yield doc_id, len(text), tuple(
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ), bytes(compress(text, keep_mask))


def assert_matches_brute_force(spark, rows, config):
    result_rows = remove_repeats(documents(spark, rows), config).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(brute_force_remove_repeats(rows, config.min_length))
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in result_rows)


def test_injected_repeats_and_edge_cases_match_brute_force(spark):
    rng = Random(9)
    passage = make_random_text(rng, 90)
    original = make_random_text(rng, 900)
    boundary_text = make_random_text(rng, 200, "abcdefgh")
    texts = [
        *[
            f"{make_random_text(rng, 50)} {passage} {make_random_text(rng, 50)}"
            for _ in range(5)
        ],
        *[
            replace_random_words(rng, original, num_edits)
            for num_edits in (0, 0, 1, 5, 12)
        ],
        *[f"{delimiter}{boundary_text[:399]}{delimiter}" for delimiter in "12"],
        *[f"{delimiter}{boundary_text[400:800]}{delimiter}" for delimiter in "12"],
        (make_random_text(rng, 80) + "|") * 2,
        *["é" * 200, "è" * 201, "abc" * 700, passage[:300], passage[300:]],
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], RepeatConfig()
    )


def test_finds_repeats_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(blocks, "PIECE_BYTES", 1 << 17)
    long_text = make_edge_case_rows()[5][1].replace("é", "e")
    rows = [
        (0, long_text),
        *[(n, long_text[(n << 17) - 50 * n :][:420]) for n in range(1, 9)],
        (9, ""),
        (10, None),
    ]
    actual = (
        remove_repeats(documents(spark, rows), RepeatConfig(passage_words=51))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(map(tuple, row.spans)) for row in actual] == [
        spans for *_, spans, _ in brute_force_remove_repeats(rows, 400)
    ]
    assert [tuple(map(tuple, row.passages)) for row in actual] == list(
        brute_force_repeated_passages(rows)
    )


@pytest.mark.parametrize("length", [1, 13, 20])
def test_finds_short_repeats_in_small_alphabet(spark, length):
    rng = Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(120))) + chr(0x100 + n)
        for n in range(80)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), RepeatConfig(length))


def test_finds_self_overlapping_repeats_at_any_period(spark):
    rng, texts = Random(20), []
    for period in (1, 2, 7, 63, 64, 65, 200, 336, 337, 338, 399, 400):
        for extra in (-1, 0, 1, 150):
            unit = (
                chr(0x21 + len(texts))
                + make_random_text(rng, 200, "rstuvwxyz")[: period - 1]
            )
            texts.append(
                f"{make_random_text(rng, 5)}~{(unit * 600)[: 400 + period + extra]}~{make_random_text(rng, 5)}"
            )
    assert_matches_brute_force(spark, list(enumerate(texts)), RepeatConfig())


def test_splitting_oversized_near_duplicate_group_preserves_result(
    spark, monkeypatch, as_if_large
):
    rng = Random(10)
    split_calls = []
    split_fn = repeats._crowded_matches
    monkeypatch.setattr(
        repeats,
        "_crowded_matches",
        lambda *args: split_calls.append(1) or split_fn(*args),
    )
    original = make_random_text(rng, 130)
    parents = [replace_random_words(rng, original, 1) for _ in range(100)]
    texts = [replace_random_words(rng, rng.choice(parents), 1) for _ in range(300)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), RepeatConfig(index_bytes=20_000)
    )
    assert 1 <= len(split_calls) <= 2


def test_index_size_limit_holds_for_many_overlapping_substrings(spark, monkeypatch):
    rng = Random(21)
    sizes = []
    match_fn = repeats._indexed_matches

    def record_sizes_and_match(excerpts_df, config):
        sizes.extend(
            size
            for _, size in excerpts_df.groupBy("anchor")
            .agg(F.sum(F.length("text")))
            .collect()
        )
        return match_fn(excerpts_df, config)

    monkeypatch.setattr(repeats, "_indexed_matches", record_sizes_and_match)
    original = make_random_text(rng, 40, "abcdefgh") + "-" * 45
    substrings = {
        original[rng.randrange(100) :][: rng.randrange(40, 300)] for _ in range(3000)
    }
    assert_matches_brute_force(
        spark,
        list(enumerate([*substrings, original[::-1]])),
        RepeatConfig(40, index_bytes=600),
    )
    assert max(sizes) <= 600


def brute_force_repeated_passages(rows, length=51):
    """Yield each row's word spans covered by a repeated n-gram of `length` words."""
    texts = [tuple((text or "").encode().lower().split()) for _, text in rows]
    ngram_counts = Counter(
        hash(words[start : start + length])
        for words in texts
        for start in range(len(words) - length + 1)
    )
    for words in texts:
        repeat_mask = bytearray(len(words))
        for start in range(len(words) - length + 1):
            if ngram_counts[hash(words[start : start + length])] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        yield tuple(run.span() for run in re.finditer(b"\1+", repeat_mask))


def test_repeated_passages_below_byte_threshold_are_flagged_but_not_removed(spark):
    rng = Random(22)
    at_word_threshold = make_random_text(rng, 51, "abcdefgh")
    below_word_threshold = make_random_text(rng, 50, "abcdefgh")
    passages = [
        at_word_threshold,
        at_word_threshold.upper().replace(" ", "\n"),
        below_word_threshold,
        below_word_threshold,
    ]
    rows = [
        (n, f"{make_random_text(rng, 10 * n)} {passage} {make_random_text(rng, 9)}")
        for n, passage in enumerate(passages)
    ]
    rows += make_edge_case_rows()
    actual = remove_repeats(
        documents(spark, rows), RepeatConfig(passage_words=51)
    ).collect()
    expected = Counter(
        zip([doc_id for doc_id, _ in rows], brute_force_repeated_passages(rows))
    )
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.passages))) for row in actual)
        == expected
    )
    assert {(row.doc_id, row.n_removed > 0) for row in actual if row.passages} == {
        (0, False),
        (1, False),
        (-9, True),
    }


def test_equal_length_byte_and_word_windows_do_not_collide_in_oversized_groups(spark):
    rng = Random(24)
    original = make_random_text(rng, 60, "abcdefgh")
    texts = [replace_random_words(rng, original, 1) for _ in range(60)]
    rows = list(enumerate([*texts, original.upper(), original[3:50], None]))
    config = RepeatConfig(40, index_bytes=4000, passage_words=20)
    actual = remove_repeats(documents(spark, rows), config).orderBy("doc_id").collect()
    assert [tuple(map(tuple, row.spans)) for row in actual] == [
        spans for *_, spans, _ in brute_force_remove_repeats(rows, 40)
    ]
    assert [tuple(map(tuple, row.passages)) for row in actual] == list(
        brute_force_repeated_passages(rows, 20)
    )


def test_splitting_oversized_group_yields_one_span_per_excerpt(spark, monkeypatch):
    rng = Random(23)
    match_dfs = []
    split_fn = repeats._crowded_matches
    monkeypatch.setattr(
        repeats,
        "_crowded_matches",
        lambda *args: match_dfs.append(split_fn(*args)) or match_dfs[-1],
    )
    original = make_random_text(rng, 30, "abcdefgh")
    substrings = [
        original[rng.randrange(60) :][: rng.randrange(40, 120)] for _ in range(300)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(substrings * 2)), RepeatConfig(40, index_bytes=600)
    )
    assert (
        match_dfs[-1].count()
        == match_dfs[-1].select("anchor", "content").distinct().count()
        > 0
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_digests_match_brute_force(spark, sample):
    rows = read_sample_rows(sample("sf0.01"), "documents", "doc_id", "text")
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force_repeated_passages(rows)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            num_words,
            num_words > 0,
        )
        for (doc_id, size, spans, remaining), num_words in zip(
            brute_force_remove_repeats(rows, 400), repeated_word_counts
        )
    ]
    assert collect_row_counts(repeated_substrings(spark, sample("sf0.01"))) == Counter(
        expected
    )
