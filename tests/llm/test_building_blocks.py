"""Tests for the array helpers, key filter and span expressions shared by the operators."""

import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from kintrace.llm import blocks, hashing, key_filter
from kintrace.llm.key_filter import build_hash_filter, sparse_join, split_by_key
from kintrace.llm.spans import remove_spans, merge_spans
from kintrace.storage.workspace import materialize
from tests.comparison import collect_row_counts, table

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text(max_size=30), max_size=8), st.integers(0, 3))
def test_tokenizes_each_text_into_runs_of_letters(texts, offset):
    data, bounds = blocks.flatten_strings(pa.array(texts, pa.string())[offset:])
    words = blocks.Words.find(data, bounds, blocks.is_letter(data))
    expected = [
        "".join(c if c.isalpha() else " " for c in text).split()
        for text in texts[offset:]
    ]
    assert blocks.to_list_array(words.strings(), words.bounds).to_pylist() == expected


@hypothesis_settings
@given(st.lists(st.text("a\x00", max_size=20), max_size=20))
def test_span_hashes_are_equal_iff_spans_are_equal(texts):
    data, bounds = blocks.flatten_strings(pa.array(texts, pa.string()))
    hashes = hashing.span_hashes(data, bounds[:-1], np.diff(bounds)).tolist()
    assert len(set(hashes)) == len(set(texts)) == len(set(zip(hashes, texts)))


@hypothesis_settings
@given(st.text("ab", max_size=80), st.integers(1, 40))
def test_sliding_hashes_and_minima(text, window_size):
    data = np.frombuffer(text.encode(), np.uint8)
    windows = re.findall(f"(?=(.{{{window_size}}}))", text)
    hashes = hashing.byte_gram_hashes(data, window_size).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )
    assert hashing.sliding_minima(data, window_size).tolist() == [
        ord(min(window)) for window in windows
    ]


def test_block_slices_preserve_text_boundaries_and_order():
    texts = pa.array(["aaaa", "", "bb", "c" * 20, "d", ""])
    actual = [
        texts[block_slice].to_pylist() for block_slice in blocks.block_slices(texts, 5)
    ]
    assert actual == [["aaaa", "", "bb"], ["c" * 20], ["d", ""]]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, how):
    left_df = table(
        spark,
        [(key, str(key)) for key in [None, 7, *range(3000)]],
        "key long, text string",
    )
    right_df = table(
        spark, [(7, 1), (7, 2), (2999, 3), (5000, 4), (None, 5)], "key long, fact int"
    )
    assert collect_row_counts(
        sparse_join(left_df, right_df, how, "key")
    ) == collect_row_counts(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_scans_left_once_when_filter_capacity_is_exceeded(
    spark, monkeypatch, capsys, how
):
    left_df = spark.range(300).selectExpr("nullif(id, 6) AS key")
    right_df = materialize(
        spark.range(0, 600, 3).selectExpr("id AS key", "-id AS fact")
    )
    for capacity, expected_scans in ((300, 2), (100, 1)):
        monkeypatch.setattr(key_filter, "FILTER_CAPACITY", capacity)
        joined_df = sparse_join(left_df, right_df, how, "key")
        joined_df.explain()
        assert capsys.readouterr().out.count("Range (0, 300") == expected_scans
        assert collect_row_counts(joined_df) == collect_row_counts(
            left_df.join(right_df, "key", how)
        )


def test_key_filter_has_low_false_positive_rate(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    assert 1000 <= split_by_key(df, keys_df, "id")[0].count() < 1010
    hashes = df.select(xxhash64("id")).toArrow()[0].to_numpy().view(np.uint64)
    match_mask = build_hash_filter(
        keys_df.select(xxhash64("id").alias("hash")), "hash"
    ).may_hold(hashes)
    assert match_mask[::20].all() and match_mask.sum() < 1010


def test_nested_and_adjacent_spans_merge_and_can_split_multibyte_characters(spark):
    spans = [(6, 7), (0, 3), (1, 2), (3, 4), (6, 7)]
    df = table(
        spark,
        [("abcdeéf".encode(), spans)],
        "data binary, spans array<struct<start: long, end: long>>",
    )
    merged = merge_spans(col("spans"))
    result = df.select(merged.cast("string"), F.hex(remove_spans(col("data"), merged)))
    assert collect_row_counts(result) == Counter([("[{0, 4}, {6, 7}]", "65C366")])


def test_hash_filter_unpickles_without_kintrace_installed(spark, tmp_path):
    pickled_filter = cloudpickle.dumps(build_hash_filter(spark.range(1), "id"))
    unpickle_script = "import pickle, sys; sys.modules['kintrace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_filter,
        cwd=tmp_path,
        check=True,
    )
