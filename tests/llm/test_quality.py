"""Test quality metrics against a Python reference, and frequent-line removal against hand-computed results."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import lit, try_parse_url

from kintrace.llm.quality import QualityRules, apply_quality_rules
from kintrace.llm.queries import line_frequency_quality
from tests.comparison import collect_row_counts
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)

BASE = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id, text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + n
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for n in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def reference_filter_results(rows):
    """Yield each row's ID, its word count on lines that are frequent for its host, and whether it is kept."""
    lines_by_doc = [
        [line.split() for line in (text or "").encode().split(b"\n") if line.split()]
        for _, text, _ in rows
    ]
    line_keys_by_doc = [
        [re.sub("[0-9]+", "0", b" ".join(line).decode().lower()) for line in lines]
        for lines in lines_by_doc
    ]
    host_doc_counts = Counter(
        host for (*_, host), lines in zip(rows, lines_by_doc) if lines
    )
    line_doc_counts = Counter(
        (host, key)
        for (*_, host), line_keys in zip(rows, line_keys_by_doc)
        for key in set(line_keys)
    )
    frequent_lines = {
        (host, key)
        for (host, key), n in line_doc_counts.items()
        if n > 20 or n >= 5 and 2 * n > host_doc_counts[host]
    }
    for (doc_id, text, host), lines, line_keys in zip(
        rows, lines_by_doc, line_keys_by_doc
    ):
        n_removed = sum(
            len(line)
            for line, key in zip(lines, line_keys)
            if (host, key) in frequent_lines
        )
        _, n_words, *_, failed = reference_base_metrics(doc_id, text)
        yield doc_id, n_removed, not failed and (
            not n_removed or n_words - n_removed >= max(20, n_words / 2)
        )


def test_base_metrics_match_reference_for_repetitive_texts_and_edge_cases(spark):
    rng = Random(12)
    fragments = ["a ", "b\n", "#é ", "\r\n", " "]
    texts = [
        "".join(rng.choices(fragments, [20, 9, 1, 1, 1], k=rng.randrange(90)))
        for _ in range(200)
    ]
    repeated_passage = make_random_text(rng, 9)
    boundary_texts = [
        f"{repeated_passage} {make_random_text(rng, n_filler_words)} {repeated_passage}"
        for n_filler_words in (41, 42)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *boundary_texts,
                "a " * 8,
                "a " * 9,
                make_random_text(rng, 19),
                make_random_text(rng, 20),
            ]
        ),
        *make_edge_case_rows(),
    ]
    result_df = apply_quality_rules(
        documents(spark, [(*row, None) for row in rows], "source string")
    )
    assert collect_row_counts(result_df.select(BASE)) == Counter(
        reference_base_metrics(*row) for row in rows
    )


def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(
    spark, as_if_large
):
    rng = Random(13)
    rules = QualityRules(max_documents=4, min_documents=3)
    bodies = [make_random_text(rng, 25) for _ in range(30)]
    notice = make_random_text(rng, 26)
    footers = [
        "Page 1 of 12",
        "page  22 OF 3\r",
        " PAGE\t7 of 7",
        "Page 4 of 9",
        "Page 5 of 9",
    ]
    rows = [
        *[
            (n, f"{footer}\n{bodies[n]}\n\n{footer}", "big")
            for n, footer in enumerate(footers)
        ],
        *[(n, f"{bodies[n]}\n{notice}", "big") for n in range(5, 10)],
        *[
            (n, f"{bodies[n]}\nfour is not too many", "big")
            for n in (10, 11, 12, 13, 13)
        ],
        (14, f"{bodies[14]}\nPage 1 of 12", "other"),
        *[(n, f"{bodies[n]}\nmenu", None) for n in (15, 16, 17)],
        (18, f"{make_random_text(rng, 19)}\nmenu", None),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows, "source string"), rules=rules
    )
    assert collect_row_counts(
        result_df.select(
            "doc_id", "n_removed_lines", "n_removed_words", "depleted", "kept", "text"
        )
    ) == Counter(
        [
            *[(n, 2, 8, False, True, f"{bodies[n]}\n") for n in range(5)],
            *[(n, 1, 26, True, False, bodies[n]) for n in range(5, 10)],
            *[(n, 0, 0, False, True, text) for n, text, _ in rows[10:16]],
            *[(n, 1, 1, False, True, bodies[n]) for n in (15, 16, 17)],
            (18, 1, 1, True, False, rows[-1][1].removesuffix("\nmenu")),
        ]
    )


def test_accepts_host_expression_and_empty_table(spark):
    docs = documents(spark, [], "url string")
    assert (
        apply_quality_rules(docs, host=try_parse_url("url", lit("HOST"))).collect()
        == []
    )


def test_sample_filtering_keeps_good_documents_and_uses_no_python_udfs(spark, sample):
    result_df = line_frequency_quality(spark, sample("sf0.01"))
    rows = read_sample_rows(sample("sf0.01"), "documents", "doc_id", "text")
    results = result_df.collect()
    assert Counter(tuple(row[name] for name in BASE) for row in results) == Counter(
        reference_base_metrics(*row) for row in rows
    )
    expected = reference_filter_results(
        read_sample_rows(sample("sf0.01"), "documents", "doc_id", "text", "source")
    )
    assert Counter(
        (row.doc_id, row.n_removed_words, row.kept) for row in results
    ) == Counter(expected)
    assert sum(row.kept for row in results) >= 0.98 * sum(
        not row.base_failed for row in results
    )
    assert not any(
        node in result_df._jdf.queryExecution().toString()
        for node in ("Python", "InArrow", "InPandas")
    )
