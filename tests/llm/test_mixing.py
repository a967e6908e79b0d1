"""Test source mixing against a reference that iteratively redistributes the word budget."""

from collections import Counter
from itertools import cycle
from random import Random

import pytest

from kintrace.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from kintrace.llm.queries import source_mix
from tests.comparison import collect_row_counts, table
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)


def count_words(text):
    return len((text or "").encode().split())


def count_words_by_source(pairs):
    totals = Counter()
    for source, n_words in pairs:
        totals[source] += n_words
    return totals


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_valid_plan(plan, rows):
    sizes = count_words_by_source(
        (source, count_words(text)) for _, text, source in rows
    )
    targets = compute_redistributed_targets(sizes)
    expected = Counter(
        (doc_id, count_words(text), source, sizes[source])
        for doc_id, text, source in rows
    )
    assert (
        Counter((row.doc_id, row.size, row.source, row.source_size) for row in plan)
        == expected
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert count_words_by_source(
        (row.source, row.taken) for row in plan
    ) == pytest.approx(targets, abs=0.5)
    assert all(0 <= row.taken <= 3 * row.size for row in plan)
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    sources = rng.choices(
        ["hot", "B", "a", "é", None, "tiny"], [60, 15, 12, 8, 4, 1], k=600
    )
    rows = [
        (doc_id, make_random_text(rng, rng.randrange(1500)), source)
        for doc_id, source in enumerate(sources)
    ]
    duplicates = [(900, "one\ttwo  three\nfour five six seven", "copies")] * 9000
    return [
        *rows,
        *duplicates,
        (901, None, "wordless"),
        *[(*row, "odd") for row in make_edge_case_rows()],
    ]


def test_plan_meets_source_budgets_regardless_of_partitioning(spark, rows):
    docs = documents(spark, rows, "source string")
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights).collect()
    assert_valid_plan(plan, rows)
    assert collect_row_counts(
        plan_mix(docs.repartition(3), weights, MixConfig(range_bits=2))
    ) == Counter(map(tuple, plan))
    assert collect_row_counts(plan_mix(docs, weights, MixConfig(seed=1))) != Counter(
        map(tuple, plan)
    )


def test_mixed_rows_match_planned_word_counts(spark, rows):
    docs = documents(
        spark,
        [(*row, len(row[1] or "")) for row in rows],
        "source string, n_chars long",
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mixed = mix_documents(docs, weights)
    assert mixed.dtypes == docs.dtypes
    mixed = mixed.collect()
    planned_counts = count_words_by_source(
        ((row.source, row.doc_id), row.taken)
        for row in plan_mix(docs, weights).collect()
    )
    assert (
        count_words_by_source(
            ((row.source, row.doc_id), count_words(row.text)) for row in mixed
        )
        == planned_counts
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    texts = {text for _, text, _ in rows if text}
    assert all(
        any(text.startswith(truncated) for text in texts)
        for truncated in {row.text for row in mixed} - texts
    )


def test_unweighted_sources_are_excluded_and_caps_can_leave_budget_unmet(spark):
    docs = documents(
        spark,
        [(1, "a b", "small"), (2, "c " * 50, "zero"), (3, "d " * 50, "unlisted")],
        "source string",
    )
    weights = table(
        spark,
        [("small", 0.5), ("zero", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    plan = plan_mix(docs, weights).select("doc_id", "target", "taken")
    assert collect_row_counts(plan) == Counter([(1, 6, 6), (2, 0, 0), (3, 0, 0)])


def test_handles_empty_table(spark):
    docs = documents(spark, [], "source string")
    weights = assign_cyclic_weights(docs, (1,))
    assert (
        plan_mix(docs, weights).collect()
        == mix_documents(docs, weights).collect()
        == []
    )


def test_sample_mix_is_valid_and_uses_no_python_udfs(spark, sample):
    plan = source_mix(spark, sample("sf0.01"))
    assert_valid_plan(
        plan.collect(),
        read_sample_rows(sample("sf0.01"), "documents", "doc_id", "text", "source"),
    )
    assert not any(
        node in plan._jdf.queryExecution().toString()
        for node in ("Python", "InArrow", "InPandas")
    )
