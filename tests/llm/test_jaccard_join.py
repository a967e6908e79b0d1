"""Test the Jaccard join against a brute-force pairwise comparison of full shingle sets."""

from collections import Counter
from itertools import chain, combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kintrace.llm import blocks, jaccard_join, set_relations, shared_shingles
from kintrace.llm.jaccard_join import (
    JaccardJoinConfig,
    find_similar_pairs,
    find_similarity_classes,
)
from kintrace.llm.queries import jaccard_classes
from kintrace.llm.set_relations import (
    OrderedSets,
    PrefixSkipIndex,
    Threshold,
    find_similar_sets,
)
from tests.comparison import collect_row_counts
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
    compute_shingles,
)


def brute_force_similar_pairs(sets, threshold_pct):
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if 0
        < threshold_pct * max(len(sets[a]), len(sets[b]))
        <= 100 * min(len(sets[a]), len(sets[b]))
        and not sets[a].isdisjoint(sets[b])
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def brute_force_classes(rows, threshold_pct=80):
    sets, roots, degrees = (
        [compute_shingles(text) for _, text in rows],
        list(range(len(rows))),
        Counter(),
    )
    for a, b, _ in brute_force_similar_pairs(sets, threshold_pct):
        degrees.update((a, b))
        new_root, old_root = sorted(
            (roots[a], roots[b]), key=lambda n: (rows[n][0] is None, rows[n][0] or 0)
        )
        if new_root != old_root:
            roots = [new_root if root == old_root else root for root in roots]
    return Counter(
        (rows[n][0], len(sets[n]), rows[root][0], degrees[n])
        for n, root in enumerate(roots)
    )


def build_ordered_sets(sets, unshared_counts):
    counts = np.array([len(tokens) for tokens in sets])
    return OrderedSets(
        np.array([*chain.from_iterable(map(sorted, sets))]),
        blocks.sizes_to_bounds(counts),
        counts + unshared_counts,
    )


BLOCKS = st.lists(
    st.tuples(st.sets(st.integers(0, 14), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    BLOCKS,
    BLOCKS,
    st.sampled_from([20, 50, 80, 100]),
    st.sampled_from([1, 40, 1 << 22]),
)
def test_block_join_returns_all_similar_pairs_with_overlaps(
    left, right, threshold_pct, max_cells
):
    actual = {}
    sides = (build_ordered_sets(*zip(*side)) for side in (left, right))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_relations, "_CELLS_PER_SLAB", max_cells)
        for probe_group, candidates, overlaps in find_similar_sets(
            *sides, Threshold.of(threshold_pct / 100)
        ):
            actual |= {
                (probe_group[a], candidates[b]): overlaps[a, b]
                for a, b in np.argwhere(overlaps)
            }
    assert actual == {
        (a, b): len(left_set & right_set)
        for (a, (left_set, left_unshared)), (b, (right_set, right_unshared)) in product(
            enumerate(left), enumerate(right)
        )
        if 100 * len(left_set & right_set)
        >= threshold_pct * (len(left_set | right_set) + left_unshared + right_unshared)
    }


def test_skip_block_scan_stops_at_first_entry_failing_position_filter():
    sets = build_ordered_sets(
        [range(100 - n_unshared) for n_unshared in range(30)] + [range(200)],
        np.array([*range(30), 0]),
    )
    entries = PrefixSkipIndex(sets, Threshold.of(0.8)).entries(
        np.array([0]), np.array([100]), np.array([100])
    )
    assert entries.tolist() == list(range(12))


def test_near_duplicates_share_one_probe_group():
    sets = build_ordered_sets(
        [set(range(50)) - {n} | {100 + n // 2} for n in range(1, 41)], 0
    )
    ((probe_group, _, overlaps),) = find_similar_sets(sets, sets, Threshold.of(0.8))
    assert len(probe_group) == 40 and overlaps.all()


def make_near_duplicate_rows():
    """Build exact and near duplicates, an edit chain, two templates and a shared passage, with many pairs near the threshold."""
    rng = Random(13)
    duplicate, original, template, passage, chain_text = (
        make_random_text(rng, n_words) for n_words in (30, 104, 60, 40, 104)
    )
    texts = [duplicate] * 60 + [
        replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(150)
    ]
    texts += [
        f"{template} {make_random_text(rng, rng.choice([2, 7, 8, 14]))}"
        for _ in range(60)
    ]
    texts += [
        f"{template.upper()[::-1]} {make_random_text(rng, 10)}" for _ in range(10)
    ]
    texts += [
        f"{make_random_text(rng, rng.randint(0, 30))} {passage}" for _ in range(60)
    ]
    texts += [chain_text := replace_random_words(rng, chain_text, 2) for _ in range(30)]
    texts += ["One two", "one\tTWO", "one two three", "a " * 9, "A " * 5, "a a"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (-20, make_edge_case_rows()[5][1] + " more"),
    ]


@pytest.mark.parametrize(
    "rules",
    [JaccardJoinConfig(), JaccardJoinConfig(0.7, block_sets=25, block_shingles=2000)],
)
def test_handles_dense_clusters_chains_and_edge_cases(
    spark, as_if_large, monkeypatch, rules
):
    monkeypatch.setattr(shared_shingles, "_SHINGLES_PER_SHARD", 20_000)
    rows = make_near_duplicate_rows()
    assert collect_row_counts(
        find_similarity_classes(documents(spark, rows), rules)
    ) == brute_force_classes(rows, round(100 * rules.similarity))


def test_emits_each_similar_pair_of_distinct_texts_once(spark):
    rows = list(enumerate(text for _, text in make_near_duplicate_rows()))
    sets = [frozenset(compute_shingles(text)) for _, text in rows]
    first_id_by_shingles = {}
    text_ids = [
        first_id_by_shingles.setdefault(shingles or n, n)
        for n, shingles in enumerate(sets)
    ]
    members, pairs = find_similar_pairs(
        documents(spark, rows), JaccardJoinConfig(block_sets=40)
    )
    assert collect_row_counts(members) == Counter(enumerate(text_ids))
    expected = [
        (a, b, similarity)
        for a, b, similarity in brute_force_similar_pairs(sets, 80)
        if (text_ids[a], text_ids[b]) == (a, b)
    ]
    assert (
        sorted(
            (min(a, b), max(a, b), similarity) for a, b, similarity in pairs.collect()
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = make_random_text(Random(2), 300).split()
    texts = [words[:104], words[:84], words[150:254], words[150:233]]
    result_df = find_similarity_classes(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_row_counts(result_df) == Counter(
        [(0, 100, 0, 1), (1, 80, 0, 1), (2, 100, 2, 0), (3, 79, 3, 0)]
    )


def test_dense_cluster_is_split_into_tiles_of_bounded_size(spark):
    rng = Random(3)
    original = make_random_text(rng, 104)
    config = JaccardJoinConfig(block_sets=50)
    *_, sets = jaccard_join._prepare_sets(
        documents(
            spark, [(n, replace_random_words(rng, original, 2)) for n in range(600)]
        ),
        config,
    )
    assert (
        max(
            tile["count"]
            for tile in jaccard_join._group_into_tiles(sets, config).count().collect()
        )
        < 160
    )


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert find_similarity_classes(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_similarity_classes(documents(spark, []), JaccardJoinConfig(0))


def test_sample_classes_match_brute_force(spark, sample):
    expected = brute_force_classes(
        read_sample_rows(sample("sf0.01"), "documents", "doc_id", "text")
    )
    assert collect_row_counts(jaccard_classes(spark, sample("sf0.01"))) == expected
