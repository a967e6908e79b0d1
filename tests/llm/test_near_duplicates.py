"""Test near-duplicate grouping against a brute-force pairwise comparison of full shingle sets."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, sort_array

from kintrace.llm import near_duplicates
from kintrace.llm.components import merge_components
from kintrace.llm.lsh_forest import MIN_DEPTH, assign_forest_leaves, required_tree_count
from kintrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from kintrace.llm.queries import near_duplicate_groups
from kintrace.llm.shingles import ShingleSets
from tests.comparison import collect_row_counts, table
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
    compute_shingles,
)


def brute_force_duplicate_groups(rows, threshold_pct):
    """Return each row's ID, its shingle count, the minimum ID in its group and whether it is kept."""
    sets = [compute_shingles(text) for _, text in rows]
    roots = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(sets[a]), len(sets[b])))
        if (
            min_size
            and roots[a] != roots[b]
            and 100 * min_size >= threshold_pct * max_size
        ):
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                new_root, old_root = sorted(
                    (roots[a], roots[b]),
                    key=lambda n: (rows[n][0] is None, rows[n][0] or 0),
                )
                roots = [new_root if root == old_root else root for root in roots]
    return [
        (rows[n][0], len(sets[n]), rows[root][0], n == root)
        for n, root in enumerate(roots)
    ]


def test_overlaps_are_exact_and_signatures_estimate_jaccard_similarity():
    rng = Random(14)
    original = make_random_text(rng, 300)
    texts = [
        replace_random_words(rng, original, n_edits) for n_edits in (0, 2, 8, 30)
    ] + ["", "One two", "one  TWO", "one two one"]
    sets = ShingleSets.of(pa.array(texts), 5)
    expected = [compute_shingles(text) for text in texts]
    assert sets.overlaps().tolist() == [
        [len(a & b) for b in expected] for a in expected
    ]
    signatures = sets.signatures(4000)
    similarities = [
        len(expected[0] & other) / len(expected[0] | other) for other in expected
    ]
    signature_matches = signatures == signatures[0]
    assert signature_matches.mean(axis=1) == pytest.approx(similarities, abs=0.03)
    region_collision_rates = (
        signature_matches.reshape(len(texts), -1, MIN_DEPTH).all(axis=2).mean(axis=1)
    )
    assert region_collision_rates == pytest.approx(
        [similarity**MIN_DEPTH for similarity in similarities], abs=0.05
    )


def test_lsh_tree_count_depends_on_threshold():
    assert [required_tree_count(threshold, 1e-6) for threshold in (0.8, 0.85, 1)] == [
        27,
        19,
        2,
    ]
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_only_dense_regions_are_split(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    sparse = [(5, 1 << 48), (5, 2 << 48)]
    dense = [(7, digit << 48) for digit in (1, 1, 1, 2, 2)]
    sets = table(
        spark,
        enumerate([(1, 0), *sparse, *dense, (9, 0)]),
        "node long, labels array<long>",
    )
    leaves = (
        assign_forest_leaves(sets, leaf_size=3)
        .where("tree = 0 and region in (5, 7)")
        .select("node", "leaf", "divided")
    )
    members = (
        leaves.groupBy("leaf", "divided")
        .agg(sort_array(collect_list("node")))
        .drop("leaf")
    )
    assert sorted(members.collect()) == [
        (False, [1, 2]),
        (True, [3, 4, 5]),
        (True, [6, 7]),
    ]


def test_merges_connected_components_across_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    groups = [range(600), range(600, 900), range(900, 902), range(902, 903)]
    edges = [
        *pairwise(groups[0]),
        *[(node, 750) for node in groups[1]],
        (900, 901),
        (901, 900),
    ]
    Random(19).shuffle(edges)
    nodes_df = spark.range(903).withColumn("component", col("id"))
    merged_df = merge_components(
        nodes_df, table(spark, edges, "node long, neighbour long"), links_per_task=150
    )
    components = (
        merged_df.groupBy("component").agg(sort_array(collect_list("id"))).collect()
    )
    assert sorted(members for _, members in components) == list(map(list, groups))


@pytest.fixture(scope="module")
def planted():
    rng = Random(15)
    words = make_random_text(rng, 104).split()
    chain = [make_random_text(rng, 200)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    other_words = make_random_text(rng, 104).split()
    boundary_texts = [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(other_words),
        " ".join(other_words[:88]),
    ]
    texts = [
        *chain,
        *boundary_texts,
        chain[0].upper(),
        chain[0].replace(" ", "\n "),
        "a b",
        "A\tb",
        "a b c",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, chain[3]), *make_edge_case_rows()]


def test_handles_chains_threshold_boundaries_short_texts_and_edge_cases(spark, planted):
    result_df = find_near_duplicates(documents(spark, planted), SimilarityConfig(0.85))
    assert collect_row_counts(result_df) == Counter(
        brute_force_duplicate_groups(planted, 85)
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, planted):
    expected = [
        row
        for row, (*_, is_kept) in zip(
            planted, brute_force_duplicate_groups(planted, 80)
        )
        if is_kept
    ]
    assert collect_row_counts(
        drop_near_duplicates(documents(spark, planted))
    ) == collect_row_counts(documents(spark, expected))


def test_no_edges_are_lost_when_clusters_exceed_leaf_and_block_sizes(
    spark, monkeypatch, as_if_large
):
    rng = Random(16)
    pruned_counts = []
    original_prune = near_duplicates._able_to_link

    def prune_spy(members, *args):
        candidates_df = original_prune(members, *args)
        pruned_counts.append(members.count() - candidates_df.count())
        return candidates_df

    monkeypatch.setattr(near_duplicates, "_able_to_link", prune_spy)
    original = make_random_text(rng, 130)
    passage = make_random_text(rng, 60)
    cluster_texts = [
        replace_random_words(rng, original, rng.choice([1, 2, 2, 3, 3, 4]))
        for _ in range(250)
    ]
    below_threshold_texts = [
        f"{passage} {make_random_text(rng, 15)}" for _ in range(150)
    ]
    rows = list(
        enumerate(
            [
                *cluster_texts,
                *below_threshold_texts,
                *[f"{text} more" for text in below_threshold_texts[:9]],
            ]
        )
    )
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85, leaf_size=4, block_shingles=1500)
    )
    assert collect_row_counts(result_df) == Counter(
        brute_force_duplicate_groups(rows, 85)
    )
    assert pruned_counts[0] > 0


def star(random):
    """Generate a text and variants that are near duplicates of it but not of each other."""
    original = make_random_text(random, 100)
    return [
        *[f"{original} {make_random_text(random, 12)}" for _ in range(400)],
        original,
    ]


def twin_crowds(random):
    """Generate two page versions below the similarity threshold, each with many near duplicates and a few distant variants."""
    shared_prefix = make_random_text(random, 170)
    versions = [f"{shared_prefix} {make_random_text(random, 30)}" for _ in range(2)]
    close_variants = [f"{version} {n}" for version in versions for n in range(200)]
    return [
        *close_variants,
        *[
            replace_random_words(random, version, 5)
            for version in versions
            for _ in range(3)
        ],
    ]


@pytest.mark.parametrize("shape", [star, twin_crowds])
def test_dense_region_comparison_count_is_linear_in_size(spark, monkeypatch, shape):
    pair_counts = []
    original_verify = near_duplicates._confirmed_links

    def verify_spy(members, *args):
        pairs_per_cell = members.groupBy("cell").agg(count_if("probe") * F.count("*"))
        pair_counts.append(sum(count for _, count in pairs_per_cell.collect()))
        return original_verify(members, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", verify_spy)
    rows = list(enumerate(shape(Random(20))))
    result_df = find_near_duplicates(
        documents(spark, rows),
        SimilarityConfig(0.85, leaf_size=16, block_shingles=4000),
    )
    assert collect_row_counts(result_df) == Counter(
        brute_force_duplicate_groups(rows, 85)
    )
    _, cross_leaf_pair_count = pair_counts
    assert cross_leaf_pair_count < 20 * len(rows)


def test_handles_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_report_keeps_all_rows_with_minimum_id_in_group(spark, tmp_path):
    docs = table(
        spark,
        [(1, "a b"), (1, "a b"), (2, "A b"), (None, "c")],
        "doc_id long, text string",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 1, None, True),
    ]
    assert collect_row_counts(near_duplicate_groups(spark, str(tmp_path))) == Counter(
        expected
    )


def test_sample_groups_match_brute_force(spark, sample):
    expected = brute_force_duplicate_groups(
        read_sample_rows(sample("sf0.01"), "documents", "doc_id", "text"), 85
    )
    assert collect_row_counts(
        near_duplicate_groups(spark, sample("sf0.01"))
    ) == Counter(expected)
