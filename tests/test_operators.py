"""Tests for the generic operators against brute-force Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    levenshtein,
    lit,
    transform,
    xxhash64,
)

from kintrace import schemas
from kintrace.functions.signatures import (
    trigram_similarity,
    trigrams,
    deletion_variants,
)
from kintrace.operators import graph
from kintrace.operators.changes import diff_snapshots
from kintrace.operators.distances import find_nearest_seeds
from kintrace.operators.forest import Forest
from kintrace.operators.joins import skew_join
from kintrace.operators.latest import latest_per_key, latest_with_ties
from kintrace.operators.numbering import (
    add_row_number,
    add_group_row_number,
    rank_by_count,
)
from kintrace.operators.shape import (
    SchemaMismatchError,
    conform_to_schema,
    require_columns,
    union_by_name,
)
from kintrace.operators.similarity import prefix_filter_subkeys, find_similar_records
from kintrace.operators.spelling import find_spelling_corrections
from kintrace.operators.spells import build_validity_intervals
from tests.clinic import parse_datetime
from tests.comparison import collect_row_counts, table


def test_latest_per_key_returns_one_row_and_latest_with_ties_keeps_ties(spark):
    df = table(
        spark,
        [(1, 5, "b"), (1, 5, None), (1, 4, "z"), (2, 1, None)],
        "k int, t int, v string",
    )
    assert collect_row_counts(latest_per_key(df, ["k"], ["t"])) == Counter(
        [(1, 5, "b"), (2, 1, None)]
    )
    assert collect_row_counts(latest_with_ties(df, ["k"], "t")) == Counter(
        [(1, 5, "b", 2), (1, 5, None, 2), (2, 1, None, 1)]
    )


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    ids = Random(1).sample(range(-(2**61), 2**61), 500)
    numbered_df = add_row_number(
        table(spark, [(i,) for i in ids], "id bigint"), ["id"], "n"
    )
    assert collect_row_counts(numbered_df) == Counter(
        (i, n) for n, i in enumerate(sorted(ids), 1)
    )


def test_group_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    groups = {"hot": range(400), None: range(3), "": range(1)}
    df = table(
        spark,
        [(name, i) for name, ids in groups.items() for i in ids],
        "name string, id int",
    )
    expected = Counter(
        (name, i, len(ids) - i, len(ids)) for name, ids in groups.items() for i in ids
    )
    assert (
        collect_row_counts(add_group_row_number(df, ["name"], [desc("id")])) == expected
    )


def test_equal_counts_share_a_rank(spark):
    df = table(spark, [("a", 5), ("a", 5), ("a", 1), ("b", 0)], "g string, n bigint")
    assert collect_row_counts(rank_by_count(df, ["g"], "n", "rank")) == Counter(
        [("a", 5, 1)] * 2 + [("a", 1, 3), ("b", 0, 1)]
    )


def test_null_key_is_ranked_as_separate_group(spark):
    df = table(spark, [(None, 1), (None, 2), ("a", 1)], "g string, n bigint")
    assert collect_row_counts(rank_by_count(df, ["g"], "n", "rank")) == Counter(
        [(None, 1, 2), (None, 2, 1), ("a", 1, 1)]
    )


@pytest.mark.parametrize("other_type", ["bigint", "double", "decimal(20,0)", "string"])
def test_skew_join_coerces_key_types_like_regular_join(spark, other_type):
    df = table(spark, [(n,) for n in (*range(5), None)], "id int")
    lookup_df = spark.range(3, 9).select(
        col("id").cast(other_type), lit("found").alias("note")
    )
    assert collect_row_counts(skew_join(df, lookup_df, ["id"])) == Counter(
        [(3, "found"), (4, "found")]
    )


def test_validity_intervals_span_days_and_capture_intraday_changes(spark, as_if_large):
    rng, events, expected = Random(2), [], Counter()
    for key in range(30):
        times = sorted(
            parse_datetime("2024-01-01") + timedelta(hours=6 * n)
            for n in rng.sample(range(60), key + 1)
        )
        series = [(time, rng.choice("aaab")) for time in times]
        events += [(key, *event) for event in series]
        starts = [next(run) for _, run in groupby(series, key=lambda event: event[1])]
        for interval_number, ((start, value), (end, _)) in enumerate(
            pairwise([*starts, (None, None)]), 1
        ):
            expected[key, interval_number, value, start, end] += 1
    assert (
        collect_row_counts(
            build_validity_intervals(
                table(spark, events, "k int, t timestamp_ntz, v string"),
                ["k"],
                "t",
                "v",
            )
        )
        == expected
    )


def test_diff_snapshots_distinguishes_null_from_empty_string(spark):
    schema = "id int, b string, a int"
    old_df = table(spark, [(1, None, 1), (2, None, None), (3, "x", 1)], schema)
    new_df = table(spark, [(1, "", 2), (2, None, None), (4, None, None)], schema)
    assert collect_row_counts(
        diff_snapshots(old_df, new_df, ["id"]).select("id", "change", "changed_columns")
    ) == Counter(
        [
            (1, "update", "a,b"),
            (2, "unchanged", None),
            (3, "delete", None),
            (4, "insert", None),
        ]
    )


def test_schema_operators_match_columns_by_name(spark):
    schema = schemas.columns(id=schemas.ID, voided=schemas.INT, note=schemas.TEXT)
    drifted_df = table(
        spark, [(True, 7, "extra")], "VOIDED boolean, id int, other string"
    )
    assert collect_row_counts(conform_to_schema(drifted_df, schema)) == Counter(
        [(7, 1, None)]
    )
    assert collect_row_counts(
        union_by_name([drifted_df.select("id"), drifted_df.select("other", "id")])
    ) == Counter([(7, None), (7, "extra")])
    with pytest.raises(
        SchemaMismatchError, match="id is string, not bigint; note is missing"
    ):
        require_columns(drifted_df.withColumn("id", lit("7")), schema, "drifted")


@pytest.fixture(scope="module")
def links():
    """Return edges for a long ascending chain, a hub, a sparse random graph and a self-loop.

    Each graph has its own scope, and node IDs overlap between scopes.
    """
    rng = Random(3)
    return [
        *[("chain", n, n + 1) for n in range(300)],
        *[("hub", 500, n) for n in range(200)],
        *[("random", rng.randrange(300), rng.randrange(300)) for _ in range(200)],
        ("loop", 1, 1),
    ]


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for scope, a, b in edges:
        if a != b:
            neighbours[scope, a].add((scope, b))
            neighbours[scope, b].add((scope, a))
    return dict(neighbours)


def compute_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def make_edges_df(spark, edges):
    return table(spark, edges, "scope string, node bigint, neighbour bigint")


def test_connected_components_match_breadth_first_search(spark, links):
    components = defaultdict(set)
    for row in graph.connected_components(
        make_edges_df(spark, links), ["scope"]
    ).collect():
        components[row.scope, row.component].add((row.scope, row.node))
    neighbours = build_adjacency(links)
    assert set(map(frozenset, components.values())) == {
        frozenset(compute_distances(n, neighbours)) for n in neighbours
    }


@pytest.mark.parametrize(
    ("seed_spacing", "patience"),
    [(14, 15), (100, 1)],
    ids=["hop by hop", "by bypassing"],
)
def test_nearest_seed_minimizes_distance_then_seed_id(
    spark, links, seed_spacing, patience
):
    links = [*links, *[("grid", n, n + step) for n in range(110) for step in (1, 10)]]
    neighbours = build_adjacency(links)
    seeds = [node for node in neighbours if node[1] % seed_spacing == 0]
    expected = {}
    for seed in seeds:
        for node, hops in compute_distances(seed, neighbours).items():
            expected[node] = min(expected.get(node, (hops, seed[1])), (hops, seed[1]))
    symmetric_edges_df = graph.symmetrize_edges(make_edges_df(spark, links), ["scope"])
    nearest_df = find_nearest_seeds(
        symmetric_edges_df,
        table(spark, seeds, "scope string, node bigint"),
        ["scope"],
        patience,
    )
    assert collect_row_counts(
        nearest_df.select("scope", "node", "hops", "nearest")
    ) == Counter((*k, *v) for k, v in expected.items())


def test_personalized_pagerank_preserves_total_score_per_scope(spark, links):
    seeds_df = table(
        spark,
        [("hub", 500), ("chain", 0), ("chain", 9), ("loop", 1)],
        "scope string, node bigint",
    )
    scores_df = graph.personalized_pagerank(
        graph.symmetrize_edges(make_edges_df(spark, links), ["scope"]),
        seeds_df,
        ["scope"],
        steps=6,
    )
    totals = dict(scores_df.groupBy("scope").sum("score").collect())
    assert totals == pytest.approx({"hub": 1, "chain": 2, "random": 0})


def test_forest_resolves_deep_ancestry_and_detects_cycles(spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        100: 999,
        101: 100,
        200: 200,
        201: 200,
    }
    parents |= {n: 300 + (n + 2) % 7 for n in range(300, 307)} | {
        n: n - 1 for n in range(307, 340)
    }
    nodes_df = table(
        spark,
        [(n, p, n == 40) for n, p in parents.items()],
        "node int, parent int, marked boolean",
    )
    assert collect_row_counts(Forest(nodes_df, flag="marked").ancestry()) == Counter(
        [(n, "rooted", 0, n, n > 40) for n in range(1, 70)]
        + [
            (n, "orphaned" if n < 200 else "cyclic", None, None, None)
            for n in parents
            if n >= 100
        ]
    )


def test_descendant_counts_match_brute_force_traversal(spark):
    rng = Random(4)
    parents = {
        n: None if n % 90 == 0 else max(0, n - rng.randint(1, 4)) for n in range(200)
    }
    expected = Counter()
    for node in parents:
        while (node := parents[node]) is not None:
            expected[node] += 1
    forest = Forest(table(spark, parents.items(), "node int, parent int"))
    assert collect_row_counts(forest.descendants()) == Counter(expected.items())


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        previous, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(previous[j] + (char_a != char_b), previous[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def test_similarity_join_finds_all_pairs_with_skewed_values_and_signatures(
    spark, as_if_large
):
    rng = Random(5)
    words = ["abab"] * 40 + [
        "".join(rng.choices("abc", k=rng.randint(3, 5))) for _ in range(120)
    ]
    pairs_df = find_similar_records(
        table(spark, enumerate(words), "record int, value string"),
        signatures=transform(
            deletion_variants(col("value")), lambda variant: xxhash64(variant)
        ),
        score=levenshtein,
        accept=lambda distance: distance <= 1,
        tile_size=3,
    )
    distances = [
        (a, b, edit_distance(words[a], words[b]))
        for a, b in combinations(range(len(words)), 2)
    ]
    assert collect_row_counts(pairs_df.select("a", "b", "score")) == Counter(
        pair for pair in distances if pair[2] <= 1
    )


def test_prefix_filter_finds_all_pairs_within_hot_signature(spark):
    rng = Random(6)
    words = [
        "desconhecido" + "".join(rng.choices("abc", k=rng.randint(0, 6)))
        for _ in range(200)
    ]
    pairs_df = find_similar_records(
        table(spark, enumerate(words), "record int, value string"),
        signatures=array(lit(0).cast("long")),
        score=trigram_similarity,
        accept=lambda similarity: similarity >= 0.8,
        subkeys=lambda values_df: prefix_filter_subkeys(
            values_df, trigrams(col("value")), 0.8
        ),
    )
    trigram_sets = [
        {word[start : start + 3] for start in range(len(word) - 2)} for word in words
    ]
    scores = [
        (
            a,
            b,
            len(trigram_sets[a] & trigram_sets[b])
            / len(trigram_sets[a] | trigram_sets[b]),
        )
        for a, b in combinations(range(len(words)), 2)
    ]
    assert collect_row_counts(pairs_df.select("a", "b", "score")) == Counter(
        pair for pair in scores if pair[2] >= 0.8
    )


def test_corrects_rare_typos_but_not_common_or_short_words(spark):
    # Synthetic names with deliberate typos.
    typos = ["mraia", "mara", "mariia", "naria"]
    words = ["maria"] * 30 + ["marta"] * 20 + ["ana"] * 30 + ["ama", "olivia", *typos]
    corrections_df = find_spelling_corrections(
        table(spark, [(word,) for word in words], "word string")
    )
    assert collect_row_counts(corrections_df) == Counter(
        (typo, "maria") for typo in typos
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_spellings_with_similar_frequency_are_not_corrected_at_any_scale(spark, copies):
    assert find_spelling_corrections(
        table(spark, [("marta",), ("marte",), ("marte",)] * copies, "word string")
    ).isEmpty()


def test_singleton_signatures_are_not_materialized(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "kintrace.storage.workspace.shared_folder", lambda _: str(tmp_path)
    )
    num_values, signatures_per_value = 3000, 40
    unique_signatures = [xxhash64("value", lit(i)) for i in range(signatures_per_value)]
    pairs_df = find_similar_records(
        spark.range(num_values).selectExpr("id AS record", "id AS value"),
        signatures=array(*unique_signatures, greatest("value", lit(1))),
        score=lambda a, b: F.abs(a - b),
        accept=lambda distance: distance <= 1,
    )
    assert collect_row_counts(pairs_df.select("a", "b")) == Counter([(0, 1)])
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 2 * num_values * signatures_per_value
    )
