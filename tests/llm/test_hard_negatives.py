"""Test hard negative mining against brute-force scoring, and verify the one-bit quantization error bounds."""

import math
from collections import Counter
from dataclasses import replace
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kintrace.llm.bit_codes import BitCodes, random_rotation
from kintrace.llm.hard_negatives import MiningConfig, _Scorer, mine_hard_negatives
from kintrace.llm.queries import hard_negatives
from tests.comparison import collect_row_counts, table
from tests.llm.texts import read_sample_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_triples(rows, anchor_modulus, config=MiningConfig()):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid_by_id[vec_id] = min(
                valid_by_id.get(vec_id, (label, vector)), (label, vector)
            )
    quantized = {
        vec_id: [math.floor(config.scale * x) for x in vector]
        for vec_id, (_, vector) in valid_by_id.items()
    }
    triples = Counter()
    for anchor in (vec_id for vec_id in valid_by_id if vec_id % anchor_modulus == 0):
        scores = {
            other: sum(map(mul, quantized[anchor], quantized[other]))
            for other in valid_by_id
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        same_label_ids = [
            other for other in ranked if valid_by_id[other][0] == valid_by_id[anchor][0]
        ]
        other_label_ids = [
            other for other in ranked if valid_by_id[other][0] != valid_by_id[anchor][0]
        ]
        for positive in same_label_ids[: config.positives]:
            low, high = (
                config.least_percent * scores[positive],
                config.most_percent * scores[positive],
            )
            negatives = [
                other for other in other_label_ids if low <= 100 * scores[other] <= high
            ][: config.negatives]
            triples.update(
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives, 1)
            )
    return triples


@pytest.mark.parametrize("width", [1, 2, 63, 64, 65, 200])
def test_exact_scores_are_within_error_bounds(width):
    rng = np.random.default_rng(width)
    rotation = random_rotation(width, 0)
    vectors = rng.integers(-200, 200, (300, width)) * rng.choice(
        [0, 1, 1, 50_000], (300, 1)
    )
    vectors = np.vstack(
        [
            vectors,
            np.eye(width, dtype=int),
            np.rint(1e6 * rotation.sum(axis=1)).astype(int),
        ]
    )
    codes = BitCodes.of(vectors @ rotation)
    for query in vectors[::-7]:
        estimates, error_bounds = codes.estimate(query @ rotation)
        assert (np.abs(vectors @ query - estimates) <= error_bounds).all()


def test_bit_codes_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    rotation = random_rotation(64, 0)
    vectors = np.repeat(rng.integers(-100, 100, (50, 64)), 100, axis=0) + rng.integers(
        -20, 20, (5000, 64)
    )
    scorer = _Scorer(
        vectors,
        vectors[0],
        *BitCodes.of(vectors @ rotation).estimate(vectors[0] @ rotation),
        True,
    )
    _, scores = scorer.contenders(-(10**9), 10**9, 5)
    assert sorted(scores)[-5:] == sorted(vectors @ vectors[0])[-5:]
    assert scorer.scored.mean() < 0.1


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(2, 3, 0, 100, scale=4, block_entries=200, seed=5)],
)
def test_handles_ties_duplicates_label_skew_and_edge_cases(spark, as_if_large, mining):
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-3, 4, (400, 6)) / 4).tolist()
    rows = [
        (n - 50, vectors[n if n % 3 else 0], int(rng.choice([0, 0, 1, 2])))
        for n in range(400)
    ]
    rows += [
        (400, None, 1),
        (405, vectors[1], None),
        (None, vectors[2], 1),
        (410, [], 1),
        (415, [0.0] * 6, 2),
    ]
    rows += [
        (420 + 5 * n, [9.0, invalid] * 3, 1)
        for n, invalid in enumerate((None, math.nan, math.inf, -math.inf))
    ]
    rows += [(445, [1.0, 0.5], 0), (450, vectors[4], 7), rows[5], (10, vectors[8], 2)]
    conflicting_columns = dict.fromkeys(
        ("score", "rank", "vector", "is_anchor", "row", "bands"),
        lit("the caller's own"),
    )
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA).withColumns(conflicting_columns)
    assert collect_row_counts(
        mine_hard_negatives(embeddings, col("vec_id") % 5 == 0, mining)
    ) == brute_force_triples(rows, 5, mining)


def test_score_range_is_inclusive(spark):
    rows = [
        (0, [1.0], 0),
        (1, [10.0], 0),
        (2, [-4.0], 0),
        *[(10 + n, [float(n)], 1) for n in range(-5, 12)],
    ]
    result_df = mine_hard_negatives(
        table(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert collect_row_counts(result_df) == Counter(
        (0, 1, 10 - n, 10 + n, 10, n) for n in range(3, 10)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [1.0], 0)]])
def test_returns_no_triples_without_anchors_or_candidates(spark, rows):
    assert (
        mine_hard_negatives(
            table(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") == 0
        ).collect()
        == []
    )


def test_raises_when_scores_could_overflow(spark):
    embeddings = table(spark, [(0, [1e7, 1.0], 0)], EMBEDDINGS_SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(embeddings, lit(True))
    assert mine_hard_negatives(
        embeddings, lit(True), replace(MiningConfig(), scale=1)
    ).isEmpty()


def test_sample_triples_match_brute_force(spark, sample):
    rows = read_sample_rows(
        sample("sf0.1"), "embeddings", "vec_id", "embedding", "label"
    )
    expected = brute_force_triples(
        [
            (n, vector, label if n % 7 else (label + 1) % 10)
            for n, vector, label in rows
        ],
        100,
    )
    assert (
        collect_row_counts(hard_negatives(spark, sample("sf0.1")))
        == expected
        != Counter()
    )
