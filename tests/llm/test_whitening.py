"""Tests for embedding whitening, using an in-memory SVD of the full matrix as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kintrace.llm import whitening
from kintrace.llm.queries import whitened_embeddings
from kintrace.llm.whitening import apply_whitening, whiten
from tests.comparison import table
from tests.llm.texts import read_sample_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_whitening(vectors, num_components):
    u, s, vt = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)
    signs = np.sign(vt[np.arange(len(vt)), np.abs(vt).argmax(axis=1)])
    return (u * signs * math.sqrt(len(vectors)))[:, :num_components], (
        s**2 / sum(s**2)
    )[:num_components]


def collect_sorted_vectors(df):
    return np.array(
        [vector for _, vector in sorted(df.collect(), key=lambda row: row.vec_id or 0)]
    )


@pytest.mark.parametrize("block_entries", [1 << 19, 20])
def test_whitens_correlated_vectors_with_large_mean(
    spark, as_if_large, monkeypatch, block_entries
):
    monkeypatch.setattr(whitening, "_ENTRIES_PER_TASK", 10 * block_entries)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((403, 6)) @ rng.standard_normal((6, 6)) + 1e7
    vectors[::3] = vectors[0]
    whitened_df, model = whiten(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), 4, block_entries
    )
    expected, explained_ratio = reference_whitening(vectors, 4)
    assert collect_sorted_vectors(whitened_df) == pytest.approx(expected, abs=1e-6)
    assert model.explained == pytest.approx(explained_ratio)
    transformed_df = apply_whitening(
        table(spark, [(1, vectors[7].tolist()), (2, [1.0])], EMBEDDINGS_SCHEMA),
        model,
        block_entries,
    )
    assert collect_sorted_vectors(transformed_df) == pytest.approx(
        expected[7:8], abs=1e-6
    )


def test_drops_invalid_vectors_and_preserves_null_and_duplicate_ids(spark):
    valid_rows = [
        (None, [0.0, 1.0]),
        (1, [4.0, 2.0]),
        (1, [4.0, 2.0]),
        (2, [-3.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        *[[1.0, value] for value in (None, math.nan, math.inf, -math.inf)],
    ]
    clashing_columns = dict.fromkeys(
        ("whitened", "matrix", "ids", "number", "pos", "col"), lit("the caller's own")
    )
    whitened_df, model = whiten(
        table(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10)], EMBEDDINGS_SCHEMA
        ).withColumns(clashing_columns)
    )
    assert (model.count, model.sums.tolist()) == (4, [5.0, 10.0])
    assert collect_sorted_vectors(whitened_df) == pytest.approx(
        reference_whitening(np.array([vector for _, vector in valid_rows]), 2)[0]
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[1.0, 2.0]], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[n, 2.0 * n, 5.0] for n in map(float, range(5))], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["empty", "one row", "copies", "on a line", "tied variances"],
)
def test_drops_zero_variance_components(spark, vectors, components):
    whitened_df, model = whiten(table(spark, enumerate(vectors), EMBEDDINGS_SCHEMA))
    result = collect_sorted_vectors(whitened_df).reshape(len(vectors), components)
    assert len(model.variances) == components
    assert result.T @ result == pytest.approx(len(vectors) * np.eye(components))


def test_whitened_sample_embeddings_match_reference(spark, sample):
    ids, vectors = zip(
        *sorted(read_sample_rows(sample("sf0.1"), "embeddings", "vec_id", "embedding"))
    )
    quantized = np.floor(1024 * np.array(vectors)).astype(int) + 100_000
    expected, explained_ratio = reference_whitening(quantized, 8)
    actual = (
        whitened_embeddings(spark, sample("sf0.1"))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: actual[name].to_numpy().reshape(-1, 8) for name in actual.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(ids)).all()
    assert (
        actual["deviation"].T
        == np.square(len(ids) * quantized - quantized.sum(axis=0)).sum(axis=1)
    ).all()
    assert np.allclose(actual["whitened"], expected, atol=1e-9) and np.allclose(
        actual["explained"], explained_ratio
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-10
    )
