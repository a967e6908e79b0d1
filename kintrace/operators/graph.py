"""Connected components and PageRank on undirected graphs.

A graph is an edge list with the columns `node` and `neighbour`. If ids are only unique within a group, such as a
facility, `scope` names the grouping columns. Every iteration is a join and an aggregation by node, so neither a scope
nor a component has to fit in a task. Intermediate results are materialized to the shared folder to truncate lineage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize

_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each edge in both directions, without duplicates or self-loops."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in (("node", "neighbour"), ("neighbour", "node"))
    ]
    return (
        edges.where(col("node") != col("neighbour"))
        .select(inline(array(*directions)), *scope)
        .distinct()
    )


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each non-isolated `node` with its `component`, which is the id of one of the component's nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node is mapped to the node with the lowest
    hash within a given number of hops, and the edges that still connect different nodes form the next graph. The graph
    shrinks by a constant factor per iteration regardless of its diameter, and fully contracted components drop out.
    Extra hops get cheaper as the graph shrinks, so later iterations use more of them.
    """
    active_edges = materialize(symmetrize_edges(edges, scope))
    mappings = []
    while not mappings or not active_edges.isEmpty():
        hops = min(2 * len(mappings) + 1, _CHECKPOINT_INTERVAL)
        mappings.append(
            materialize(
                _min_label_within_hops(active_edges, scope, hops, salt=len(mappings))
            )
        )
        active_edges = materialize(
            symmetrize_edges(_contract_edges(active_edges, mappings[-1], scope), scope)
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.select(
            *scope, col("node").alias("component"), col("component").alias("_final")
        )
        components = skew_join(
            mapping, final_labels, ["component", *scope], "left"
        ).select(*scope, "node", coalesce("_final", "component").alias("component"))
    return components


def _min_label_within_hops(
    edges: DataFrame, scope: Sequence[str], hops: int, salt: int
) -> DataFrame:
    node_hash, label_hash = (
        xxhash64(candidate, lit(salt)) for candidate in ("node", "component")
    )
    min_label = when(node_hash <= label_hash, col("node")).otherwise(col("component"))
    messages = edges.withColumn("component", col("neighbour"))
    for _ in range(hops):
        labels = messages.groupBy("node", *scope).agg(
            min_by(min_label, least(node_hash, label_hash)).alias("component")
        )
        messages = skew_join(
            edges, labels.withColumnRenamed("node", "neighbour"), ["neighbour", *scope]
        )
    return labels


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, scope: Sequence[str]
) -> DataFrame:
    edges = edges.where(col("node") < col("neighbour"))
    for endpoint in ("node", "neighbour"):
        labelled = skew_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint, *scope]
        )
        edges = labelled.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def personalized_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    scope: Sequence[str] = (),
    steps: int = 15,
    reset_prob: float = 0.15,
) -> DataFrame:
    """Run personalised PageRank and return `is_seed`, `degree` and `score` for each non-isolated `node`.

    `edges` must be symmetric (see `symmetrize_edges`). Seeds start with a score of 1. In each step, every node
    distributes its score equally among its neighbours, except for the fraction `reset_prob`, which returns to the
    seeds. The total score is conserved.
    """
    node_key = ["node", *scope]
    seed_flags = seeds.select(
        col("node").alias("neighbour"), *scope, lit(True).alias("is_seed")
    )
    edges = materialize(
        skew_join(edges, seed_flags, ["neighbour", *scope], "left").fillna(
            False, ["is_seed"]
        )
    )
    dst_cols = [col("neighbour").alias("node"), *scope, "is_seed"]
    degree = count("*").alias("degree")
    seed_score = col("is_seed").cast("double")
    next_score = reset_prob * seed_score + (1 - reset_prob) * F.sum(
        col("score") / col("degree")
    )
    scores = edges.groupBy(*dst_cols).agg(degree, seed_score.alias("score"))
    for step in range(steps):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        contributions = skew_join(edges, scores.drop("is_seed"), node_key)
        scores = contributions.groupBy(*dst_cols).agg(degree, next_score.alias("score"))
    return scores
