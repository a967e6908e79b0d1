"""Distributed connected components over integer nodes, using union-find within each task.

Each task processes a bounded number of edges and proposes a label for every node: the lowest-ranked node of its local
component, under a random ranking. Each node takes its lowest-ranked proposal, and the edges that still connect distinct
nodes form the next round's graph. The graph shrinks by at least a constant factor per round, and much faster when
related edges are colocated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from kintrace.llm.hashing import mix64
from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its component, given the edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def merge_components(
    df: DataFrame, edges: DataFrame, links_per_task: int = 500_000, seed: int = 0
) -> DataFrame:
    """Relabel `component` in `df` so that components connected by `edges` (`node`, `neighbour`) share one label."""
    edges = materialize(edges.where(col("node") != col("neighbour")))
    num_tasks = math.ceil(edges.count() / links_per_task)
    if not num_tasks:
        return df
    proposals = _propose_merges(edges.coalesce(num_tasks), links_per_task, seed)
    label_mapping = materialize(
        proposals.groupBy("node").agg(min_by("component", "rank").alias("component"))
    )
    if num_tasks > 1:
        remaining_edges = _relabel_components(
            _relabel_components(edges, "node", label_mapping),
            "neighbour",
            label_mapping,
        ).distinct()
        label_mapping = merge_components(
            label_mapping, remaining_edges, links_per_task, seed + 1
        )
    return materialize(_relabel_components(df, "component", label_mapping))


def _relabel_components(
    df: DataFrame, column: str, label_mapping: DataFrame
) -> DataFrame:
    label_mapping = label_mapping.select(
        col("node").alias(column), col("component").alias("destination")
    )
    relabeled = skew_join(df, label_mapping, [column], "left").withColumn(
        column, coalesce("destination", column)
    )
    return relabeled.select(df.columns)


def _propose_merges(edges: DataFrame, links_per_task: int, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, links_per_task):
            endpoints = np.concatenate(
                [batch["node"].to_numpy(), batch["neighbour"].to_numpy()]
            )
            hashes = mix64(endpoints.view(np.uint64) + seed).view(np.int64)
            ranks, first_indices, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = label_connected_components(*np.split(local_ids, 2), len(ranks))
            yield pa.record_batch(
                {"node": nodes, "component": nodes[roots], "rank": ranks[roots]}
            )

    return edges.mapInArrow(label_partition, "node long, component long, rank long")


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least `min_rows` rows. The last may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)
