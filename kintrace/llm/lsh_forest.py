"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the MinHash signatures, starting from its own offset into the signature, so that adjacent entries share
the longest prefixes. Sets that share the first `MIN_DEPTH` values form a *region*. A sparse region is a single *leaf*
of candidates. A dense region is split on longer prefixes, wherever it is still dense, until every leaf is small.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size

from kintrace.llm import blocks
from kintrace.llm.shingles import ShingleSets

# A label packs four 16-bit MinHash values. A tree's path is its own label, followed by that of the next tree.
MIN_DEPTH, MAX_DEPTH = 4, 8


def required_tree_count(similarity: float, miss_rate: float) -> int:
    """Return the number of trees at which sets of this similarity share no region with probability <= `miss_rate`."""
    return (
        2
        if similarity == 1
        else max(
            math.ceil(math.log(miss_rate) / math.log1p(-(similarity**MIN_DEPTH))), 2
        )
    )


def compute_tree_labels(sets: ShingleSets, n_trees: int) -> pa.Array:
    """Return each set's label in every tree."""
    labels = sets.signatures(n_trees * MIN_DEPTH).view(np.int64)
    return blocks.to_list_array(labels.ravel(), n_trees * np.arange(len(labels) + 1))


def assign_forest_leaves(sets: DataFrame, leaf_size: int) -> DataFrame:
    """Given each `node` and its `labels`, return a row for each `tree` and `region` it may share with other nodes.

    `divided` is true if the region has other leaves or may span two batches. An undivided region's `leaf` id is its
    minimum node, which tends to be the same across trees. Leaves of a divided region use their first node, to stay
    distinct. Range partition boundaries can fall inside a region, so a region of any size is spread evenly over tasks.
    """
    entries = sets.select(
        "node", "labels", posexplode("labels").alias("tree", "region")
    )
    next_label = col("labels")[(col("tree") + 1) % size("labels")].alias("deeper")
    # Break ties between equal paths differently in each tree, so that a large cluster's leaves overlap and connect it.
    sort_keys = ["tree", "region", "deeper", F.hash("node", "tree")]
    entries = (
        entries.select("node", "tree", "region", next_label)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def split_into_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix_lengths = _common_prefix_lengths(batch)
            regions = _group_bounds(prefix_lengths < MIN_DEPTH)
            leaves = _group_bounds(_find_leaf_starts(prefix_lengths, leaf_size))
            divided = np.diff(regions) > leaf_size
            divided[[0, -1]] = True
            is_candidate, divided = np.repeat(
                [divided | (np.diff(regions) > 1), divided], np.diff(regions), axis=1
            )
            nodes = batch["node"].to_numpy()
            leaf_starts = leaves[:-1]
            leaf_ids = np.where(
                divided[leaf_starts],
                nodes[leaf_starts],
                np.minimum.reduceat(nodes, leaf_starts),
            )
            result = batch.drop_columns("deeper").append_column(
                "leaf", pa.array(np.repeat(leaf_ids, np.diff(leaves)))
            )
            yield result.append_column("divided", pa.array(divided)).filter(
                is_candidate
            )

    return entries.mapInArrow(
        split_into_leaves,
        "node long, tree int, region long, leaf long, divided boolean",
    )


def _common_prefix_lengths(entries: pa.RecordBatch) -> np.ndarray:
    """Return how many leading MinHash values each sorted entry shares with the previous entry in the same tree."""
    labels = np.stack(
        [entries[name].to_numpy() for name in ("region", "deeper")], axis=1
    )
    paths = labels.astype(">i8").view(np.uint16)
    prefix_lengths = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
        axis=1
    )
    return np.insert(prefix_lengths, 0, 0) * ~blocks.run_starts(
        entries["tree"].to_numpy()
    )


def _find_leaf_starts(prefix_lengths: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return a mask of the entries that start a leaf.

    Oversized groups are split on longer prefixes, singletons are merged into the previous group of their region, and
    groups that are still too large are cut into chunks of `leaf_size`.
    """
    is_start = prefix_lengths < MIN_DEPTH
    for depth in range(MIN_DEPTH + 1, MAX_DEPTH + 1):
        is_start |= (_group_size_per_entry(is_start) > leaf_size) & (
            prefix_lengths < depth
        )
    is_start &= (_group_size_per_entry(is_start) > 1) | (prefix_lengths < MIN_DEPTH)
    sizes = np.diff(_group_bounds(is_start))
    return blocks.concat_ranges(np.zeros_like(sizes), sizes) % leaf_size == 0


def _group_bounds(is_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(is_start, True))


def _group_size_per_entry(is_start: np.ndarray) -> np.ndarray:
    sizes = np.diff(_group_bounds(is_start))
    return np.repeat(sizes, sizes)
