"""Near-duplicate detection: generate candidates with an LSH forest and verify them on full shingle sets.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further cost.
2. Nodes within each leaf of the forest are compared, and the verified edges form connected components.
3. A dense region spans many leaves. If it still contains several components, they are compared with each other. No
   edge within a region is missed, and a large cluster already connected through its leaves is never compared pairwise.

Comparisons run within *cells* and return a spanning forest rather than all pairs. A cell's *probes* are compared with
all of its nodes; non-probe nodes need not be compared with each other. Exact bounds limit the number of probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from kintrace.llm import blocks
from kintrace.llm.components import label_connected_components, merge_components
from kintrace.llm.corpus import doc_key, to_keyed_rows, text_or_empty
from kintrace.llm.key_filter import split_by_key
from kintrace.llm.lsh_forest import (
    assign_forest_leaves,
    compute_tree_labels,
    required_tree_count,
)
from kintrace.llm.shingles import ShingleSets
from kintrace.operators.joins import skew_join
from kintrace.operators.shape import union_by_name
from kintrace.storage.workspace import materialize

# Maximum number of dense-region leaves in which a node is compared in step 2. Step 3 covers the rest.
_DENSE_LEAVES = 4
_MAX_NODES_PER_BLOCK = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.

    The forest is sized for a false negative rate of `miss_rate` at the threshold; more similar pairs are missed far
    less often. `leaf_size` is the number of nodes per leaf, and each task compares two blocks of about
    `block_shingles` shingles. Both are performance settings only.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    leaf_size: int = 64
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0, and at most 1")

    def reached(
        self, shared: np.ndarray | Column, total: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether `shared / total` meets the threshold. Integer arithmetic keeps boundary cases exact."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return shared * ratio.denominator >= total * ratio.numerator


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept` flag.

    Text shorter than a shingle counts as one shingle. Null or wordless text has no shingles, matches nothing and is
    kept. Every other component keeps exactly one row, the one with the minimum id, even if ids or entire rows are
    duplicated. Null ids sort last, so `component_id` is null only if all ids in the component are null.
    """
    return _group_near_duplicates(docs, similarity).select(
        col("doc_key.id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows that `find_near_duplicates` marks as kept."""
    rows = _group_near_duplicates(docs, similarity)
    duplicate_keys = rows.groupBy("doc_key").agg(
        count_if("kept").alias("stay"), count("*").alias("of")
    )
    duplicate_keys = materialize(duplicate_keys.where(col("stay") < col("of")))
    candidates, unaffected = split_by_key(to_keyed_rows(docs), duplicate_keys)
    candidates = skew_join(candidates, duplicate_keys, ["doc_key"], "left")
    deduplicated = candidates.where(col("stay") > 0).dropDuplicates(["doc_key"])
    return union_by_name(
        [unaffected, candidates.where(col("stay").isNull()), deduplicated]
    ).select("row.*")


def _group_near_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(doc_key(), text_or_empty())
    signatures = materialize(
        _compute_signatures(texts, similarity).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    sort_key = struct(col("doc_key.id").isNull().alias("no_id"), "doc_key", "node")
    nodes = signatures.where(col("n_shingles") > 0).groupBy("digest", "n_shingles")
    nodes = materialize(
        nodes.agg(F.min(sort_key).alias("rank"), first("labels").alias("labels"))
    )
    nodes = nodes.select("*", "rank.doc_key", "rank.node")

    node_components = nodes.join(
        _find_components(nodes, texts, similarity), "node", "left"
    )
    node_components = node_components.select(
        "digest", "rank", coalesce("component", "node").alias("component")
    )
    representatives = node_components.groupBy("component").agg(
        F.min("rank").alias("leader")
    )
    representatives = skew_join(node_components, representatives, ["component"]).select(
        "digest", "leader"
    )
    representative = coalesce("leader", sort_key)
    result_columns = [
        representative["doc_key"]["id"].alias("component_id"),
        (representative["node"] == col("node")).alias("kept"),
    ]
    return skew_join(signatures, representatives, ["digest"], "left").select(
        "doc_key", "n_shingles", *result_columns
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    num_trees = required_tree_count(similarity.threshold, similarity.miss_rate)

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks.row_blocks(batches, blocks.BLOCK_BYTES // 2):
            shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            columns = [
                batch["doc_key"],
                shingle_sets.sizes,
                shingle_sets.digests(),
                compute_tree_labels(shingle_sets, num_trees),
            ]
            yield pa.record_batch(
                columns, ["doc_key", "n_shingles", "digest", "labels"]
            )

    key_ddl = "doc_key struct<id: long, hash: long>"
    digest_ddl = "digest struct<high: long, low: long>"
    return texts.mapInArrow(
        compute_batch_signatures,
        f"{key_ddl}, n_shingles long, {digest_ddl}, labels array<long>",
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of every `node` that has an edge. Some isolated nodes may also be included."""
    leaves = materialize(assign_forest_leaves(nodes, similarity.leaf_size))
    candidates = materialize(
        nodes.join(leaves.select("node").distinct(), "node").select(
            "node", "doc_key", "n_shingles"
        )
    )
    bodies = (
        split_by_key(texts, candidates)[0]
        .dropDuplicates(["doc_key"])
        .join(candidates, "doc_key")
    )
    bodies = materialize(bodies.drop("doc_key"))

    components = bodies.select("node", "n_shingles", col("node").alias("component"))
    leaf_cells = materialize(
        _build_leaf_cells(leaves)
        .join(components, "node")
        .withColumn("probe", _is_outside_main_component())
    )
    components = merge_components(
        components, _confirmed_links(leaf_cells, bodies, similarity)
    )
    region_cells = materialize(
        _build_region_cells(leaves.where("divided").join(components, "node"))
    )
    if not region_cells.isEmpty():
        region_cells = _able_to_link(
            materialize(_split_cells_by_component_size(region_cells, similarity)),
            bodies,
            similarity,
        )
        components = merge_components(
            components, _confirmed_links(region_cells, bodies, similarity)
        )
    return components.select("node", "component")


def _build_leaf_cells(leaves: DataFrame) -> DataFrame:
    """Return distinct (`cell`, `node`) pairs. Leaves with the same id share a cell across trees."""
    leaf_rank = row_number().over(Window.partitionBy("node", "divided").orderBy("tree"))
    leaf_members = leaves.where(col("node") != col("leaf")).withColumn(
        "visit", leaf_rank
    )
    leaf_members = leaf_members.where(~col("divided") | (col("visit") <= _DENSE_LEAVES))
    return leaf_members.select(
        col("leaf").alias("cell"), explode(array("node", "leaf")).alias("node")
    ).distinct()


def _build_region_cells(region_nodes: DataFrame) -> DataFrame:
    """Return the nodes of regions with multiple components. Regions with the same largest component share a `cell`."""
    region_keys = ["tree", "region"]
    largest_component = max_by("component", struct("count", "component")).alias("cell")
    regions = (
        region_nodes.groupBy(*region_keys, "component")
        .count()
        .groupBy(region_keys)
        .agg(largest_component, count("*").alias("parts"))
    )
    members = skew_join(region_nodes, regions.where(col("parts") > 1), region_keys)
    return members.select("cell", "node", "n_shingles", "component").distinct()


def _is_outside_main_component() -> Column:
    """Flag nodes outside the component that identifies the cell, whose own nodes need no pairwise comparison."""
    return col("component") != col("cell")


def _split_cells_by_component_size(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each cell in two: one where small components are the probes, and one with only the large components.

    Outliers share most of their shingles with a large cluster. Excluding them lets the overlap bound rule out
    matches between dissimilar clusters.
    """
    with_sizes = skew_join(
        members, members.groupBy("cell", "component").count(), ["cell", "component"]
    )
    is_small_component = _is_outside_main_component() & (
        col("count") <= similarity.leaf_size
    )
    large_components = (
        with_sizes.where(~is_small_component)
        .withColumn("probe", _is_outside_main_component())
        .withColumn("cell", -1 - col("cell"))
    )
    return (
        with_sizes.withColumn("probe", is_small_component)
        .unionByName(large_components)
        .drop("count")
    )


def _block_counts(
    members: DataFrame, similarity: SimilarityConfig, *extra_aggs: Column
) -> DataFrame:
    """Count each cell's probe (`outer`) and non-probe (`inner`) blocks, with `extra_aggs`. Small cells get one block."""
    block_fraction = greatest(
        col("n_shingles") / similarity.block_shingles, lit(1 / _MAX_NODES_PER_BLOCK)
    )
    block_fraction = least(block_fraction, lit(1.0))
    outer, inner = (
        ceil(F.sum(when(condition, block_fraction))).cast("int")
        for condition in (col("probe"), ~col("probe"))
    )
    counts = [
        outer.alias("outer"),
        coalesce(when(F.sum(block_fraction) > 1, inner), lit(0)).alias("inner"),
    ]
    return members.groupBy("cell").agg(*counts, *extra_aggs).where(col("outer") > 0)


def _able_to_link(
    members: DataFrame, bodies: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune cells with many probes in linear time, without losing connectivity between components.

    A node is dropped if its overlap with all other components combined is too small to match any of them. This removes
    copies that have diverged too far from their cluster, and distinct texts with a common passage. Among a component's
    nodes with identical shared shingles, only the smallest is kept, since it matches whatever the others match.
    """
    large_cells = _block_counts(
        members, similarity, F.min("n_shingles").alias("smallest")
    ).where(col("outer") > 2)
    large_cells = materialize(large_cells.select("cell", "smallest"))
    if large_cells.isEmpty():
        return members

    nodes = skew_join(members, large_cells, ["cell"])
    shared = col("shared")
    nodes = nodes.join(
        _count_shared_shingles(nodes, bodies, similarity), ["cell", "node"]
    )
    min_union_size = col("n_shingles") + greatest(col("smallest") - shared, lit(0))
    overlap_groups = nodes.where(similarity.reached(shared, min_union_size)).groupBy(
        "cell", "component", "probe", shared, "digest"
    )
    candidates = materialize(
        overlap_groups.agg(F.min(struct("n_shingles", "node")).alias("least"))
    ).select("*", "least.*")
    candidates = _minimize_probes(candidates, similarity).select(members.columns)
    return materialize(
        skew_join(members, large_cells, ["cell"], "left_anti").unionByName(candidates)
    )


def _count_shared_shingles(
    members: DataFrame, bodies: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the count and `digest` of shingles `shared` with other components, per `cell` and `node`."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.row_blocks(batches):
            shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            exploded = batch.drop_columns("text").take(
                blocks.segment_ids(shingle_sets.bounds)
            )
            yield exploded.append_column(
                "shingle", pa.array(shingle_sets.hashes.view(np.int64))
            )

    texts = members.join(bodies.select("node", "text"), "node").select(
        "cell", "node", "component", "text"
    )
    node_shingles = materialize(
        texts.mapInArrow(
            explode_shingles, "cell long, node long, component long, shingle long"
        )
    )
    shingle_flags = node_shingles.groupBy("cell", "shingle").agg(
        (F.min("component") < F.max("component")).alias("bridges")
    )
    shared = skew_join(
        node_shingles, shingle_flags.where("bridges"), ["cell", "shingle"]
    ).groupBy("cell", "node")
    return shared.agg(count("*").alias("shared"), bit_xor("shingle").alias("digest"))


def _minimize_probes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Use a cell's central nodes as its probes if they are fewer than the current probes.

    A node is central if it would match a node of the same size containing all of its `shared` shingles. Every edge
    has at least one central endpoint, so copies that resemble their original but not each other are compared only
    with the original.
    """
    is_central = similarity.reached(
        col("shared"), 2 * col("n_shingles") - col("shared")
    )
    cells = nodes.groupBy("cell").agg(
        (count_if(is_central) < count_if("probe")).alias("few_central")
    )
    is_probe = when(col("few_central"), is_central).otherwise(col("probe"))
    return skew_join(nodes, cells, ["cell"]).withColumn("probe", is_probe)


def _confirmed_links(
    members: DataFrame, bodies: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the components of similar nodes within each cell.

    Each outer block is compared with every block exactly once.
    """
    outer = col("outer")
    inner = col("inner")
    block = col("block")
    node_hash = F.hash("node")
    block_assignments = skew_join(
        members, materialize(_block_counts(members, similarity)), ["cell"]
    ).withColumn(
        "block",
        when(col("probe") | (inner == 0), pmod(node_hash, outer)).otherwise(
            outer + pmod(node_hash, inner)
        ),
    )
    paired_blocks = sequence(
        lit(0), when(block < outer, outer + inner).otherwise(outer) - 1
    )
    block_assignments = block_assignments.join(
        bodies.select("node", "text"), "node"
    ).withColumn("partner", explode(paired_blocks))
    tile_key = struct(
        "cell",
        least(block, "partner").alias("low"),
        greatest(block, "partner").alias("high"),
    )

    def find_tile_edges(nodes: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(
            nodes["text"].combine_chunks(), similarity.shingle_words
        )
        shared = shingle_sets.overlaps()
        adjacency = similarity.reached(
            shared, shingle_sets.sizes[:, None] + shingle_sets.sizes - shared
        )
        components, component_indices = np.unique(
            nodes["component"].to_numpy(), return_inverse=True
        )
        roots = components[
            label_connected_components(
                *component_indices[np.argwhere(adjacency).T], len(components)
            )
        ]
        return pa.table(
            {
                "node": components[roots != components],
                "neighbour": roots[roots != components],
            }
        )

    tiles = block_assignments.select(
        tile_key.alias("tile"), "component", "text"
    ).groupBy("tile")
    return tiles.applyInArrow(find_tile_edges, "node long, neighbour long")
