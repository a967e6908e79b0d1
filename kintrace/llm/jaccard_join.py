"""Exact self-join of a corpus on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated into a *node*. Nodes with too many unique shingles are pruned.
2. The remaining nodes order their shared shingles rarest first, and each prefix shingle gets a posting list of nodes.
3. Nodes that share posting lists are grouped into blocks of bounded size, with large clusters split over many blocks.
   Two blocks that share a posting list form a *tile*, which one task joins using `set_relations`.

Nothing is capped or estimated. Counting all links in a cluster takes a number of tiles quadratic in its block count,
unless its members differ only in their unique shingles, as pages from one template do. Such equivalent nodes are joined
through a single representative (the `twin` column).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kintrace.llm import blocks
from kintrace.llm.components import label_connected_components, merge_components
from kintrace.llm.corpus import doc_key, text_or_empty
from kintrace.llm.set_relations import OrderedSets, Threshold, find_similar_sets
from kintrace.llm.shared_shingles import summarize_shingles, build_ordered_token_sets
from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Documents are linked if the Jaccard similarity of their `shingle_words`-word shingles is at least `similarity`.

    A block holds about `block_sets` sets or `block_shingles` shingles, whichever is less. Both only affect performance.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    block_sets: int = 400
    block_shingles: int = 1 << 20

    @property
    def threshold(self) -> Threshold:
        return Threshold.of(self.similarity)


class SimilarPairs(NamedTuple):
    """`members` maps each `doc_id` to its `text_id`. `pairs` holds similar texts: `left_id`, `right_id`, `similarity`."""

    members: DataFrame
    pairs: DataFrame


def find_similarity_classes(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's integer `doc_id`, `n_shingles`, `component_id` (its connected component's min id) and `n_links`.

    Words are split on ASCII whitespace, with A-Z lowercased, and a text shorter than a shingle counts as one shingle. A
    null or wordless text has no shingles and no links. The threshold is inclusive. Duplicate rows are linked to each
    other, and each gets an output row. A `component_id` is null only if every id in the component is null. An empty
    input returns no rows. Each text is shingled whole, which takes about 20 times its size in memory.
    """
    rows, nodes, sets = _prepare_sets(docs, config)
    signature = struct(
        "n_shingles",
        xxhash64("tokens").alias("hash"),
        xxhash64(lit(1), "tokens").alias("check"),
    )
    signatures = sets.select(
        "node",
        "copies",
        F.size("tokens").cast("long").alias("shared"),
        signature.alias("shape"),
    )
    groups = signatures.groupBy("shape").agg(
        F.min("node").alias("twin"), F.sum("copies").alias("weight")
    )
    group_members = materialize(skew_join(signatures, groups, ["shape"]))
    representatives = sets.join(
        group_members.where("node = twin").select("node", "weight"), "node"
    )

    def summarize_links(tile: pa.Table) -> pa.Table:
        return _summarize_tile_links(tile, config.threshold)

    tile_links = materialize(
        _group_into_tiles(representatives, config).applyInArrow(
            summarize_links, "node long, neighbour long, links long"
        )
    )
    group_links = tile_links.groupBy(col("node").alias("twin")).agg(
        F.sum("links").alias("links")
    )
    group_links = merge_components(
        group_links.withColumn("component", col("twin")), tile_links.drop("links")
    )

    is_group_linked = config.threshold.links(col("shared"), 2 * col("shape.n_shingles"))
    intra_group_links = when(is_group_linked, col("weight") - col("copies")).otherwise(
        0
    )
    node_links = skew_join(group_members, group_links, ["twin"], "left").select(
        "node",
        coalesce("component", when(is_group_linked, col("twin"))).alias("component"),
        (coalesce("links", lit(0)) + intra_group_links).alias("links"),
    )
    nodes = nodes.join(node_links, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    nodes = materialize(
        nodes.select("digest", "component", "doc_key.id", n_links).where("n_links > 0")
    )
    classes = skew_join(
        nodes, nodes.groupBy("component").agg(F.min("id").alias("least")), ["component"]
    )
    return skew_join(rows, classes, ["digest"], "left").select(
        col("doc_key.id").alias("doc_id"),
        "n_shingles",
        coalesce("least", "doc_key.id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> SimilarPairs:
    """Return each similar pair of distinct sets once. Rows with identical sets share a `text_id`, their minimum id.

    Texts are shingled as in `find_similarity_classes`. Prefer that for large clusters, as this emits all their pairs.
    """
    rows, nodes, sets = _prepare_sets(docs, config)

    def list_pairs(tile: pa.Table) -> pa.Table:
        return _list_tile_pairs(tile, config.threshold)

    text_ids = nodes.select("digest", "node", col("doc_key.id").alias("text_id"))
    tiles = _group_into_tiles(sets.join(text_ids.drop("digest"), "node"), config)
    members = skew_join(rows, text_ids, ["digest"], "left").select(
        col("doc_key.id").alias("doc_id"),
        coalesce("text_id", "doc_key.id").alias("text_id"),
    )
    return SimilarPairs(
        members,
        tiles.applyInArrow(
            list_pairs, "left_id long, right_id long, similarity double"
        ),
    )


def _prepare_sets(
    docs: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle summary, the deduplicated nodes, and the nodes' ordered token sets."""
    texts = docs.select(doc_key(), text_or_empty())
    threshold = config.threshold
    rows = materialize(summarize_shingles(texts, config.shingle_words))
    min_key = F.min(struct(col("doc_key.id").isNull().alias("no_id"), "doc_key"))[
        "doc_key"
    ].alias("doc_key")
    nodes = rows.where("n_shingles > 0").groupBy("digest", "n_shingles", "screened")
    nodes = nodes.agg(min_key, count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    return (
        rows,
        nodes,
        materialize(
            build_ordered_token_sets(nodes, texts, config.shingle_words, threshold)
        ),
    )


def _group_into_tiles(sets: DataFrame, config: JaccardJoinConfig) -> GroupedData:
    """Group the sets by tile. A set is replicated only to the blocks that appear in one of its posting lists."""
    size = col("n_shingles")
    n_shared = F.size("tokens").cast("long")
    threshold = config.threshold
    n_remaining = col("shared") - col("pos")
    prefix = F.filter(
        "tokens", lambda _, position: threshold.may_link(n_shared - position, size)
    )
    postings = sets.select(
        "node", size, n_shared.alias("shared"), posexplode(prefix).alias("pos", "token")
    )
    # In the smaller set of a similar pair, the first common token comes early enough to match a set of the same size.
    token_stats = postings.groupBy("token").agg(
        F.min("node").alias("home"),
        ((count("*") > 1) & bool_or(threshold.links(n_remaining, 2 * size))).alias(
            "useful"
        ),
    )
    postings = materialize(
        skew_join(postings, token_stats.where("useful"), ["token"]).drop(
            "n_shingles", "pos", "useful"
        )
    )

    blocking_keys = postings.groupBy("node", "shared").agg(F.min("home").alias("home"))
    load = least(
        greatest(col("shared") / config.block_shingles, lit(1 / config.block_sets)),
        lit(1.0),
    )
    block_counts = blocking_keys.groupBy("home").agg(ceil(F.sum(load)).alias("parts"))
    block = xxhash64("home", pmod(xxhash64("node"), col("parts"))).alias("block")
    block_postings = postings.join(
        materialize(
            skew_join(blocking_keys, block_counts, ["home"]).select("node", block)
        ),
        "node",
    )
    token_blocks = block_postings.groupBy("token").agg(
        sort_array(collect_set("block")).alias("partners")
    )
    assignments = skew_join(block_postings, token_blocks, ["token"]).select(
        "node", "block", explode("partners").alias("partner")
    )

    own_block = col("block")
    partner_block = col("partner")
    roles = {
        "probes": own_block <= partner_block,
        "indexed": own_block >= partner_block,
    }
    tile_keys = {
        "low": least(own_block, partner_block),
        "high": greatest(own_block, partner_block),
    }
    return (
        sets.join(assignments.distinct(), "node")
        .withColumns(roles | tile_keys)
        .groupBy(*tile_keys)
    )


def _links(
    tile: pa.Table, threshold: Threshold
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run `find_similar_sets` on a tile, yielding the tile's row indices and reporting each pair once."""
    token_lists = tile["tokens"].combine_chunks()
    sizes = tile["n_shingles"].to_numpy()
    tokens = np.unique(token_lists.flatten().to_numpy(), return_inverse=True)[1]
    counts = token_lists.value_lengths().to_numpy()
    all_sets = OrderedSets(tokens, blocks.sizes_to_bounds(counts), sizes)
    probes, indexed = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("probes", "indexed")
    )
    sides = (
        OrderedSets(
            all_sets.of(rows)[0], blocks.sizes_to_bounds(counts[rows]), sizes[rows]
        )
        for rows in (probes, indexed)
    )
    for probe_batch, candidates, overlaps in find_similar_sets(*sides, threshold):
        if len(probes) == len(tile):
            overlaps *= probe_batch[:, None] < candidates
        yield probes[probe_batch], indexed[candidates], overlaps


def _summarize_tile_links(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Return each linked `node` of a tile with its weighted `links` count and local component root as `neighbour`."""
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for probe_batch, candidates, overlaps in _links(tile, threshold):
        is_linked = overlaps > 0
        links[probe_batch] += is_linked @ weights[candidates]
        links[candidates] += weights[probe_batch] @ is_linked
        left, right = np.nonzero(
            is_linked & (roots[probe_batch, None] != roots[candidates])
        )
        roots = label_connected_components(
            roots[probe_batch[left]], roots[candidates[right]], len(tile)
        )[roots]
    return pa.table({"node": nodes, "neighbour": nodes[roots], "links": links}).filter(
        links > 0
    )


def _list_tile_pairs(tile: pa.Table, threshold: Threshold) -> pa.Table:
    pairs = [np.empty((3, 0), np.int64)]
    for probe_batch, candidates, overlaps in _links(tile, threshold):
        left, right = np.nonzero(overlaps)
        pairs.append(
            np.stack([probe_batch[left], candidates[right], overlaps[left, right]])
        )
    (left, right, overlap), ids, sizes = (
        np.hstack(pairs),
        tile["text_id"],
        tile["n_shingles"].to_numpy(),
    )
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        {
            "left_id": ids.take(left),
            "right_id": ids.take(right),
            "similarity": similarity,
        }
    )
