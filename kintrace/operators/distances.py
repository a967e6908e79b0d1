"""Multi-source shortest paths in an undirected graph. See `operators.graph` for the edge schema and scopes.

A *route* is a struct of `hops` and the `nearest` seed, so the minimum route is the shortest, with ties broken by the
smallest seed id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from kintrace.operators.joins import skew_join
from kintrace.operators.shape import union_by_name
from kintrace.storage.workspace import materialize

_PRUNE_INTERVAL = 5
# Contracting a node of at most this degree never increases the number of edges.
_LOW_DEGREE_THRESHOLD = 3


def find_nearest_seeds(
    edges: DataFrame,
    seeds: DataFrame,
    scope: Sequence[str] = (),
    max_bfs_hops: int = 15,
) -> DataFrame:
    """Return each `node` reachable from `seeds`, with its `nearest` seed and the distance in `hops`.

    `edges` must be symmetric (see `symmetrize_edges`). Nearly all nodes are close to a seed, so the search starts
    breadth-first, one hop per iteration, and periodically prunes the edges of visited nodes. A visited neighbour of
    the frontier must be in one of the last two levels, so only those are checked. What remains after `max_bfs_hops`
    is usually long chains of low-degree nodes, which graph contraction solves in a number of iterations logarithmic
    in their length.
    """
    node_key = ["node", *scope]
    edges = edges.withColumn("length", lit(1))
    seed_route = struct(lit(0).alias("hops"), col("node").alias("nearest"))
    frontier = materialize(seeds.select(*node_key, seed_route.alias("route")))
    levels = []
    while not frontier.isEmpty():
        if len(levels) == max_bfs_hops:
            frontier = _solve_by_contraction(
                materialize(_remove_nodes(edges, union_by_name(levels), scope)),
                frontier,
                scope,
            )
            break
        if levels and len(levels) % _PRUNE_INTERVAL == 0:
            edges = materialize(
                _remove_nodes(edges, union_by_name(levels[-_PRUNE_INTERVAL:]), scope)
            )
        levels.append(frontier)
        candidates = _keep_shortest_routes(
            _extend_routes(frontier, edges, scope), scope
        )
        frontier = materialize(
            candidates.join(union_by_name(levels[-2:]), node_key, "left_anti")
        )
    return union_by_name([*levels, frontier]).select(*node_key, "route.*")


def _solve_by_contraction(
    edges: DataFrame, routes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Repeatedly contract low-degree nodes, run Bellman-Ford on the rest, then restore the nodes in reverse order."""

    def relax(routes: DataFrame, via_edges: DataFrame) -> DataFrame:
        return materialize(
            _keep_shortest_routes(
                union_by_name([routes, _extend_routes(routes, via_edges, scope)]), scope
            )
        )

    contractions = []
    while not (
        incident_edges := _sample_low_degree_edges(edges, scope, salt=len(contractions))
    ).isEmpty():
        contractions.append(incident_edges)
        routes, edges = relax(routes, incident_edges), materialize(
            _add_shortcut_edges(edges, incident_edges, scope)
        )
    changed = not edges.isEmpty()
    while changed:
        prev_routes, routes = routes, relax(routes, edges)
        changed = not routes.subtract(prev_routes).isEmpty()
    for incident_edges in reversed(contractions):
        routes = relax(
            routes,
            incident_edges.withColumns(
                {"node": col("neighbour"), "neighbour": col("node")}
            ),
        )
    return routes


def _sample_low_degree_edges(
    edges: DataFrame, scope: Sequence[str], salt: int
) -> DataFrame:
    """Return the outgoing edges of a random independent set of low-degree nodes."""
    node_key = ["node", *scope]
    candidates = materialize(
        skew_join(
            edges,
            edges.groupBy(node_key)
            .count()
            .where(col("count") <= _LOW_DEGREE_THRESHOLD),
            node_key,
            "left_semi",
        )
    )
    node_hash, neighbour_hash = (
        xxhash64(endpoint, lit(salt)) for endpoint in ("node", "neighbour")
    )
    excluded_nodes = candidates.where(node_hash <= neighbour_hash).select(
        col("neighbour").alias("node"), *scope
    )
    return materialize(
        candidates.join(excluded_nodes.distinct(), node_key, "left_anti")
    )


def _add_shortcut_edges(
    edges: DataFrame, incident_edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace each `node` of `incident_edges` with distance-preserving shortcut edges between its neighbours."""
    second_hop = incident_edges.withColumnsRenamed(
        {"neighbour": "beyond", "length": "further"}
    )
    shortcut_length = (col("length") + col("further")).alias("length")
    shortcuts = (
        incident_edges.join(second_hop, ["node", *scope])
        .where(col("beyond") != col("neighbour"))
        .select(col("beyond").alias("node"), "neighbour", *scope, shortcut_length)
    )
    remaining = union_by_name([_remove_nodes(edges, incident_edges, scope), shortcuts])
    return remaining.groupBy("node", "neighbour", *scope).agg(
        F.min("length").alias("length")
    )


def _remove_nodes(
    edges: DataFrame, nodes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        edges = skew_join(
            edges,
            nodes.select(col("node").alias(endpoint), *scope),
            [endpoint, *scope],
            "left_anti",
        )
    return edges


def _extend_routes(
    routes: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    extended_route = col("route").withField("hops", col("route.hops") + col("length"))
    return skew_join(edges, routes, ["node", *scope]).select(
        col("neighbour").alias("node"), *scope, extended_route.alias("route")
    )


def _keep_shortest_routes(routes: DataFrame, scope: Sequence[str]) -> DataFrame:
    return routes.groupBy("node", *scope).agg(F.min("route").alias("route"))
