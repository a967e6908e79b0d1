"""Exposure to known positives in the graph of traced relationships. Edges never span facilities."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kintrace import codes
from kintrace.operators import graph
from kintrace.operators.distances import find_nearest_seeds
from kintrace.operators.joins import skew_join
from kintrace.plans.followup import get_first_positives
from kintrace.sources.records import Records
from kintrace.storage.workspace import materialize

_SCOPE_COLUMNS = ["us"]
_NODE_KEY = ["node", "us"]


def _build_edges(records: Records) -> DataFrame:
    return records.relationship.where(
        col("relationship").isin(*codes.TRACED_LINKS)
    ).select("us", col("person_a").alias("node"), col("person_b").alias("neighbour"))


def _positives(records: Records, end_date: date) -> DataFrame:
    return get_first_positives(records.obs, None, end_date).select(
        col("person_id").alias("node"), "us"
    )


def find_contact_clusters(records: Records, end_date: date) -> DataFrame:
    """Return each linked person with their cluster's smallest id, size and number of known positives."""
    cluster_key = ["component", "us"]
    members = materialize(
        graph.connected_components(_build_edges(records), _SCOPE_COLUMNS)
    )
    clusters = (
        members.join(
            _positives(records, end_date).withColumn("positive", lit(True)),
            _NODE_KEY,
            "left",
        )
        .groupBy(cluster_key)
        .agg(
            F.min("node").alias("cluster_id"),
            count("*").alias("cluster_size"),
            count("positive").alias("cluster_positives"),
        )
    )
    return skew_join(members, clusters, cluster_key).select(
        "us",
        col("node").alias("person_id"),
        "cluster_id",
        "cluster_size",
        "cluster_positives",
    )


def compute_exposure_distance(records: Records, end_date: date) -> DataFrame:
    """Return each linked person's nearest known positive and hop count. Both are null if none is reachable."""
    edges = materialize(graph.symmetrize_edges(_build_edges(records), _SCOPE_COLUMNS))
    distances = find_nearest_seeds(edges, _positives(records, end_date), _SCOPE_COLUMNS)
    return (
        edges.select(_NODE_KEY)
        .distinct()
        .join(distances, _NODE_KEY, "left")
        .select(
            "us",
            col("node").alias("person_id"),
            "hops",
            col("nearest").alias("nearest_positive"),
        )
    )


def compute_exposure_rank(records: Records, end_date: date) -> DataFrame:
    """Score each linked person by personalised PageRank, seeded with the known positives.

    A facility's scores sum to its number of linked positives.
    """
    edges = graph.symmetrize_edges(_build_edges(records), _SCOPE_COLUMNS)
    return graph.personalized_pagerank(
        edges, _positives(records, end_date), _SCOPE_COLUMNS
    ).select(
        "us",
        col("node").alias("person_id"),
        col("is_seed").alias("positive"),
        "degree",
        "score",
    )
