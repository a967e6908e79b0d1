"""Assign a master identity to records that are linked directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from kintrace.functions.observations import is_not_voided
from kintrace.functions.text import card_key, is_valid_card
from kintrace.operators.graph import connected_components
from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize


def with_identities(df: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Add each record's master key (the minimum in its component) and the `records` and `facilities` counts.

    `links` is an edge list of `node` and `neighbour`, both structs of `us` and `id_column`. Most records have no
    links and skip the connected components computation.
    """
    components = materialize(connected_components(links))
    identities = components.groupBy("component").agg(
        F.min("node").alias("master"),
        count("*").alias("records"),
        count_distinct("node.us").alias("facilities"),
    )
    linked = skew_join(components, identities, ["component"]).select(
        "node.*", "master", "records", "facilities"
    )
    return df.join(linked, [id_column, "us"], "left").select(
        *df.columns,
        coalesce("master.us", "us").alias("master_us"),
        coalesce(f"master.{id_column}", id_column).alias(f"master_{id_column}"),
        coalesce("records", lit(1)).alias("records"),
        coalesce("facilities", lit(1)).alias("facilities"),
    )


def cross_facility_identities(patient_identifier: DataFrame) -> DataFrame:
    """Resolve an identity for each record with a card, following shared card numbers transitively across transfers.

    Every record with a given card is linked to the one with the lowest key, so a card on n records adds n - 1 links.
    """
    patient_key = struct("us", "patient_id")
    valid_identifiers = patient_identifier.where(
        is_not_voided() & is_valid_card("identifier")
    )
    cards = materialize(
        valid_identifiers.select(
            "us", "patient_id", card_key("identifier").alias("card")
        )
    )
    card_groups = cards.groupBy("card").agg(
        F.min(patient_key).alias("neighbour"), count("*").alias("holders")
    )
    links = skew_join(cards, card_groups.where(col("holders") > 1), ["card"]).select(
        patient_key.alias("node"), "neighbour"
    )
    return with_identities(
        cards.select("us", "patient_id").distinct(), links, "patient_id"
    )
