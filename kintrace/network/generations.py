"""Tracing chains, in which a traced contact later became an index patient."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from kintrace.operators.forest import Forest
from kintrace.plans.contacts import join_links
from kintrace.plans.forms import index_cases
from kintrace.schemas import PATIENT_KEY
from kintrace.sources.records import Records
from kintrace.storage.workspace import materialize


def compute_tracing_generations(records: Records, cutoff: date) -> DataFrame:
    """Return each index patient's source, chain root, generation and number of descendants.

    The source is the earliest index patient who lists them as a contact, provided the source became an index
    patient strictly earlier. Chains therefore cannot contain cycles.
    """
    node_key = ["node", "us"]
    cases = materialize(
        index_cases(records, cutoff).select(*PATIENT_KEY, "data_aceita")
    )
    earliest_sources = (
        join_links(cases, records)
        .groupBy(col("conviventePersonId").alias("node"), "us")
        .agg(F.min(struct("data_aceita", "patient_id")).alias("source"))
    )
    source_id = when(
        col("source.data_aceita") < col("data_aceita"), col("source.patient_id")
    )
    patients = materialize(
        cases.withColumnRenamed("patient_id", "node")
        .join(earliest_sources, node_key, "left")
        .select(*node_key, source_id.alias("parent"))
    )
    forest = Forest(patients, ["us"])
    return (
        patients.join(forest.ancestry(), node_key, "left")
        .join(forest.descendants(), node_key, "left")
        .select(
            "us",
            col("node").alias("patient_id"),
            col("parent").alias("source_id"),
            coalesce("root", "node").alias("root_id"),
            coalesce("depth", lit(0)).alias("generation"),
            coalesce("descendants", lit(0)).alias("descendants"),
        )
    )
