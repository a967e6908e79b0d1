"""Referential integrity checks for references to a person, encounter or parent observation within a facility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from kintrace.functions.observations import is_not_voided
from kintrace.operators.forest import Forest
from kintrace.operators.shape import union_by_name
from kintrace.sources.records import Records

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "obs": {"person_id": "person", "encounter_id": "encounter", "obs_group_id": "obs"},
    "encounter": {"patient_id": "person"},
    "relationship": {"person_a": "person", "person_b": "person"},
    "cohort_member": {"patient_id": "person"},
}


def _get_foreign_key_values(records: Records, table: str) -> DataFrame:
    references = [
        struct(
            lit(f"{table}.{column}").alias("reference"),
            lit(target).alias("target"),
            col(column).alias("id"),
        )
        for column, target in FOREIGN_KEYS[table].items()
    ]
    return (
        records.table(table)
        .select("us", inline(array(*references)))
        .where(col("id").isNotNull())
    )


def orphan_references(records: Records) -> DataFrame:
    """Count checked rows, orphan rows and distinct missing ids per facility and foreign key.

    Rows are pre-aggregated by id, so frequently referenced ids do not skew the join.
    """
    target_tables = sorted(
        {target for columns in FOREIGN_KEYS.values() for target in columns.values()}
    )
    existing_ids = union_by_name(
        records.table(target).select(
            "us", lit(target).alias("target"), col(f"{target}_id").alias("id")
        )
        for target in target_tables
    ).withColumn("found", lit(True))
    is_orphan = col("found").isNull()
    return (
        union_by_name(_get_foreign_key_values(records, table) for table in FOREIGN_KEYS)
        .groupBy("id", "us", "target", "reference")
        .count()
        .join(existing_ids, ["id", "us", "target"], "left")
        .groupBy("us", "reference")
        .agg(
            F.sum("count").alias("checked_rows"),
            F.sum(when(is_orphan, col("count")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("missing_ids"),
        )
    )


def resolve_obs_group_roots(obs: DataFrame) -> DataFrame:
    """Resolve each grouped observation to its root, or flag a missing parent or cycle in its ancestry."""
    nodes = obs.select(
        "us",
        col("obs_id").alias("node"),
        col("obs_group_id").alias("parent"),
        (~is_not_voided()).alias("is_voided"),
    )
    column_mapping = {"node": "obs_id", "root": "root_id", "flagged": "under_voided"}
    return (
        Forest(nodes, ["us"], flag="is_voided")
        .ancestry()
        .withColumnsRenamed(column_mapping)
    )
