"""Merge a new snapshot into the stored line list and record a change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kintrace import schemas
from kintrace.operators.changes import diff_snapshots
from kintrace.storage.bucketed import BucketedTable
from kintrace.storage.versioned import VersionedTable
from kintrace.storage.workspace import materialize

CHANGE_LOG = schemas.columns(
    us=schemas.TEXT,
    conviventePersonId=schemas.ID,
    change=schemas.TEXT,
    changed_columns=schemas.TEXT,
    old_patient_id=schemas.ID,
    new_patient_id=schemas.ID,
)


def line_list_table(
    spark: SparkSession, target: str, buckets: int | None = None
) -> BucketedTable:
    """Return the line list table under `target`."""
    return BucketedTable(
        spark,
        f"{target}/line_list",
        schemas.LINE_LIST,
        schemas.CONTACT_KEY,
        buckets=buckets,
    )


def change_log_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table of per-contact changes from the latest merge into `target`."""
    return VersionedTable(spark, f"{target}/change_log", CHANGE_LOG)


def merge_line_list(snapshot: DataFrame, target: str) -> DataFrame:
    """Update the stored line list to match `snapshot`, writing only changed rows, and return the change log.

    The log is committed first. If the job is interrupted between the two commits, a rerun detects and logs the same
    changes.
    """
    spark = snapshot.sparkSession
    line_list = line_list_table(spark, target)
    change_log = change_log_table(spark, target)
    change_type = col("change")
    changes = materialize(
        diff_snapshots(line_list.read(), snapshot, line_list.key).select(
            *line_list.key,
            "change",
            "changed_columns",
            col("old.patient_id").alias("old_patient_id"),
            col("new.patient_id").alias("new_patient_id"),
            when(change_type != "unchanged", col("new")).alias("to_write"),
        )
    )
    change_log.replace(changes)
    if not changes.where(change_type != "unchanged").isEmpty():
        line_list.update(
            changes.where(change_type.isin("insert", "update")).select("to_write.*"),
            cleared=changes.where(change_type == "delete"),
        )
    return change_log.read()
