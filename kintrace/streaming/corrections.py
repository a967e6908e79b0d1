"""Handling of updates, voids and deletes for observations that were already ingested.

A max aggregate cannot be retracted. When corrections are possible, the streaming state instead holds the current
version of each observation, along with every subject that any version referenced. Entries are stored by subject, and
the facts of each subject affected by a micro-batch are recomputed from its entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from kintrace import schemas
from kintrace.operators.shape import conform_to_schema, union_by_name
from kintrace.storage.bucketed import BucketedTable
from kintrace.storage.workspace import materialize
from kintrace.streaming.facts import ANSWER_COLUMNS, SUBJECT_KEY

# Within a subject, an entry is identified by its observation and that row's role, or otherwise by a content hash.
ENTRY_KEY = [*SUBJECT_KEY, "person_id", "obs_id", "content"]

_VERSION_SCHEMA = schemas.without(schemas.OBS_CHANGE, "changed_at")


def apply_corrections(
    obs: DataFrame, changes: DataFrame, subjects: Column, registrations: DataFrame
) -> DataFrame:
    """Return a stream of new and updated entries, flagging those retracted by a correction as `withdrawn`.

    The change with the highest `change_id` is an observation's current version, even if it arrives before the original.
    """
    versions = union_by_name(
        conform_to_schema(df, _VERSION_SCHEMA)
        for df in (obs.withColumn("deleted", lit(0)), changes)
    )
    versions = versions.withColumn(
        "subjects", when(col("deleted") == 0, subjects).otherwise(array())
    )
    # Filter out routine observations. Keep every change, since it supersedes an original that may arrive later.
    has_subjects = size("subjects") > 0
    answer = when(has_subjects, struct(*ANSWER_COLUMNS).dropFields("obs_id")).alias(
        "answer"
    )
    latest_version = F.max(struct("change_id", "subjects", answer))
    obs_state = (
        versions.where(has_subjects | col("change_id").isNotNull())
        .groupBy(schemas.OBS_KEY)
        .agg(latest_version.alias("current"), collect_set("subjects").alias("ever"))
        .withColumn("about", explode(array_distinct(flatten("ever"))))
    )
    is_withdrawn = ~array_contains("current.subjects", col("about"))
    obs_entries = obs_state.select(
        "us", "obs_id", "current.answer.*", "about.*", is_withdrawn.alias("withdrawn")
    )
    other_entries = registrations.withColumns(
        {"withdrawn": lit(False), "content": xxhash64(to_json(struct("*")))}
    )
    return union_by_name([obs_entries, other_entries])


def upsert_and_get_subject_entries(table: BucketedTable, batch: DataFrame) -> DataFrame:
    """Merge a micro-batch from `apply_corrections` into `table`, and return all current entries for its subjects."""
    is_first_batch = not table.exists()
    table.update(batch.where("NOT withdrawn"), cleared=batch.where("withdrawn"))
    return (
        table.read()
        if is_first_batch
        else table.lookup(materialize(batch.select(SUBJECT_KEY).distinct()))
    )
