"""Incrementally maintain the latest answer per person and question from batches of late-arriving and voided rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from kintrace import schemas
from kintrace.functions.calendar import in_date_range
from kintrace.functions.observations import max_struct_where, is_active_as_of
from kintrace.operators.joins import skew_join
from kintrace.operators.latest import latest_per_key
from kintrace.storage.bucketed import BucketedTable
from kintrace.storage.workspace import materialize

KEY_COLUMNS = ["person_id", "us", "concept_id"]
RECENCY_COLUMNS = ["obs_datetime", "obs_id"]
ANSWER_COLUMNS = [*RECENCY_COLUMNS, "value_coded", "value_datetime", "value_text"]

LATEST_ANSWERS = schemas.columns(
    us=schemas.TEXT,
    person_id=schemas.ID,
    concept_id=schemas.INT,
    obs_id=schemas.ID,
    obs_datetime=schemas.LOCAL_TIME,
    value_coded=schemas.INT,
    value_datetime=schemas.LOCAL_TIME,
    value_text=schemas.TEXT,
    changed_on=schemas.DAY,
)


def latest_answers_table(
    spark: SparkSession, target: str, buckets: int | None = None
) -> BucketedTable:
    """Return the latest answers table under `target`."""
    return BucketedTable(
        spark, f"{target}/latest_answers", LATEST_ANSWERS, KEY_COLUMNS, buckets=buckets
    )


def _get_latest_answers_as_of(obs: DataFrame, as_of: date) -> DataFrame:
    return latest_per_key(
        obs.where(is_active_as_of(as_of)).select(*KEY_COLUMNS, *ANSWER_COLUMNS),
        KEY_COLUMNS,
        RECENCY_COLUMNS,
    )


def upsert_latest_answers(table: BucketedTable, obs: DataFrame, as_of: date) -> None:
    """Apply observations created or voided after the table's watermark, up to and including `as_of`.

    The watermark is committed atomically with the rows, so a date that was already applied is skipped.
    """
    watermark = table.note("applied_through")
    if watermark is None:
        table.replace(
            _get_latest_answers_as_of(obs, as_of).withColumn("changed_on", lit(as_of)),
            applied_through=str(as_of),
        )
    elif date.fromisoformat(watermark) < as_of:
        upserts, voided_keys = _changes(
            table, obs, date.fromisoformat(watermark), as_of
        )
        table.update(
            upserts.withColumn("changed_on", lit(as_of)),
            cleared=voided_keys,
            applied_through=str(as_of),
        )


def _changes(
    table: BucketedTable, obs: DataFrame, watermark: date, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to upsert and the keys whose stored answer was voided.

    A new observation is compared only with the stored row, which is looked up in its bucket. History is searched only
    for keys whose stored row was voided, and the scan is skipped if there are none.
    """
    start_date = watermark + timedelta(days=1)
    batch = materialize(
        obs.where(
            in_date_range("date_created", start_date, as_of)
            | in_date_range("date_voided", start_date, as_of)
        )
        .where(is_active_as_of(watermark) != is_active_as_of(as_of))
        .groupBy(KEY_COLUMNS)
        .agg(
            max_struct_where(*ANSWER_COLUMNS, where=is_active_as_of(as_of)).alias(
                "entered"
            ),
            max_struct_where(*RECENCY_COLUMNS, where=is_active_as_of(watermark)).alias(
                "voided"
            ),
        )
    )
    new_answer = col("entered")
    # The stored row was the latest active one, so if it was voided, it must be the latest voided row in the batch.
    is_stored_voided = coalesce(col("voided.obs_id") == col("obs_id"), lit(False))
    is_newer = col("obs_id").isNull() | (
        struct(*[new_answer[c].alias(c) for c in RECENCY_COLUMNS])
        > struct(*RECENCY_COLUMNS)
    )
    stored = materialize(table.lookup(batch).select(*KEY_COLUMNS, *RECENCY_COLUMNS))
    changed = materialize(
        batch.join(stored, KEY_COLUMNS, "left")
        .where(is_stored_voided | (new_answer.isNotNull() & is_newer))
        .select(*KEY_COLUMNS, new_answer, is_stored_voided.alias("withdrawn"))
    )
    voided_keys = changed.where("withdrawn").select(KEY_COLUMNS)
    recomputed = _get_latest_answers_as_of(
        (
            obs.limit(0)
            if voided_keys.isEmpty()
            else skew_join(obs, voided_keys, KEY_COLUMNS, "left_semi")
        ),
        as_of,
    )
    return (
        changed.where(~col("withdrawn"))
        .select(*KEY_COLUMNS, "entered.*")
        .unionByName(recomputed),
        voided_keys,
    )
