"""Streaming sessionization of each person's tracing visits into episodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    floor,
    lit,
    make_dt_interval,
    unix_date,
)

from kintrace import codes
from kintrace.functions.calendar import day_of
from kintrace.functions.observations import has_concept, is_test_result, is_not_voided
from kintrace.operators.shape import union_by_name
from kintrace.schemas import PERSON_KEY
from kintrace.storage.workspace import materialize
from kintrace.streaming.runner import Target

# Session gap in 24-hour days. A longer gap between consecutive visits starts a new episode.
GAP_DAYS = 30


def to_single_visit_episodes(obs: DataFrame) -> DataFrame:
    """Convert each tracing observation into a single-visit episode."""
    return obs.where(is_not_voided() & has_concept(*codes.VISIT_QUESTIONS)).select(
        "us",
        "person_id",
        col("obs_datetime").alias("started"),
        col("obs_datetime").alias("ended"),
        lit(1).cast("long").alias("observations"),
        has_concept(codes.NOT_FOUND).cast("long").alias("not_found"),
        is_test_result().eqNullSafe(True).alias("tested"),
    )


def _aggregate_episodes(episodes: DataFrame, group_key: Column) -> DataFrame:
    return (
        episodes.groupBy(*PERSON_KEY, group_key)
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("observations").alias("observations"),
            F.sum("not_found").alias("not_found"),
            bool_or("tested").alias("tested"),
        )
        .select(episodes.columns)
    )


def build_partial_episodes(visits: DataFrame) -> DataFrame:
    """Pre-aggregate visits by person and 30-day bucket. No gap within a bucket is long enough to split an episode.

    This plain aggregation reduces even the most heavily skewed person key to about a dozen rows per year.
    """
    return _aggregate_episodes(visits, floor(unix_date(day_of("started")) / GAP_DAYS))


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each person's episodes that overlap or are at most `GAP_DAYS` apart."""
    window = Window.partitionBy(PERSON_KEY).orderBy("started")
    max_previous_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("started") - max_previous_end > make_dt_interval(lit(GAP_DAYS))
    numbered = episodes.withColumn("after_gap", exceeds_gap).withColumn(
        "episode", count_if("after_gap").over(window)
    )
    return _aggregate_episodes(numbered.drop("after_gap"), col("episode")).drop(
        "episode"
    )


def keep_tracing_episodes(obs: DataFrame, target: Target) -> DataFrame:
    """Incrementally maintain all episodes, including open ones. A late visit may extend an episode or merge two.

    Spark's session windows cannot retract an emitted episode, so each micro-batch merges its visits with the
    affected people's stored episodes and replaces them.
    """
    spark = obs.sparkSession
    visits = to_single_visit_episodes(obs)
    table = target.table("episodes", visits, PERSON_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Counts are additive, so skip batches replayed after a restart to avoid double counting.
        if batch_id > table.note("last_batch", -1):
            incoming = materialize(build_partial_episodes(batch), spark)
            table.update(
                merge_episodes(union_by_name([incoming, table.lookup(incoming)])),
                last_batch=batch_id,
            )

    target.for_each_batch(visits, process_batch)
    return table.read()
