"""Approximate aggregates from fixed-size sketches, built per task and merged without rereading the rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
    year,
)
from pyspark.sql.types import BinaryType, LongType

from kintrace import schemas
from kintrace.functions.calendar import month_label, seconds_between
from kintrace.functions.observations import obs_day, is_not_voided
from kintrace.storage.bucketed import BucketedTable

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, for a standard error under 1%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# With this many counters, the error in an item's count is below 0.2% of the total row count.
_TRACKED_ITEMS = 2_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256

PEOPLE_SUMMARIES = schemas.columns(
    us=schemas.TEXT, month=schemas.TEXT, observations=LongType(), sketch=BinaryType()
)


def people_summaries_table(spark: SparkSession, base_path: str) -> BucketedTable:
    """Return the table storing `people_summaries`. Late data only requires updating its own facility and month."""
    return BucketedTable(
        spark, f"{base_path}/people_summaries", PEOPLE_SUMMARIES, ["us", "month"]
    )


def people_summaries(obs: DataFrame) -> DataFrame:
    """Compute the observation count and an HLL sketch of distinct people per facility and calendar month."""
    return (
        obs.where(is_not_voided())
        .groupBy("us", trunc(obs_day(), "month").alias("month"))
        .agg(
            count("*").alias("observations"),
            hll_sketch_agg(xxhash64(*schemas.PERSON_KEY), _REGISTER_BITS).alias(
                "sketch"
            ),
        )
        .withColumn("month", month_label("month"))
    )


def estimate_distinct_people(summaries: DataFrame) -> DataFrame:
    """Estimate distinct people per facility and month, per facility, per month and in total."""
    level = lit(["facility_month", "facility", "month", "total"])[grouping_id()]
    return (
        summaries.cube("us", "month")
        .agg(
            level.alias("level"),
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
        .select("level", "us", "month", "observations", "people")
    )


def estimate_entry_delays(obs: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from observation to data entry, in seconds, per facility and year."""
    percentiles = (50, 90, 99)
    delays = percentile_approx(
        seconds_between("obs_datetime", "date_created"),
        [p / 100 for p in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        obs.where(is_not_voided())
        .groupBy("us", year(obs_day()).alias("year"))
        .agg(
            count("*").alias("observations"),
            *[
                delays[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(obs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find people and concepts that each account for at least `min_share` of observations, with estimated counts.

    The reporting threshold is 75% of `min_share` to allow for estimation error.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_ITEMS, 15 * top_k)
    item_cols = {
        "person": concat_ws(":", "us", "person_id"),
        "concept": col("concept_id").cast("string"),
    }
    sketches = (
        obs.where(is_not_voided())
        .withColumns(item_cols | {"merge_group": spark_partition_id() % _MERGE_GROUPS})
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            *[
                expr(f"approx_top_k_accumulate({kind}, {max_tracked})").alias(kind)
                for kind in item_cols
            ],
        )
        .unpivot("rows", list(item_cols), "kind", "summary")
        .groupBy("kind")
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(summary, {max_tracked})").alias("summary"),
        )
    )
    return (
        sketches.select(
            "kind", "rows", inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
        )
        .where(col("count") >= threshold * col("rows"))
        .select("kind", "item", col("count").alias("estimated_rows"))
    )
