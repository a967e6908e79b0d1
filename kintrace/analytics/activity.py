"""Facility activity per reporting period and gaps in data entry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from kintrace.dates import ReportDates
from kintrace.functions.calendar import day_of, month_label, month_range, period_month
from kintrace.functions.observations import obs_day
from kintrace.plans.allocations import get_allocation_log
from kintrace.sources.records import Records
from kintrace.storage.workspace import materialize


def count_allocations_per_period(obs: DataFrame) -> DataFrame:
    """Count distinct allocated patients per facility and reporting period. `month` holds the period as a date."""
    return (
        get_allocation_log(obs)
        .groupBy("us", period_month(obs_day()).alias("month"))
        .agg(count_distinct("person_id").alias("patients"))
    )


def fill_missing_periods(
    facility: DataFrame, counts: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Reindex `count_allocations_per_period` output to every facility and given month, filling gaps with 0."""
    facility_months = facility.select(
        "us", explode(lit(list(months)).cast("array<date>")).alias("month")
    )
    return facility_months.join(counts, ["us", "month"], "left").fillna(0, ["patients"])


def period_activity_trend(records: Records, dates: ReportDates) -> DataFrame:
    """Count allocated patients per facility and period, with change, running total and 3-period moving average."""
    months = month_range(dates.start, dates.monitoring)
    month_window = Window.partitionBy("us").orderBy("month")
    return fill_missing_periods(
        records.facility, count_allocations_per_period(records.obs), months
    ).select(
        "us",
        month_label("month").alias("period"),
        "patients",
        (col("patients") - lag("patients").over(month_window)).alias("change"),
        F.sum("patients").over(month_window).alias("running_total"),
        avg("patients").over(month_window.rowsBetween(-2, 0)).alias("moving_average"),
    )


def facility_entry_gaps(obs: DataFrame, min_gap_days: int = 5) -> DataFrame:
    """Find each facility's data entry gaps and count the observations dated within a gap but entered after it.

    A single scan aggregates `obs` by facility, observation date and entry date, so later steps scale with the
    number of dates rather than the number of observations.
    """
    daily_counts = materialize(
        obs.groupBy(
            "us", day_of("date_created").alias("entered"), obs_day().alias("observed")
        ).count()
    )
    prev_entry_date = lag("entered").over(Window.partitionBy("us").orderBy("entered"))
    gaps = (
        daily_counts.select("us", "entered")
        .distinct()
        .select(
            "us",
            date_add(prev_entry_date, 1).alias("gap_start"),
            date_sub("entered", 1).alias("gap_end"),
        )
        .withColumn("silent_days", datediff("gap_end", "gap_start") + 1)
        .where(col("silent_days") >= min_gap_days)
    )
    late_count = when(col("entered") > col("gap_end"), col("count")).otherwise(0)
    return (
        gaps.withColumn("observed", explode(sequence("gap_start", "gap_end")))
        .join(daily_counts, ["observed", "us"], "left")
        .groupBy(*gaps.columns)
        .agg(F.sum(late_count).alias("backlog"))
    )
