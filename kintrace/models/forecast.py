"""Forecasts of the number of patients each facility will allocate in upcoming reporting periods."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    months_between,
    try_divide,
)

from kintrace.analytics.activity import (
    count_allocations_per_period,
    fill_missing_periods,
)
from kintrace.functions.calendar import month_label
from kintrace.sources.records import Records
from kintrace.storage.workspace import materialize

# Exponential decay: the weight of each period relative to the next one.
_DECAY_FACTOR = 0.85


def forecast_allocations(records: Records, months: Sequence[date]) -> DataFrame:
    """Return each facility's `forecast` and `actual` patient counts for `months`, fitted on earlier periods only.

    Per-facility counts are too noisy to show a trend, so a linear trend is fitted to the programme-wide
    total of each period and then split across facilities by their recency-weighted share.
    """
    counts = materialize(count_allocations_per_period(records.obs))
    month_offset = months_between("month", lit(min(months)))
    history = counts.where(month_offset < 0)
    totals = dict(
        history.groupBy(month_offset.cast("int")).agg(F.sum("patients")).collect()
    )
    slope, intercept = _fit_weighted_trend(totals)
    weighted_total = sum(
        patients * _DECAY_FACTOR**-period for period, patients in totals.items()
    )
    weighted_count = F.sum(col("patients") * F.pow(_DECAY_FACTOR, -month_offset))
    shares = history.groupBy("us").agg(
        try_divide(weighted_count, lit(weighted_total)).alias("share")
    )
    forecast = coalesce("share", lit(0.0)) * greatest(
        intercept + slope * month_offset, lit(0.0)
    )
    return (
        fill_missing_periods(records.facility, counts, months)
        .join(shares, "us", "left")
        .select("us", month_label("month"), "patients", F.round(forecast, 2))
        .toDF("us", "period", "actual", "forecast")
    )


def _fit_weighted_trend(totals: dict[int, int]) -> tuple[float, float]:
    """Return the slope and intercept of a weighted linear fit over periods ..., -2, -1. Missing periods count as 0."""
    periods = np.arange(min(totals, default=-1), 0)
    patients = [totals.get(period, 0) for period in periods]
    if len(periods) < 3:
        return 0.0, float(np.mean(patients))
    slope, intercept = np.polyfit(
        periods, patients, 1, w=np.sqrt(_DECAY_FACTOR**-periods)
    )
    return float(slope), float(intercept)
