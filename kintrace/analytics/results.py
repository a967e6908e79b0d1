"""Longitudinal analysis of test results."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_and,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    when,
)

from kintrace import codes
from kintrace.dates import ReportDates
from kintrace.functions.calendar import (
    CLOSING_DAY,
    month_range,
    in_date_range,
    period_month,
)
from kintrace.functions.observations import (
    has_coded_answer,
    has_concept,
    is_test_result,
    latest_test,
    obs_day,
    is_not_voided,
)
from kintrace.plans.eligibility import get_eligible_pairs
from kintrace.plans.followup import get_daily_results
from kintrace.schemas import CONTACT_KEY, PERSON_KEY
from kintrace.sources.records import Records


def seroconversions(obs: DataFrame, end_date: date) -> DataFrame:
    """Find people who tested negative and later positive, with their seroconversion interval.

    The window runs over one row per person and day, so partition size is bounded by the date range.
    """
    first_positive = F.min(when(col("positive"), col("day"))).over(
        Window.partitionBy(PERSON_KEY)
    )
    gap_days = datediff("first_positive", "last_negative")
    return (
        get_daily_results(obs, None, end_date)
        .withColumn("first_positive", first_positive)
        .where(col("negative") & (col("day") < col("first_positive")))
        .groupBy(*PERSON_KEY, "first_positive")
        .agg(F.max("day").alias("last_negative"), count("*").alias("negative_days"))
        .select(
            "us",
            "person_id",
            "last_negative",
            "first_positive",
            gap_days.alias("gap_days"),
            date_add("last_negative", (gap_days / 2).cast("int")).alias("midpoint"),
            "negative_days",
        )
    )


def partner_retests_due(
    records: Records, dates: ReportDates, retest_days: int = 90
) -> DataFrame:
    """Find eligible partners who never tested positive and whose last negative test is at least `retest_days` old."""
    is_partner = col("relationship") == codes.PARTNER_LINK
    partners = (
        get_eligible_pairs(records, dates)
        .where(is_partner & (col("patient_id") != col("conviventePersonId")))
        .groupBy(CONTACT_KEY)
        .agg(count_distinct("patient_id").alias("index_patients"))
    )
    negatives = (
        records.obs.where(
            is_not_voided()
            & is_test_result()
            & in_date_range("obs_datetime", last=dates.monitoring)
        )
        .withColumnRenamed("person_id", "conviventePersonId")
        .groupBy(CONTACT_KEY)
        .agg(
            F.max(obs_day()).alias("last_negative"),
            bool_and(has_coded_answer(codes.NEGATIVE)).alias("negative"),
        )
        .where("negative")
    )
    return (
        partners.join(negatives, CONTACT_KEY)
        .select("us", "conviventePersonId", "index_patients", "last_negative")
        .withColumn("due_on", date_add("last_negative", retest_days))
        .withColumn("days_overdue", datediff(lit(dates.monitoring), "due_on"))
        .where(col("days_overdue") >= 0)
    )


def period_close_backfill(obs: DataFrame, dates: ReportDates) -> DataFrame:
    """Count people by test status per facility as of each period close in the reporting window.

    `obs` is scanned once for all close dates. Each test is assigned to the first close that includes it, and the
    resulting status is carried forward until the person's next close with a test.
    """
    close_dates = [
        month.replace(day=CLOSING_DAY)
        for month in month_range(dates.start, dates.monitoring)
    ]
    close_dates = lit(
        [day for day in close_dates if dates.start <= day <= dates.monitoring]
    ).cast("array<date>")
    obs_close_date = date_add(
        period_month(obs_day(), always_next_month=True), CLOSING_DAY - 1
    )
    superseded_on = lead("first_close").over(
        Window.partitionBy(PERSON_KEY).orderBy("first_close")
    )
    result = col("result")
    close = col("close_date")
    statuses = {
        "positive": result == codes.POSITIVE,
        "negative": result == codes.NEGATIVE,
        "unknown": result == codes.UNKNOWN,
        "unreadable": result.isNull(),
    }
    return (
        obs.where(
            is_not_voided()
            & has_concept(*codes.HIV_TESTS)
            & in_date_range("obs_datetime", last=dates.monitoring)
        )
        .groupBy(
            *PERSON_KEY,
            greatest(obs_close_date, array_min(close_dates)).alias("first_close")
        )
        .agg(latest_test()["result"].alias("result"))
        .withColumn("superseded", superseded_on)
        .groupBy("us", "first_close", "superseded", "result")
        .count()
        .withColumn("close_date", explode(close_dates))
        .where(
            (close >= col("first_close"))
            & (col("superseded").isNull() | (close < col("superseded")))
        )
        .groupBy("us", "close_date")
        .agg(
            *[
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in statuses.items()
            ]
        )
    )
