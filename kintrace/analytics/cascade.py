"""Testing cascade metrics from contact listing through treatment, and positivity breakdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping_id,
    inline,
    lit,
    product,
    row_number,
    split,
    struct,
    when,
)

from kintrace import codes
from kintrace.dates import ReportDates
from kintrace.functions import outcomes
from kintrace.functions.observations import is_not_voided
from kintrace.functions.people import contact_groups
from kintrace.functions.text import card_key, has_text, match_key
from kintrace.operators.joins import skew_join
from kintrace.plans import followup
from kintrace.plans.people import get_current_addresses
from kintrace.schemas import CONTACT_KEY, PATIENT_KEY
from kintrace.sources.records import Records


def testing_cascade(report: DataFrame) -> DataFrame:
    """Count contacts at each cascade step, rolled up by period, facility, district and grand total.

    Steps are counted independently, so a later step may exceed an earlier one. Each index patient belongs to one
    period, so pre-aggregating by patient makes every rollup level a plain sum.
    """
    rollup_cols = ["distrito", "us", "periodo_alocacao"]
    steps = {
        "allocated": outcomes.allocated(),
        "offered": outcomes.offered(),
        "accepted": outcomes.accepted(),
        "tested": outcomes.tested(),
        "positive": outcomes.positive(),
    }
    level = lit(["period", "facility", "district", "total"])[bit_count(grouping_id())]
    return (
        report.groupBy("patient_id", *rollup_cols)
        .agg(
            count("*").alias("contacts"),
            *[count_if(condition).alias(step) for step, condition in steps.items()],
        )
        .rollup(*rollup_cols)
        .agg(
            level.alias("level"),
            count("*").alias("index_patients"),
            *[F.sum(count_col).alias(count_col) for count_col in ("contacts", *steps)],
        )
        .select("level", *rollup_cols, "contacts", "index_patients", *steps)
        .withColumn("positivity", outcomes.positivity())
    )


def positivity_by_group(line_list: DataFrame) -> DataFrame:
    """Cube test results by relationship type, sex and age band. Subtotal rows have 'all' in rolled-up columns."""
    dimensions = contact_groups()
    return (
        line_list.where(outcomes.tested())
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(*outcomes.result_counts())
        .fillna("all", list(dimensions))
        .withColumn("positivity", outcomes.positivity())
    )


def not_found_breakdown(report: DataFrame) -> DataFrame:
    """Count allocated contacts marked as not found, and how many were still tested, per district and reason."""
    reasons = split("notFoundReason", ",")
    reason_counts = [
        struct(
            lit(label).alias("reason"),
            count_if(array_contains(reasons, label)).alias("contacts"),
            count_if(array_contains(reasons, label) & outcomes.tested()).alias(
                "tested"
            ),
        )
        for label in codes.NOT_FOUND_LABELS.values()
    ]
    return (
        report.where(outcomes.allocated())
        .groupBy("distrito")
        .agg(array(*reason_counts).alias("reasons"), count("*").alias("allocated"))
        .select("distrito", inline("reasons"), "allocated")
        .where(col("contacts") > 0)
        .withColumn("share", col("contacts") / col("allocated"))
    )


def neighbourhood_hotspots(
    report: DataFrame, person_address: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each district's top neighbourhoods by positive contacts, using the index patient's normalized address."""
    addresses = get_current_addresses(person_address).select(
        "us",
        col("person_id").alias("patient_id"),
        match_key("address6", "a-z0-9").alias("neighbourhood"),
    )
    rank_window = Window.partitionBy("distrito").orderBy(
        desc("positive"), "tested", "neighbourhood"
    )
    return (
        report.where(outcomes.tested())
        .groupBy(*PATIENT_KEY, "distrito")
        .agg(*outcomes.result_counts())
        .join(addresses.where(col("neighbourhood") != ""), PATIENT_KEY)
        .groupBy("distrito", "neighbourhood")
        .agg(F.sum("tested").alias("tested"), F.sum("positive").alias("positive"))
        .where(col("positive") > 0)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("distrito", "neighbourhood", "place", "tested", "positive")
        .withColumn("positivity", outcomes.positivity())
    )


def treatment_linkage(
    line_list: DataFrame, records: Records, dates: ReportDates
) -> DataFrame:
    """Report whether each positive contact was referred, has a card on file at any facility and started treatment."""
    treatment_starts = followup.aggregate_facts(
        records.obs, followup.treatment_facts(dates)
    ).select(
        "us",
        col("person_id").alias("conviventePersonId"),
        followup.treatment_start().alias("treatment_start"),
    )
    cards = (
        records.patient_identifier.where(is_not_voided())
        .groupBy(card_key("identifier").alias("card"))
        .agg(lit(True).alias("on_file"))
    )
    positives = line_list.where(outcomes.positive()).join(
        treatment_starts, CONTACT_KEY, "left"
    )
    days = datediff("treatment_start", "hivTestDateAfter")
    status = (
        when(days < 0, "already_treated")
        .when(days >= 0, "started")
        .otherwise("not_started")
    )
    return skew_join(
        positives.withColumn("card", card_key("nidContact")), cards, ["card"], "left"
    ).select(
        "us",
        "conviventePersonId",
        "hivTestDateAfter",
        has_text("referredHFName").alias("referred"),
        col("on_file").isNotNull().alias("card_on_file"),
        "treatment_start",
        days.alias("days_to_start"),
        status.alias("status"),
    )


def time_to_test_curve(line_list: DataFrame, dates: ReportDates) -> DataFrame:
    """Compute each facility's Kaplan-Meier curve of the share of contacts untested by days since allocation.

    Contacts without a result are right-censored at the monitoring date. The windows run over one row per
    distinct duration, so partition size is bounded by the date range rather than the number of contacts.
    """
    end_date = when(outcomes.tested(), col("hivTestDateAfter")).otherwise(
        dates.monitoring
    )
    facility_window = Window.partitionBy("us")
    conditional_survival = 1 - col("tested") / col("at_risk")
    return (
        line_list.withColumn("days", datediff(end_date, "allocationDate"))
        .where(col("days") >= 0)
        .groupBy("us", "days")
        .agg(count("*").alias("leaving"), count_if(outcomes.tested()).alias("tested"))
        .withColumn(
            "at_risk", F.sum("leaving").over(facility_window.orderBy(desc("days")))
        )
        .where(col("tested") > 0)
        .select("us", "days", "at_risk", "tested")
        .withColumn(
            "untested_share",
            product(conditional_survival).over(facility_window.orderBy("days")),
        )
    )
