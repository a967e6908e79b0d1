"""Field worker caseloads, follow-up queues and test attribution."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from kintrace import codes
from kintrace.dates import ReportDates
from kintrace.functions import outcomes
from kintrace.functions.observations import latest_obs, obs_day
from kintrace.functions.text import null_to_empty
from kintrace.operators.joins import skew_join
from kintrace.operators.numbering import add_group_row_number, rank_by_count
from kintrace.operators.spells import build_validity_intervals
from kintrace.plans.allocations import get_named_allocations
from kintrace.plans.contacts import get_contact_pairs
from kintrace.plans.followup import get_daily_results
from kintrace.schemas import CONTACT_KEY, PATIENT_KEY, PERSON_KEY
from kintrace.sources.records import Records

# Days per bitmask, one bit each. 1 << 62 is the largest power of two that fits in a signed long.
_BLOCK_DAYS = 62


def caseload_counts(line_list: DataFrame) -> DataFrame:
    """Count assigned index patients and contact outcomes per facility and worker username."""
    return (
        line_list.where(outcomes.allocated())
        .groupBy("us", "allocatedToUserName")
        .agg(
            count_distinct("patient_id").alias("index_patients"),
            count("*").alias("contacts"),
            count_if(outcomes.offered()).alias("offered"),
            *outcomes.result_counts(),
            count_if(outcomes.not_found()).alias("not_found"),
        )
    )


def worker_caseloads(line_list: DataFrame) -> DataFrame:
    """Rank `caseload_counts` within each facility by contacts tested. Ties share a rank."""
    counts = caseload_counts(line_list).withColumn(
        "tested_share", col("tested") / col("contacts")
    )
    return rank_by_count(counts, ["us"], "tested", "facility_rank")


def overdue_contacts(
    line_list: DataFrame, as_of_date: date, grace_days: int = 30
) -> DataFrame:
    """Return each worker's full queue of living contacts untested after the grace period, longest wait first."""
    is_deceased = null_to_empty("notFoundReason").contains(
        codes.NOT_FOUND_LABELS[codes.DIED]
    )
    locator_cols = ["personContactName", "indexAddress", "telefone", "notFoundReason"]
    overdue = line_list.where(
        (col("allocationDate") <= as_of_date - timedelta(days=grace_days))
        & ~outcomes.tested()
        & ~is_deceased
    ).select(
        *CONTACT_KEY,
        "allocatedToUserName",
        datediff(lit(as_of_date), "allocationDate").alias("days_waiting"),
        *locator_cols,
    )
    ranked = add_group_row_number(
        overdue,
        ["us", "allocatedToUserName"],
        [desc("days_waiting"), "conviventePersonId"],
    )
    return ranked.select(
        "us",
        "conviventePersonId",
        "allocatedToUserName",
        col("position").alias("queue_position"),
        "days_waiting",
        *locator_cols,
    )


def write_facility_extracts(rows: DataFrame, folder: str) -> None:
    """Write Parquet to a new directory, partitioned by facility so that each can be given only its own rows."""
    rows.write.partitionBy("us").parquet(folder)


def allocation_history(obs: DataFrame) -> DataFrame:
    """Build validity intervals for each person's assigned worker. The highest `obs_id` breaks timestamp ties."""
    allocation_events = (
        get_named_allocations(obs)
        .groupBy(*PERSON_KEY, "obs_datetime")
        .agg(max_by("system_id", "obs_id").alias("system_id"))
    )
    return build_validity_intervals(
        allocation_events, PERSON_KEY, "obs_datetime", "system_id"
    ).select("us", "person_id", "spell", "system_id", "valid_from", "valid_to")


def _build_daily_assignments(obs: DataFrame, dates: ReportDates) -> DataFrame:
    """Return each patient's end-of-day assigned worker as half-open date intervals [`held_from`, `held_until`)."""
    end_exclusive = dates.monitoring + timedelta(days=1)
    next_start = lead("held_from").over(
        Window.partitionBy(PATIENT_KEY).orderBy("held_from")
    )
    return (
        get_named_allocations(obs)
        .where(obs_day() < end_exclusive)
        .withColumnRenamed("person_id", "patient_id")
        .groupBy(*PATIENT_KEY, greatest(obs_day(), lit(dates.start)).alias("held_from"))
        .agg(latest_obs("system_id")["system_id"].alias("system_id"))
        .withColumn("held_until", coalesce(next_start, lit(end_exclusive)))
    )


def tests_credited_to_workers(records: Records, dates: ReportDates) -> DataFrame:
    """Attribute each contact's test days to the worker assigned to the index patient on that day.

    Dates are bucketed into fixed-size blocks and encoded as bitmasks. Each contact has one row per block for test
    days, and one per block and worker for the days that worker was assigned to any of the contact's index patients.
    A bitwise AND gives the credited days. This avoids joining every assignment interval to every test day, which
    would explode for a contact named by thousands of patients.
    """
    day = datediff("day", lit(dates.start))
    test_masks = (
        get_daily_results(records.obs, dates.start, dates.monitoring)
        .withColumn("block", _day_block_index(day))
        .groupBy(col("person_id").alias("conviventePersonId"), "us", "block")
        .agg(
            _day_range_bitmask(day, day).alias("tested"),
            _day_range_bitmask(day, day, where=col("positive")).alias("positive"),
        )
    )
    first = datediff("held_from", lit(dates.start))
    last = datediff("held_until", lit(dates.start)) - 1
    patient_assignment_masks = (
        _build_daily_assignments(records.obs, dates)
        .withColumn(
            "block", explode(sequence(_day_block_index(first), _day_block_index(last)))
        )
        .groupBy(*PATIENT_KEY, "block", "system_id")
        .agg(_day_range_bitmask(first, last).alias("held"))
    )
    contact_assignment_masks = (
        skew_join(
            get_contact_pairs(records, dates.cutoff),
            patient_assignment_masks,
            PATIENT_KEY,
        )
        .groupBy(*CONTACT_KEY, "block", "system_id")
        .agg(bit_or("held").alias("held"))
    )
    test_days, positive_days = (
        bit_count(col("held").bitwiseAND(col(mask))) for mask in ("tested", "positive")
    )
    return (
        skew_join(contact_assignment_masks, test_masks, [*CONTACT_KEY, "block"])
        .where(test_days > 0)
        .groupBy("us", "system_id")
        .agg(
            F.sum(test_days).alias("test_days"),
            F.sum(positive_days).alias("positive_days"),
            count_distinct("conviventePersonId").alias("contacts"),
        )
    )


def _day_block_index(day: Column) -> Column:
    return floor(day / _BLOCK_DAYS).cast("int")


def _day_range_bitmask(
    first: Column, last: Column, where: Column | None = None
) -> Column:
    """Aggregate each row's inclusive day range [`first`, `last`] into a bitmask of the days covered in `block`."""
    block_start = col("block") * _BLOCK_DAYS
    bounds = (
        greatest(first - block_start, lit(0)),
        least(last - block_start + 1, lit(_BLOCK_DAYS)),
    )
    low, high = (
        call_function("shiftleft", lit(1).cast("long"), bound) for bound in bounds
    )
    return bit_or(high - low if where is None else when(where, high - low).otherwise(0))
