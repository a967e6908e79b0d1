"""Streaming jobs that maintain tracing answers, test counts and the outcomes of accepted test offers.

Streaming aggregations are partially aggregated before the shuffle, so a hot person key reduces to one state row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    current_timestamp,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    getbit,
    lit,
    sequence,
    unix_date,
    when,
)

from kintrace import codes
from kintrace.functions.calendar import day_of
from kintrace.functions.observations import (
    has_coded_answer,
    has_concept,
    is_test_result,
    obs_day,
    is_not_voided,
)
from kintrace.schemas import PERSON_KEY
from kintrace.storage.versioned import VersionedTable
from kintrace.storage.workspace import materialize
from kintrace.streaming.runner import Target

# A test counts as entered late after this many days.
ENTRY_GRACE_DAYS = 7
# A result is matched to an acceptance if it follows within this many days.
RESULT_WITHIN_DAYS = 14
# Days per block, sized so that the bitmask for a block plus its result window fits in a positive long.
_BLOCK_DAYS = 62 - RESULT_WITHIN_DAYS


def keep_daily_test_counts(obs: DataFrame, target: Target) -> DataFrame:
    """Maintain daily test counts per facility. Tests are counted by event date, however late they arrive."""
    is_late = datediff(day_of("date_created"), obs_day()) > ENTRY_GRACE_DAYS
    counts = (
        obs.where(is_not_voided() & has_concept(*codes.HIV_TESTS))
        .groupBy("us", obs_day().alias("day"))
        .agg(
            count("*").alias("tests"),
            count_if(has_coded_answer(codes.POSITIVE)).alias("positive"),
            count_if(has_coded_answer(codes.NEGATIVE)).alias("negative"),
            count_if(is_late).alias("entered_late"),
        )
    )
    return target.upsert(counts, "daily_test_counts", ["day", "us"])


def keep_distinct_answers(obs: DataFrame, target: Target) -> DataFrame:
    """Append the first occurrence of each tracing answer, dropping duplicates resent under new IDs.

    The state tracks the timestamps of the first and last batch containing each answer. Unlike Spark's streaming
    deduplication, this combines duplicates before the shuffle, so a device that keeps resending causes no skew.
    """
    new_answers = (
        obs.where(is_not_voided() & has_concept(*codes.VISIT_QUESTIONS))
        .withColumn("batch_time", current_timestamp())
        .groupBy("us", "person_id", "concept_id", "obs_datetime", "value_coded")
        .agg(
            F.min("obs_id").alias("obs_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .where("is_new")
        .drop("is_new")
    )
    table = VersionedTable(
        obs.sparkSession, f"{target.folder}/distinct_answers", new_answers.schema
    )

    def append_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        # Even a batch replayed after a restart must be computed, or Spark would not commit its state.
        materialized_df = materialize(batch_df, table.spark)
        if batch_id > table.note("last_batch", -1):
            table.append(materialized_df.hint("rebalance"), last_batch=batch_id)

    target.for_each_batch(new_answers, append_idempotently)
    return table.read()


def keep_acceptance_outcomes(obs: DataFrame, target: Target) -> DataFrame:
    """Maintain one row per person and test acceptance date, with the first result within two weeks, if any."""
    return target.upsert(
        acceptance_outcomes(obs), "acceptances", [*PERSON_KEY, "accepted_on"]
    )


def acceptance_outcomes(obs: DataFrame) -> DataFrame:
    """Return each person's acceptance dates with `tested_on` and `positive`. `obs` may be batch or streaming.

    A stream-stream outer join would need a watermark and delay unmatched rows. Instead, each person's timeline is
    split into fixed-size blocks, whose state is three bitmasks of days: acceptances, results and positive results.
    A result near the start of a block is also recorded in the previous block.
    """
    day = unix_date(obs_day())
    block = col("block")
    is_acceptance = has_concept(codes.TEST_ACCEPTED) & has_coded_answer(codes.YES)
    lookback_start = when(is_acceptance, day).otherwise(day - RESULT_WITHIN_DAYS)
    day_bit = _shift_bits("left", lit(1).cast("long"), day - block * _BLOCK_DAYS)

    def build_day_mask(condition: Column) -> Column:
        return bit_or(when(condition, day_bit).otherwise(0))

    offset = col("offset")
    result_mask = _shift_bits("right", col("results"), offset).bitwiseAND(
        2 ** (RESULT_WITHIN_DAYS + 1) - 1
    )
    # The number of trailing zero bits is the number of days until the first result.
    days_to_result = when(
        result_mask != 0, bit_count(result_mask.bitwiseAND(-result_mask) - 1)
    )
    accepted_on = date_from_unix_date((block * _BLOCK_DAYS + offset).cast("int"))
    return (
        obs.where(is_not_voided() & (is_acceptance | is_test_result()))
        .withColumn(
            "block",
            explode(
                sequence(floor(lookback_start / _BLOCK_DAYS), floor(day / _BLOCK_DAYS))
            ),
        )
        .groupBy(*PERSON_KEY, "block")
        .agg(
            build_day_mask(is_acceptance).alias("acceptances"),
            build_day_mask(~is_acceptance).alias("results"),
            build_day_mask(has_coded_answer(codes.POSITIVE)).alias("positives"),
        )
        .where(col("acceptances") != 0)
        .withColumn("offset", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1))))
        .where(getbit("acceptances", offset) == 1)
        .select(
            "us",
            "person_id",
            accepted_on.alias("accepted_on"),
            date_add(accepted_on, days_to_result).alias("tested_on"),
            (getbit("positives", offset + days_to_result) == 1).alias("positive"),
        )
    )


def _shift_bits(direction: str, value: Column, num_bits: Column) -> Column:
    """Shift `value` by a per-row number of bits. PySpark's shift functions only accept a constant."""
    return call_function(f"shift{direction}", value, num_bits.cast("int"))
