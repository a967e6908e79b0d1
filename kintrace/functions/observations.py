"""Predicates and aggregates for the observations table, which has one row per recorded answer about a person.

The aggregates select a row with `max` over a struct. Unlike a window function, this allows partial aggregation
before the shuffle, so even a heavily skewed person key shuffles only one row per task.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from kintrace import codes
from kintrace.functions import ColumnOrName
from kintrace.functions.calendar import day_of


def is_not_voided() -> Column:
    """Check that the row has not been soft-deleted."""
    return col("voided") == 0


def is_active_as_of(day: date) -> Column:
    """Check whether the observation was created, and not yet voided, by the end of `day`. Never null."""
    voided_later = coalesce(day_of("date_voided") > day, lit(False))
    return (day_of("date_created") <= day) & (is_not_voided() | voided_later)


def has_concept(*concepts: int) -> Column:
    """Check whether the observation's question concept is one of `concepts`."""
    return col("concept_id").isin(*concepts)


def has_coded_answer(*answers: int) -> Column:
    """Check whether the observation's coded value is one of `answers`."""
    return col("value_coded").isin(*answers)


def obs_day() -> Column:
    """Return the observation date."""
    return day_of("obs_datetime")


def is_test_result() -> Column:
    """Check whether the observation is an HIV test with a positive or negative result."""
    return has_concept(*codes.HIV_TESTS) & has_coded_answer(
        codes.POSITIVE, codes.NEGATIVE
    )


def is_allocation() -> Column:
    """Check for a non-voided allocation to a field worker. Rows with an encounter or comment are only notes."""
    return (
        is_not_voided()
        & has_concept(codes.ALLOCATION)
        & col("encounter_id").isNull()
        & col("comments").isNull()
    )


def max_struct_where(*fields: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate to the maximum struct of `fields` among rows matching `where`, or null if none match."""
    row = struct(*fields)
    return F.max(row if where is None else when(where, row))


def latest_obs(*values: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate to the timestamp, ID and `values` of the latest observation, breaking ties by highest ID."""
    return max_struct_where("obs_datetime", "obs_id", *values, where=where)


def latest_test(where: Column | None = None) -> Column:
    """Aggregate to the latest `day` with a test and that day's latest valid `result`.

    The day is selected first. If it has no valid result, `result` is null; there is no fallback to earlier days.
    """
    result = when(has_coded_answer(*codes.RESULT_LABELS), col("value_coded"))
    is_test = has_concept(*codes.HIV_TESTS)
    return max_struct_where(
        obs_day().alias("day"),
        result.isNotNull().alias("readable"),
        "obs_datetime",
        "obs_id",
        result.alias("result"),
        where=is_test if where is None else is_test & where,
    )
