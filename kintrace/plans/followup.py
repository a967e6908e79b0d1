"""Aggregate observations per person: tests, offers, referrals, failed visits and treatment.

A *fact* is a per-person aggregate. Any set of facts is computed in a single pass over the observations, and the
`*_columns` functions derive report columns from the results. Every fact is a maximum, so partial aggregates
from subsets of the observations can be merged by taking the maximum again.
"""

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from kintrace import codes
from kintrace.dates import ReportDates
from kintrace.functions.calendar import day_of, in_date_range
from kintrace.functions.observations import (
    has_coded_answer,
    has_concept,
    is_test_result,
    latest_obs,
    latest_test,
    obs_day,
    is_not_voided,
)
from kintrace.functions.text import join_true_names, code_to_label
from kintrace.schemas import PERSON_KEY


class Fact(NamedTuple):
    """A conditional aggregate: `where` filters the observations and `pick` aggregates those that match."""

    where: Column
    pick: Callable[..., Column]


def is_relevant_to(facts: Mapping[str, Fact]) -> Column:
    """Return whether an observation is non-voided and matches the filter of any of the facts."""
    return is_not_voided() & reduce(or_, (fact.where for fact in facts.values()))


def aggregate_facts(
    obs: DataFrame, facts: Mapping[str, Fact], *extra_keys: Column
) -> DataFrame:
    """Aggregate the relevant observations by person and `extra_keys`, producing one column per fact."""
    agg_exprs = [
        fact.pick(where=fact.where).alias(name) for name, fact in facts.items()
    ]
    return (
        obs.where(is_relevant_to(facts))
        .groupBy(*PERSON_KEY, *extra_keys)
        .agg(*agg_exprs)
    )


def _latest_value_fact(concept: int, value_col: str, date_filter: Column) -> Fact:
    return Fact(has_concept(concept) & date_filter, partial(latest_obs, value_col))


def _latest_test_fact(end_date: date) -> Fact:
    return Fact(
        has_concept(*codes.HIV_TESTS) & in_date_range("obs_datetime", last=end_date),
        latest_test,
    )


def baseline_facts(dates: ReportDates) -> dict[str, Fact]:
    """Return the fact for the latest test before the reporting window."""
    return {"baseline": _latest_test_fact(dates.start - timedelta(days=1))}


def result_facts(dates: ReportDates) -> dict[str, Fact]:
    """Return the facts for the baseline test and the latest test through the monitoring date."""
    return baseline_facts(dates) | {"last_test": _latest_test_fact(dates.monitoring)}


def tracing_facts(dates: ReportDates) -> dict[str, Fact]:
    """Return the facts for the latest offer, acceptance, card number and referral in the window, even if null."""
    in_window = in_date_range("obs_datetime", dates.start, dates.monitoring)
    return {
        "offer": _latest_value_fact(codes.TEST_OFFERED, "value_coded", in_window),
        "acceptance": _latest_value_fact(codes.TEST_ACCEPTED, "value_coded", in_window),
        "card": _latest_value_fact(codes.CARD_NUMBER, "value_text", in_window),
        "referral": _latest_value_fact(codes.REFERRAL, "value_text", in_window),
    }


def treatment_facts(dates: ReportDates) -> dict[str, Fact]:
    """Return the fact for the most recently recorded treatment start, which may not be the maximum start date."""
    through_monitoring = in_date_range("obs_datetime", last=dates.monitoring)
    return {
        "treatment": _latest_value_fact(
            codes.TREATMENT_START, "value_datetime", through_monitoring
        )
    }


def snapshot_facts(dates: ReportDates) -> dict[str, Fact]:
    """Return the facts used by `followup_snapshot`."""
    return tracing_facts(dates) | treatment_facts(dates)


def reason_facts(dates: ReportDates) -> dict[str, Fact]:
    """Return one fact per not-found reason: the latest date in the window it was recorded, under any concept.

    A reason was recorded since an allocation if and only if its latest date is on or after the allocation date.
    Five dates per person therefore replace a range join between every pair and the contact's full history.
    """
    in_window = in_date_range("obs_datetime", dates.start, dates.monitoring)

    def max_obs_date(where: Column) -> Column:
        return F.max(when(where, obs_day()))

    return {
        f"reason_{code}": Fact(has_coded_answer(code) & in_window, max_obs_date)
        for code in codes.NOT_FOUND_LABELS
    }


def baseline_columns() -> dict[str, Column]:
    """Return the baseline test's result code, label and date; null unless that day had a valid result."""
    return {
        "hivTestResultId": col("baseline.result"),
        "hivTestResult": code_to_label("baseline.result", codes.RESULT_LABELS),
        "hivTestDate": when(col("baseline.readable"), col("baseline.day")),
    }


def followup_test_columns() -> dict[str, Column]:
    """Return the latest test's result code, label and date; null unless it is valid and after any valid baseline."""
    is_newer = col("baseline.result").isNull() | (
        col("last_test.day") > col("baseline.day")
    )
    test = when(col("last_test.readable") & is_newer, col("last_test"))
    return {
        "hivTestResultIdAfter": test["result"],
        "hivTestResultAfter": code_to_label(test["result"], codes.RESULT_LABELS),
        "hivTestDateAfter": test["day"],
    }


def tracing_columns() -> dict[str, Column]:
    """Return the offer, acceptance, card number and referral columns.

    An offer or acceptance recorded with any value other than yes, including null, is reported as no.
    """

    def to_yes_no_label(answer: Column) -> Column:
        return when(answer["value_coded"] == codes.YES, codes.YES_LABEL).when(
            answer.isNotNull(), codes.NO_LABEL
        )

    return {
        "testOferred": to_yes_no_label(col("offer")),
        "obsTesteOferedDate": col("offer.obs_datetime"),
        "testAccepted": to_yes_no_label(col("acceptance")),
        "obsTesteAcceptedDate": col("acceptance.obs_datetime"),
        "nidContact": col("card.value_text"),
        "referredHFName": col("referral.value_text"),
    }


def treatment_start() -> Column:
    """Return the treatment start date."""
    return day_of("treatment.value_datetime")


def reasons_since(date_col: str) -> Column:
    """Concatenate the not-found reason labels recorded on or after `date_col`, in code point order; null if none."""
    sorted_reasons = sorted(
        (label, code) for code, label in codes.NOT_FOUND_LABELS.items()
    )
    return join_true_names(
        {
            label: col(f"reason_{code}") >= col(date_col)
            for label, code in sorted_reasons
        }
    )


def _select_person_columns(
    facts_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    return facts_df.select(
        "us", "person_id", *[column.alias(name) for name, column in columns.items()]
    )


def get_baseline_tests(obs: DataFrame, dates: ReportDates) -> DataFrame:
    """Return each person's result from their latest test date before the reporting window."""
    tests = _select_person_columns(
        aggregate_facts(obs, baseline_facts(dates)), baseline_columns()
    )
    return tests.where(col("hivTestResultId").isNotNull())


def get_followup_tests(obs: DataFrame, dates: ReportDates) -> DataFrame:
    """Return each person's result from their latest test date through monitoring, if newer than their baseline."""
    tests = _select_person_columns(
        aggregate_facts(obs, result_facts(dates)), followup_test_columns()
    )
    return tests.where(col("hivTestResultIdAfter").isNotNull())


def followup_snapshot(obs: DataFrame, dates: ReportDates) -> DataFrame:
    """Return each person's latest offer, acceptance, card number, referral and treatment start."""
    return to_snapshot(aggregate_facts(obs, snapshot_facts(dates)))


def to_snapshot(facts_df: DataFrame) -> DataFrame:
    """Project each person's aggregated `snapshot_facts` to the `followup_snapshot` columns."""
    return _select_person_columns(
        facts_df, tracing_columns() | {"artStartDate": treatment_start()}
    )


def latest_not_found(obs: DataFrame, dates: ReportDates) -> DataFrame:
    """Return each person's latest failed visit in the window and the number of days with a failed visit."""
    in_window = in_date_range("obs_datetime", dates.start, dates.monitoring)
    return (
        obs.where(is_not_voided() & has_concept(codes.NOT_FOUND) & in_window)
        .groupBy(*PERSON_KEY, obs_day())
        .agg(latest_obs("value_coded").alias("visit"))
        .groupBy(PERSON_KEY)
        .agg(F.max("visit").alias("visit"), count("*").alias("attempt_days"))
        .select(
            "us",
            "person_id",
            "visit.obs_datetime",
            "visit.value_coded",
            code_to_label("visit.value_coded", codes.NOT_FOUND_LABELS).alias("reason"),
            "attempt_days",
        )
    )


def get_daily_results(
    obs: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Return one row per person and `day` with a test result, with flags for any `positive` and any `negative`."""
    return (
        obs.where(
            is_not_voided()
            & is_test_result()
            & in_date_range("obs_datetime", start_date, end_date)
        )
        .groupBy(*PERSON_KEY, obs_day().alias("day"))
        .agg(
            bool_or(has_coded_answer(codes.POSITIVE)).alias("positive"),
            bool_or(has_coded_answer(codes.NEGATIVE)).alias("negative"),
        )
    )


def get_first_positives(
    obs: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Return the timestamp of each person's first positive test in the date range, as `first_positive`."""
    is_positive = (
        is_not_voided()
        & has_concept(*codes.HIV_TESTS)
        & has_coded_answer(codes.POSITIVE)
    )
    tests = obs.where(is_positive & in_date_range("obs_datetime", start_date, end_date))
    return tests.groupBy(PERSON_KEY).agg(F.min("obs_datetime").alias("first_positive"))
