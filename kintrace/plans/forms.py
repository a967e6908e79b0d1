"""Extract index-testing forms and derive the index patients from them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, max_by, when

from kintrace import codes
from kintrace.functions.calendar import day_of, in_date_range
from kintrace.functions.observations import (
    has_coded_answer,
    has_concept,
    max_struct_where,
    is_not_voided,
)
from kintrace.functions.text import code_to_label
from kintrace.operators.latest import latest_with_ties
from kintrace.plans.facilities import get_index_form_types
from kintrace.schemas import ENCOUNTER_KEY, PATIENT_KEY
from kintrace.sources.records import Records


def _latest_coded_answer(where: Column) -> Column:
    return max_struct_where("obs_id", "value_coded", where=where)


def _max_test_date() -> Column:
    return F.max(when(has_concept(codes.TEST_DATE), col("value_datetime"))).alias(
        "test_date"
    )


def is_index_form_answer() -> Column:
    """Return whether an observation is a non-voided answer to an index-testing question, on any encounter."""
    return (
        is_not_voided()
        & col("encounter_id").isNotNull()
        & has_concept(codes.TEST_SITE, codes.ORIGIN_SERVICE, codes.TEST_DATE)
    )


def answer_aggregates() -> list[Column]:
    """Return per-form aggregates: the last recognized test `site`, last `origin` service and maximum `test_date`."""
    return [
        _latest_coded_answer(
            has_concept(codes.TEST_SITE) & has_coded_answer(*codes.SITE_LABELS)
        ).alias("site"),
        _latest_coded_answer(has_concept(codes.ORIGIN_SERVICE)).alias("origin"),
        _max_test_date(),
    ]


def aggregate_form_answers(obs: DataFrame) -> DataFrame:
    """Compute the `answer_aggregates` for each encounter."""
    return (
        obs.where(is_index_form_answer())
        .groupBy(ENCOUNTER_KEY)
        .agg(*answer_aggregates())
    )


def latest_form_aggregates() -> list[Column]:
    """Return the per-patient aggregates used by `is_index_case` and `index_case_columns`.

    The input forms must include the `answer_aggregates` columns.
    """
    has_site = col("site").isNotNull()
    return [
        F.max("encounter_datetime").alias("data_aceita"),
        max_struct_where(
            "encounter_datetime", "encounter_id", "site", "origin", where=has_site
        ).alias("form"),
        max_struct_where("encounter_datetime", "test_date", where=has_site).alias(
            "tested"
        ),
    ]


def is_index_case() -> Column:
    """Return whether the patient's latest form has a test site."""
    return col("form.encounter_datetime") == col("data_aceita")


def index_case_columns() -> list[Column]:
    """Return the test date, test site and originating service columns for an index case."""
    return [
        col("tested.test_date").alias("data_testagem"),
        code_to_label("form.site.value_coded", codes.SITE_LABELS).alias("local_teste"),
        code_to_label("form.origin.value_coded", codes.SERVICE_LABELS).alias(
            "indexOrigemCi"
        ),
    ]


def get_local_index_forms(records: Records, cutoff: date) -> DataFrame:
    """Return the non-voided index forms recorded at their facility's default location through `cutoff`."""
    return records.encounter.where(
        is_not_voided() & in_date_range("encounter_datetime", last=cutoff)
    ).join(
        get_index_form_types(records.facility),
        ["us", "encounter_type", "location_id"],
        "left_semi",
    )


def index_cases(records: Records, cutoff: date) -> DataFrame:
    """Return the patients whose latest index form has a test site, with their `gender` and `birthdate`.

    There is no fallback to older forms. Forms with the same timestamp are merged: among those with a site, the
    maximum test date is used, and the form with the highest id provides the site and the service.
    """
    patients = records.person.where(col("patient_voided") == 0).withColumnRenamed(
        "person_id", "patient_id"
    )
    return (
        get_local_index_forms(records, cutoff)
        .join(aggregate_form_answers(records.obs), ENCOUNTER_KEY, "left")
        .groupBy(PATIENT_KEY)
        .agg(*latest_form_aggregates())
        .where(is_index_case())
        .join(patients, PATIENT_KEY)
        .select(
            "us",
            "patient_id",
            "data_aceita",
            *index_case_columns(),
            "gender",
            "birthdate"
        )
    )


def index_form_pivot(records: Records) -> DataFrame:
    """Pivot each non-voided index form into one row of typed answers, regardless of completeness or location."""
    forms = records.encounter.where(is_not_voided()).join(
        get_index_form_types(records.facility), ["us", "encounter_type"], "left_semi"
    )
    answers = (
        records.obs.where(is_not_voided() & col("encounter_id").isNotNull())
        .groupBy(ENCOUNTER_KEY)
        .agg(
            max_by(
                "value_coded", when(has_concept(codes.TEST_SITE), col("obs_id"))
            ).alias("site_code"),
            max_by(
                "value_coded", when(has_concept(codes.ORIGIN_SERVICE), col("obs_id"))
            ).alias("origin_code"),
            _max_test_date(),
            count("*").alias("answers"),
        )
    )
    return forms.join(answers, ENCOUNTER_KEY, "left").select(
        "us",
        "encounter_id",
        "patient_id",
        "encounter_datetime",
        "site_code",
        "origin_code",
        "test_date",
        coalesce("answers", lit(0)).alias("answers"),
    )


def get_latest_encounters(encounter: DataFrame, as_of: date) -> DataFrame:
    """Return each patient's latest non-voided encounter of each type through `as_of`, including timestamp ties."""
    valid_encounters = encounter.where(
        is_not_voided() & in_date_range("encounter_datetime", last=as_of)
    )
    return latest_with_ties(
        valid_encounters, [*PATIENT_KEY, "encounter_type"], "encounter_datetime"
    ).select(
        "us",
        "encounter_id",
        "patient_id",
        "encounter_type",
        "location_id",
        "encounter_datetime",
        "tied",
        datediff(lit(as_of), day_of("encounter_datetime")).alias("days_since"),
    )
