"""Detect invalid observations, conflicting answers and duplicate form submissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bit_xor,
    col,
    collect_set,
    conv,
    count,
    lit,
    sha2,
    size,
    struct,
    substring,
    to_json,
)

from kintrace import codes
from kintrace.functions.calendar import day_of
from kintrace.functions.observations import (
    has_coded_answer,
    has_concept,
    latest_obs,
    obs_day,
    is_not_voided,
)
from kintrace.functions.text import has_text, code_to_label, true_names_array
from kintrace.operators.joins import skew_join
from kintrace.schemas import ENCOUNTER_KEY, PATIENT_KEY, PERSON_KEY
from kintrace.sources.records import Records
from kintrace.storage.screened import ValidationResult, write_screened
from kintrace.storage.workspace import materialize

# Questions used by the report, grouped by the value column they populate.
CODED_QUESTIONS = (
    codes.TEST_SITE,
    codes.ORIGIN_SERVICE,
    *codes.HIV_TESTS,
    codes.TEST_OFFERED,
    codes.TEST_ACCEPTED,
    codes.NOT_FOUND,
)
DATED_QUESTIONS = (codes.TEST_DATE, codes.TREATMENT_START)
TEXT_QUESTIONS = (codes.ALLOCATION, codes.CARD_NUMBER, codes.REFERRAL)

# Questions that should have one answer per person and day.
DAILY_QUESTIONS = dict.fromkeys(codes.HIV_TESTS, "test") | {
    codes.TEST_OFFERED: "offer",
    codes.TEST_ACCEPTED: "acceptance",
}


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A missing person or encounter is not a violation."""
    entry_date = day_of("date_created")
    return {
        "before_birth": obs_day() < col("birthdate"),
        "observed_after_entry": obs_day() > entry_date,
        "voided_encounter": col("encounter_voided"),
        "missing_value": (has_concept(*CODED_QUESTIONS) & col("value_coded").isNull())
        | (has_concept(*DATED_QUESTIONS) & col("value_datetime").isNull())
        | (has_concept(*TEXT_QUESTIONS) & ~has_text("value_text")),
        "unlisted_answer": (
            has_concept(*codes.HIV_TESTS) & ~has_coded_answer(*codes.RESULT_LABELS)
        )
        | (has_concept(codes.TEST_SITE) & ~has_coded_answer(*codes.SITE_LABELS)),
        "future_value": has_concept(*DATED_QUESTIONS)
        & (day_of("value_datetime") > entry_date),
    }


def validate_obs(records: Records, target: str) -> ValidationResult:
    """Write valid non-voided observations to a clean table and quarantine invalid ones with the `rules` they violate.

    Both narrow lookups use a shuffle hash join with observations on the streamed side. A sort-merge join would sort
    the full rows and hold every observation for a hot key, such as a placeholder person, in one task's memory.
    """
    birthdates = records.person.where(col("birthdate").isNotNull()).select(
        *PERSON_KEY, "birthdate"
    )
    voided_encounters = records.encounter.where(~is_not_voided()).select(
        *ENCOUNTER_KEY, lit(True).alias("encounter_voided")
    )
    obs = skew_join(
        records.obs.where(is_not_voided()),
        voided_encounters.hint("shuffle_hash"),
        ENCOUNTER_KEY,
        "left",
    )
    checked_obs = skew_join(
        obs, birthdates.hint("shuffle_hash"), PERSON_KEY, "left"
    ).select(*records.obs.columns, true_names_array(_validation_rules()).alias("rules"))
    return write_screened(checked_obs, target, col("rules").isNotNull(), ["rules"])


def same_day_conflicts(obs: DataFrame) -> DataFrame:
    """Find conflicting answers for the same person, question and day, and include the latest answer.

    Only distinct codes are collected per group, so the set size is bounded by the concept dictionary.
    """
    answers = array_sort(collect_set("value_coded"))
    return (
        obs.where(
            is_not_voided()
            & has_concept(*DAILY_QUESTIONS)
            & col("value_coded").isNotNull()
        )
        .groupBy(
            *PERSON_KEY,
            code_to_label("concept_id", DAILY_QUESTIONS).alias("question"),
            obs_day().alias("day")
        )
        .agg(
            count("*").alias("observations"),
            answers.alias("answers"),
            latest_obs("value_coded")["value_coded"].alias("last_answer"),
        )
        .where(size("answers") > 1)
        .withColumn("answers", array_join("answers", ","))
        .select(
            "us",
            "person_id",
            "question",
            "day",
            "observations",
            "answers",
            "last_answer",
        )
    )


def _compute_content_fingerprints(obs: DataFrame) -> DataFrame:
    """Compute a 240-bit fingerprint per encounter by XORing the truncated SHA-256 digests of its distinct answers.

    XOR is order-independent and supports partial aggregation, so even very large forms need no sort or collected list.
    """
    answer_columns = ["concept_id", "value_coded", "value_datetime", "value_text"]
    answer_json = to_json(
        struct(*answer_columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    digest_chunks = [
        conv(substring("digest", start, 15), 16, 10).cast("long")
        for start in (1, 16, 31, 46)
    ]
    return (
        obs.select(*ENCOUNTER_KEY, sha2(answer_json, 256).alias("digest"))
        .distinct()
        .groupBy(ENCOUNTER_KEY)
        .agg(array(*map(bit_xor, digest_chunks)).alias("content"))
    )


def resubmitted_forms(records: Records) -> DataFrame:
    """Find duplicate encounters by patient, type, time and answers. The lowest id is treated as the original.

    Answers are only fingerprinted for forms that share patient, type and time with another form.
    """
    match_key = [*PATIENT_KEY, "encounter_type", "encounter_datetime"]
    forms = records.encounter.where(is_not_voided()).select("encounter_id", *match_key)
    duplicate_keys = forms.groupBy(match_key).count().where(col("count") > 1)
    candidates = materialize(skew_join(forms, duplicate_keys, match_key, "left_semi"))
    candidate_obs = skew_join(
        records.obs.where(is_not_voided()), candidates, ENCOUNTER_KEY, "left_semi"
    )
    fingerprinted = materialize(
        candidates.join(_compute_content_fingerprints(candidate_obs), ENCOUNTER_KEY)
    )
    originals = fingerprinted.groupBy(*match_key, "content").agg(
        F.min("encounter_id").alias("original_id"), count("*").alias("copies")
    )
    return (
        skew_join(fingerprinted, originals, [*match_key, "content"])
        .where(col("encounter_id") != col("original_id"))
        .select("us", "encounter_id", "patient_id", "original_id", "copies")
    )
