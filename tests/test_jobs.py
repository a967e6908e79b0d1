"""Test batch job outputs, including after interruptions and reruns."""

import hashlib
import logging
import math
from collections import Counter
from datetime import date

import pytest

from kintrace import ReportDates, read_records, schemas
from kintrace.jobs import facility_loads, latest_answers
from kintrace.jobs.deidentify import deidentify_report, export_deidentified
from kintrace.jobs.line_list_merge import line_list_table, merge_line_list
from kintrace.operators.shape import conform_to_schema, union_by_name
from tests.clinic import Clinic, parse_datetime, day, write_records
from tests.comparison import (
    collect_row_counts,
    rows_scanned,
    count_shuffled_scans,
    table,
)

OBS_SCHEMA = schemas.SOURCE_TABLES["obs"]
DATES = ReportDates.through(date(2024, 6, 30))
EARLY_DATES = ReportDates.through(date(2024, 1, 15))


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    clinics = [
        Clinic("a").couple().add("person_name", person_id=2, given_name="Confidential"),
        Clinic("Z", districts=[None]).couple(),
        Clinic("empty", districts=[]),
        Clinic("lost", default_location="Elsewhere").couple(),
        Clinic("nowhere", districts=[]).couple(),
        Clinic("twice", districts=["north", "north"]).couple(),
    ]
    return read_records(spark, write_records(tmp_path_factory.mktemp("jobs"), clinics))


def test_attempts_resume_from_checkpoint_and_restart_for_different_dates(
    spark, records, tmp_path
):
    target = facility_loads.facility_report_table(spark, str(tmp_path))
    facility_loads.Attempt(target, records, DATES).write(["Z"])
    assert target.read().isEmpty()
    facility_loads.Attempt(target, records, DATES).finish(["Z", "empty"])
    third_attempt = facility_loads.Attempt(target, records, DATES)
    assert third_attempt.unfinished() == ["a", "lost", "nowhere", "twice"]
    third_attempt.finish_all()
    assert collect_row_counts(target.read().select("us", "attempt")) == Counter(
        [("Z", 2), ("a", 3)]
    )
    assert facility_loads.Attempt(target, records, DATES).unfinished() == []
    assert (
        facility_loads.Attempt(target, records, EARLY_DATES).unfinished()
        == records.facility_names()
    )


def test_completed_run_deletes_facilities_missing_from_source(spark, records, tmp_path):
    target = facility_loads.facility_report_table(spark, str(tmp_path))
    facility_loads.load_all_facilities(target, records, DATES)
    facility_loads.Attempt(
        target, records.of_facilities(["a"]), ReportDates.through(date(2024, 7, 1))
    ).finish_all()
    assert collect_row_counts(target.read().select("us", "run_date")) == Counter(
        [("a", date(2024, 7, 1))]
    )


def test_deidentify_uses_stable_tokens_masks_small_groups_and_omits_secret_from_plan(
    spark, tmp_path
):
    # Dummy secret used only in this test.
    secret = "open sesame"
    schema = "us string, conviventePersonId long, patient_id long, distrito string"
    rows = [("a", 1, 2, None), ("a", 2, 1, None), ("b", 1, 2, "")]
    report_df = conform_to_schema(table(spark, rows, schema), schemas.REPORT)
    a1, a2, b1, b2 = (
        hashlib.sha256(f"{secret}|{us}|{n}".encode()).hexdigest()
        for us in "ab"
        for n in (1, 2)
    )
    unmasked = (None, None, "family", "unknown", "unknown", None, False)
    masked = (None,) * 6 + (True,)
    for min_group_size in (1, 2):
        exported = export_deidentified(report_df, str(tmp_path), secret, min_group_size)
    assert collect_row_counts(exported.rows) == Counter(
        [(a1, a2, *unmasked), (a2, a1, *unmasked), (b1, b2, *masked)]
    )
    recursive_reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert collect_row_counts(
        recursive_reader.parquet(str(tmp_path))
    ) == collect_row_counts(recursive_reader.parquet(exported.folder))
    deidentified_df = deidentify_report(report_df, secret)
    deidentified_df.collect()
    assert secret not in deidentified_df._jdf.queryExecution().toString()


def test_merge_syncs_target_to_source_and_is_idempotent(spark, tmp_path):
    def make_line_list(*rows):
        return conform_to_schema(
            table(spark, rows, "us string, conviventePersonId bigint, telefone string"),
            schemas.LINE_LIST,
        )

    target = line_list_table(spark, str(tmp_path))
    source_df = make_line_list(("a", 1, ""), ("a", 2, None), ("b", 3, None))
    merge_line_list(
        make_line_list(("a", 1, None), ("a", 2, None), ("a", 3, None)), str(tmp_path)
    )
    changes_df = merge_line_list(source_df, str(tmp_path))
    assert sorted(row.change for row in changes_df.collect()) == [
        "delete",
        "insert",
        "unchanged",
        "update",
    ]
    assert collect_row_counts(target.read()) == collect_row_counts(source_df)
    merged_version = target.version()
    assert {
        row.change for row in merge_line_list(source_df, str(tmp_path)).collect()
    } == {"unchanged"}
    assert target.version() == merged_version


def test_upsert_ignores_stale_late_arrivals_and_reverts_or_deletes_voided_answers(
    spark, tmp_path
):
    voided_in_february = {"voided": 1, "date_voided": parse_datetime("2024-02-10")}
    clinic = (
        Clinic("a")
        .obs(1, 7, "2024-01-10", 1)
        .obs(1, 7, "2024-01-05", 2, date_created=parse_datetime("2024-02-05"))
        .obs(2, 7, "2024-01-05", 1)
        .obs(2, 7, "2024-01-10", 2, **voided_in_february)
        .obs(3, 7, "2024-01-10", 1, **voided_in_february)
        .obs(4, 7, "2024-01-10", 1, voided=1)
    )
    obs = read_records(spark, write_records(tmp_path / "records", [clinic])).obs
    target = latest_answers.latest_answers_table(spark, str(tmp_path))
    for end_date in ("2024-01-31", "2024-02-29", "2024-02-29", "2024-01-31"):
        latest_answers.upsert_latest_answers(target, obs, day(end_date))
    assert target.version().number == 2
    assert collect_row_counts(
        target.read().select("person_id", "value_coded", "changed_on")
    ) == Counter([(1, 1, day("2024-01-31")), (2, 1, day("2024-02-29"))])


def test_incremental_upserts_prune_buckets_and_do_not_shuffle_target(
    spark, tmp_path, configure, monkeypatch
):
    def make_obs_batch(num_people, month):
        date_sql = f"'2024-{month:02}-05'"
        exprs = [
            "'a' AS us",
            "7 AS concept_id",
            "0 AS voided",
            f"{date_sql} AS obs_datetime",
            f"{date_sql} AS date_created",
        ]
        return conform_to_schema(
            spark.range(num_people).selectExpr(
                "id AS person_id", f"id * 9 + {month} AS obs_id", *exprs
            ),
            OBS_SCHEMA,
        )

    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    obs = union_by_name(
        [make_obs_batch(50_000, 1), make_obs_batch(400, 2), make_obs_batch(600, 3)]
    )
    lookups = []
    target = latest_answers.latest_answers_table(spark, str(tmp_path), buckets=400)
    original_lookup = target.lookup
    monkeypatch.setattr(
        target,
        "lookup",
        lambda keys: lookups.append(original_lookup(keys)) or lookups[-1],
    )
    for month in (1, 2, 3):
        latest_answers.upsert_latest_answers(target, obs, date(2024, month, 28))
    # Keys hash uniformly, so a lookup of n keys prunes an expected fraction exp(-n / buckets) of the buckets.
    for lookup_df, num_keys in zip(lookups, (400, 600), strict=True):
        assert rows_scanned(lookup_df) == pytest.approx(
            50_000 * (1 - math.exp(-num_keys / 400)), rel=0.1
        )
        assert count_shuffled_scans(lookup_df) == 0
    assert target.read().where("changed_on = '2024-03-28'").count() == 600
