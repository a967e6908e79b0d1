"""Test that streaming jobs converge to the batch result regardless of arrival order, failures and restarts."""

import shutil
from collections import Counter
from contextlib import closing
from dataclasses import replace
from datetime import timedelta
from itertools import count, pairwise, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from kintrace import ReportDates, codes, read_records
from kintrace.dates import STANDARD_DATES as DATES
from kintrace.definitions import render_sql_definition
from kintrace.schemas import CLINICAL_TABLES
from kintrace.storage.bucketed import BucketedTable
from kintrace.storage.versioned import VersionedTable
from kintrace.streaming import (
    caseloads,
    corrections,
    episodes,
    facts,
    followup,
    line_list,
    tracing,
)
from kintrace.streaming.runner import (
    Target,
    read_change_stream,
    read_obs_stream,
    read_record_streams,
)
from tests.clinic import (
    CONTACT,
    INDEX,
    Clinic,
    to_arrow_table,
    parse_datetime,
    day,
    write_records,
)
from tests.comparison import (
    assert_matches_sql,
    collect_row_counts,
    rows_scanned,
    run_sql,
)

# Streaming jobs, keyed by the name of the SQL definition their final output must match.
JOBS = {
    "contact_line_list": lambda obs, records, target: line_list.keep_line_list(
        obs, records, DATES, target
    ),
    "followup_snapshot": lambda obs, _, target: followup.keep_followup_snapshot(
        obs, DATES, target
    ),
    "daily_test_counts": lambda obs, _, target: tracing.keep_daily_test_counts(
        obs, target
    ),
    "distinct_observations": lambda obs, _, target: tracing.keep_distinct_answers(
        obs, target
    ).drop("obs_id"),
    "positive_contact_alerts": lambda obs, records, target: followup.keep_positive_contact_alerts(
        obs, records, DATES, target
    ),
    "acceptance_to_test": lambda obs, _, target: tracing.keep_acceptance_outcomes(
        obs, target
    ),
    "tracing_episodes": lambda obs, _, target: episodes.keep_tracing_episodes(
        obs, target
    ),
    "patients_held": lambda obs, _, target: caseloads.keep_worker_caseloads(
        obs, target
    ),
}

CLINICAL_FILES = [f"{name}.parquet" for name in CLINICAL_TABLES]
LISTED_CONTACT_SQL = f"SELECT us, patient_id, conviventePersonId FROM ({render_sql_definition('contact_line_list')}) ORDER BY ALL DESC LIMIT 1"


class StreamHarness:
    """Write batches of observations to a source directory and restart the streaming job to process each one."""

    def __init__(
        self,
        spark,
        job: str,
        records_folder: str,
        folder: Path,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._job = JOBS[job]
        self._numbers = count()
        self._records = read_records(spark, records_folder)
        self._target = Target(str(folder / "target"), buckets=buckets)
        self._arrivals = folder / "arrivals"
        self._arrivals.mkdir()

    def deliver(self, obs: pa.Table):
        pq.write_table(obs, self._arrivals / f"{next(self._numbers)}.parquet")
        stream = read_obs_stream(self._spark, str(self._arrivals), files_per_batch=1)
        return self._job(stream, self._records, self._target)


@pytest.mark.parametrize("job", JOBS)
def test_matches_batch_result_after_out_of_order_input_and_mid_batch_failure(
    spark, messy_folder, tmp_path, monkeypatch, job
):
    obs = pq.read_table(Path(messy_folder, "obs.parquet"))
    shuffled = obs.take(Random(7).sample(range(len(obs)), len(obs)))
    first_batch, second_batch, final_batch = (
        shuffled[start:end]
        for start, end in pairwise([0, len(obs) // 2, len(obs) - 150, len(obs)])
    )
    harness = StreamHarness(spark, job, messy_folder, tmp_path)
    original_commit = VersionedTable.commit

    def commit_then_fail(table, version, **metadata):
        original_commit(table, version, **metadata)
        raise InterruptedError("made-up stop, before Spark has recorded the batch")

    harness.deliver(first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        harness.deliver(second_batch)
    assert_matches_sql(
        harness.deliver(final_batch), render_sql_definition(job), messy_folder
    )


@pytest.mark.parametrize(
    "other", [ReportDates.through(day("2025-02-27")), replace(DATES, start=DATES.as_of)]
)
def test_resume_rejects_earlier_report_dates_or_different_start_date(
    spark, messy_folder, tmp_path, other
):
    obs = read_obs_stream(spark, f"{messy_folder}/obs.parquet")
    target = Target(str(tmp_path))
    followup.LiveSnapshot(obs, target, DATES)
    with pytest.raises(
        ValueError,
        match="begun with start=2024-01-01 cutoff=2025-02-28 monitoring=2025-02-28",
    ):
        followup.keep_followup_snapshot(obs, other, target)


def test_line_list_matches_sql_after_each_out_of_order_multi_table_batch(
    spark, messy_folder, tmp_path
):
    source_dir = Path(
        shutil.copytree(
            messy_folder, tmp_path / "received", ignore=lambda *_: CLINICAL_FILES
        )
    )
    tables = {name: pq.read_table(Path(messy_folder, name)) for name in CLINICAL_FILES}
    tables = {
        name: table.take(Random(9).sample(range(len(table)), len(table)))
        for name, table in tables.items()
    }
    # The second batch has no observations; the third is almost entirely observations.
    split_percents = {
        name: [0, 70, 70, 100] if name == "obs.parquet" else [0, 70, 97, 100]
        for name in tables
    }
    for batch_index in range(3):
        for name, table in tables.items():
            start, end = (
                percent * len(table) // 100
                for percent in split_percents[name][batch_index : batch_index + 2]
            )
            if start < end:
                pq.write_to_dataset(table[start:end], source_dir / name)
        records = read_record_streams(spark, str(source_dir))
        line_list_df = line_list.keep_line_list(
            records.obs, records, DATES, Target(str(tmp_path / "target"))
        )
        assert_matches_sql(
            line_list_df, render_sql_definition("contact_line_list"), str(source_dir)
        )


def test_late_registration_records_insert_update_and_delete_contact(spark, tmp_path):
    clinic = (
        Clinic("a")
        .person(INDEX)
        .person(CONTACT)
        .form(INDEX, "2024-02-01")
        .allocate("2024-03-01", "w1")
    )
    clinic.add(
        "user_account", user_id=1, system_id="w1", username="w1", person_id=90
    ).link(INDEX, CONTACT)
    facility_df = read_records(
        spark, write_records(tmp_path / "lists", [clinic])
    ).facility
    offsets = Counter()

    def write_new_rows() -> None:
        for name in CLINICAL_TABLES:
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            if new_rows := clinic.rows[name][offsets[name] :]:
                pq.write_table(to_arrow_table(name, new_rows), tmp_path / "draft")
                (tmp_path / "draft").rename(
                    tmp_path / f"{name}.parquet/{offsets[name]}.parquet"
                )
                offsets[name] += len(new_rows)

    def ingest_and_get_worker_names() -> list[str | None]:
        write_new_rows()
        return [row.allocatedToPersonName for row in next(snapshots).collect()]

    write_new_rows()
    records = read_record_streams(spark, str(tmp_path)).replacing(facility=facility_df)
    live_job = line_list.LiveLineList(
        records.obs, records, Target(str(tmp_path / "target"), "1 second"), DATES
    )
    with closing(live_job.follow()) as snapshots:
        assert ingest_and_get_worker_names() == []
        clinic.enrol(INDEX)
        assert ingest_and_get_worker_names() == [None]
        clinic.add(
            "person_name", person_id=90, given_name="Field", family_name="Worker"
        )
        assert ingest_and_get_worker_names() == ["Field  Worker"]
        clinic.form(INDEX, "2024-05-01", site=None)
        assert ingest_and_get_worker_names() == []


def test_snapshot_and_alerts_exclude_future_dated_records_until_effective_date(
    spark, tmp_path
):
    clinic = (
        Clinic("a")
        .couple()
        .link(3, CONTACT)
        .enrol(3, "2024-06-03")
        .tested("2024-06-02", codes.POSITIVE)
    )
    for obs_date, card_number in (("2024-05-01", "old"), ("2024-06-03", "new")):
        clinic.obs(CONTACT, codes.CARD_NUMBER, obs_date, value_text=card_number)
    folder = write_records(tmp_path / "records", [clinic])
    records = read_records(spark, folder)
    obs = read_obs_stream(spark, f"{folder}/obs.parquet")
    for today, card_number, alerted_ids in (
        ("2024-06-01", "old", []),
        ("2024-06-02", "old", [1]),
        ("2024-06-03", "new", [1, 3]),
    ):
        dates = ReportDates.through(day(today))
        snapshot_df = followup.keep_followup_snapshot(
            obs, dates, Target(str(tmp_path / "snapshot"))
        )
        alerts_df = followup.keep_positive_contact_alerts(
            obs, records, dates, Target(str(tmp_path / "alerts"))
        )
        assert (
            snapshot_df.first().nidContact,
            sorted(row.patient_id for row in alerts_df.collect()),
        ) == (card_number, alerted_ids)


def follow(spark, job: str, clinic: Clinic, folder: Path):
    """Return a function that ingests the clinic's observations added since its last call and counts the output rows."""
    harness, offset = (
        StreamHarness(spark, job, write_records(folder / "records", [clinic]), folder),
        0,
    )

    def ingest_and_collect(*columns: str) -> Counter:
        nonlocal offset
        new_rows, offset = clinic.rows["obs"][offset:], len(clinic.rows["obs"])
        return collect_row_counts(
            harness.deliver(to_arrow_table("obs", new_rows)).select(*columns)
        )

    return ingest_and_collect


def test_late_observations_update_reassign_and_delete_contact(spark, tmp_path):
    clinic = Clinic("a").couple().worker("w1").allocate("2024-03-01", "w1", obs_id=50)
    clinic.person(3).enrol(3).form(3, "2024-04-01", site=None).link(CONTACT, 3)
    ingest_and_collect = follow(spark, "contact_line_list", clinic, tmp_path)
    assert ingest_and_collect("patient_id", "allocationDate") == Counter(
        [(INDEX, day("2024-03-01"))]
    )
    clinic.obs(77, 900001, "2024-03-02", obs_group_id=50)
    assert ingest_and_collect("patient_id", "allocationDate") == Counter(
        [(INDEX, None)]
    )
    clinic.obs(77, codes.TEST_SITE, "2024-04-01", 6403, encounter_id=2)
    assert ingest_and_collect("patient_id") == Counter([(3,)])
    clinic.tested("2022-01-01", codes.POSITIVE)
    assert ingest_and_collect("patient_id") == Counter()


def test_corrections_apply_in_sequence_order_regardless_of_arrival_order(
    spark, tmp_path
):
    clinic = Clinic("a").couple().person(3).link(INDEX, 3).worker("w1")
    clinic.obs(CONTACT, codes.HIV_TESTS[0], "2023-01-01", codes.POSITIVE, obs_id=10)
    clinic.allocate("2024-03-01", "w1", obs_id=11)
    clinic.obs(77, 900001, "2024-03-02", obs_group_id=11, obs_id=12)
    clinic.obs(CONTACT, codes.HIV_TESTS[0], "2023-02-01", codes.POSITIVE, obs_id=13)
    clinic.change(10, voided=1).change(10, person_id=3).change(12, deleted=1).change(
        13, voided=1
    ).change(10)
    records = read_records(spark, write_records(tmp_path, [clinic]))
    obs_dir = tmp_path / "new"
    changes_dir = tmp_path / "edits"

    def ingest_and_collect(batch_number: int, **rows_by_table: list[dict]) -> Counter:
        for name, folder in (("obs", obs_dir), ("obs_change", changes_dir)):
            folder.mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(name, rows_by_table.get(name, [])),
                folder / f"{batch_number}.parquet",
            )
        streams = read_obs_stream(spark, str(obs_dir)), read_change_stream(
            spark, str(changes_dir)
        )
        line_list_df = line_list.keep_line_list(
            streams[0], records, DATES, Target(str(tmp_path / "target")), streams[1]
        )
        return collect_row_counts(
            line_list_df.select("conviventePersonId", "allocationDate")
        )

    (*early_obs, late_obs), (stale_change, *current_changes, revert_change) = (
        clinic.rows["obs"],
        clinic.rows["obs_change"],
    )
    assert ingest_and_collect(1, obs=early_obs) == Counter([(3, None)])
    assert ingest_and_collect(2, obs_change=current_changes) == Counter(
        [(CONTACT, day("2024-03-01"))]
    )
    assert ingest_and_collect(
        3, obs=[late_obs], obs_change=[stale_change, *current_changes]
    ) == Counter([(CONTACT, day("2024-03-01"))])
    assert ingest_and_collect(4, obs_change=[revert_change]) == Counter(
        [(3, day("2024-03-01"))]
    )


def test_out_of_order_observations_and_changes_converge_to_corrected_line_list(
    spark, sample, tmp_path
):
    for name in ("obs", "obs_change"):
        table = pq.read_table(Path(sample("sf0.01"), f"{name}.parquet"))
        shuffled = table.take(Random(8).sample(range(len(table)), len(table)))
        pq.write_to_dataset(
            shuffled,
            tmp_path / name,
            max_rows_per_file=len(table) * 9 // 20,
            row_group_size=1000,
        )
    obs = read_obs_stream(spark, str(tmp_path / "obs"), files_per_batch=1)
    changes = read_change_stream(spark, str(tmp_path / "obs_change"), files_per_batch=1)
    records = read_records(spark, sample("sf0.01"))
    target = Target(str(tmp_path / "target"))
    line_list_df = line_list.keep_line_list(obs, records, DATES, target, changes)
    assert_matches_sql(
        line_list_df, render_sql_definition("obs_corrections"), sample("sf0.01")
    )


def test_line_list_tracks_report_date_while_running_and_after_restart(spark, tmp_path):
    clinic = (
        Clinic("a")
        .couple(link=(INDEX, CONTACT, 3), born=("1990-01-01", "2009-06-03"))
        .tested("2024-06-02", 664)
    )
    folder = write_records(tmp_path / "records", [clinic])
    records = read_records(spark, folder)
    obs = read_obs_stream(spark, f"{folder}/obs.parquet")
    target_dir, today = str(tmp_path / "live"), day("2024-06-01")
    live_job = line_list.LiveLineList(
        obs, records, Target(target_dir, "1 second"), lambda: ReportDates.through(today)
    )
    with closing(live_job.follow()) as snapshots:
        for today, expected_result in (
            (day("2024-06-01"), ""),
            (day("2024-06-02"), "Negativo"),
        ):
            assert collect_row_counts(
                next(snapshots).select("personContactAge", "hivTestResultAfter")
            ) == Counter([(14, expected_result)])
    assert line_list.keep_line_list(
        obs, records, ReportDates.through(day("2024-06-03")), Target(target_dir)
    ).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        "contact_line_list",
        "distinct_observations",
        "positive_contact_alerts",
        "tracing_episodes",
        "patients_held",
    ],
)
def test_small_batch_scans_small_fraction_of_stored_rows(
    spark, sample, tmp_path, monkeypatch, configure, job
):
    ignore_corpus = shutil.ignore_patterns(
        "documents*", "pages*", "conversations*", "lineitem*"
    )
    folder = str(
        shutil.copytree(
            sample("sf0.1"),
            tmp_path / "records",
            ignore=ignore_corpus,
            copy_function=shutil.copyfile,
        )
    )
    us, patient_id, contact_id = (
        run_sql(LISTED_CONTACT_SQL, folder).to_pylist()[0].values()
    )
    harness = StreamHarness(spark, job, folder, tmp_path, buckets=64)
    lookup_dfs = []
    original_lookup = BucketedTable.lookup
    harness.deliver(pq.read_table(Path(folder, "obs.parquet")))
    stored_row_count = sum(
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "target").glob("*/data/**/*.parquet")
    )

    def spy_on_lookup(table, keys):
        lookup_dfs.append(
            original_lookup(
                table, spark.createDataFrame(keys.select(table.index).toArrow())
            )
        )
        return original_lookup(table, keys)

    monkeypatch.setattr(BucketedTable, "lookup", spy_on_lookup)
    for name in CLINICAL_FILES:
        Path(folder, name).write_text(
            "made-up bytes, which fail any job that reads this table again"
        )
    updates = Clinic(us).obs(
        contact_id, codes.HIV_TESTS[0], "2025-02-28", codes.POSITIVE, obs_id=-1
    )
    harness.deliver(
        to_arrow_table(
            "obs",
            updates.allocate("2025-02-28", "new", patient_id, obs_id=-2).rows["obs"],
        )
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    assert sum(map(rows_scanned, lookup_dfs)) < 0.1 * stored_row_count
    assert bool(lookup_dfs) == (job != "distinct_observations")


def test_running_job_vacuums_old_table_versions(spark, tmp_path):
    for batch_index in range(4):
        clinic = Clinic(f"{batch_index}").tested("2024-01-01", None)
        pq.write_to_dataset(to_arrow_table("obs", clinic.rows["obs"]), tmp_path / "new")
    obs = read_obs_stream(spark, str(tmp_path / "new"), 1)
    target = Target(str(tmp_path / "target"), versions_kept=2)
    table = VersionedTable(spark, f"{target.folder}/last_batch", obs.schema)
    target.for_each_batch(obs, lambda batch_df, _: table.replace(batch_df))
    assert len(list(tmp_path.glob("target/last_batch/data/*"))) == 2
    assert [
        table.read(table.version(version_number)).count() for version_number in (3, 4)
    ] == [1, 1]


def test_late_visit_merges_episodes_at_exact_gap_threshold(spark, tmp_path):
    clinic = (
        Clinic("a")
        .tested("2024-01-01", None)
        .tested("2024-03-01", None)
        .tested("2024-03-31 00:00:01", None)
    )
    ingest_and_collect = follow(spark, "tracing_episodes", clinic, tmp_path)
    assert ingest_and_collect("observations") == Counter([(1,)] * 3)
    clinic.tested("2024-01-31", codes.NEGATIVE)
    assert ingest_and_collect("ended", "tested") == Counter(
        [
            (parse_datetime("2024-03-01"), True),
            (parse_datetime("2024-03-31 00:00:01"), False),
        ]
    )


def test_caseloads_apply_reallocation_and_ignore_stale_allocation(spark, tmp_path):
    clinic = Clinic("a").allocate("2024-02-01", "first")
    ingest_and_collect = follow(spark, "patients_held", clinic, tmp_path)
    assert ingest_and_collect("system_id", "patients") == Counter([("first", 1)])
    clinic.allocate("2024-03-01", "second").allocate("2024-01-01", "late")
    assert ingest_and_collect("system_id", "patients") == Counter([("second", 1)])


def test_results_join_to_acceptances_at_any_offset_in_time_bucket(spark, tmp_path):
    clinic, expected = Clinic("a"), Counter()
    for person_id, (offset_days, delay_days) in enumerate(
        product(range(100), (-1, 0, 14, 15))
    ):
        acceptance_date, test_date = (
            day("2024-01-01") + timedelta(offset_days + days)
            for days in (0, delay_days)
        )
        clinic.obs(
            person_id, codes.TEST_ACCEPTED, f"{acceptance_date} 12:00", codes.YES
        )
        clinic.tested(str(test_date), codes.POSITIVE, person_id)
        expected[
            (
                "a",
                person_id,
                acceptance_date,
                *((test_date, True) if 0 <= delay_days <= 14 else (None, None)),
            )
        ] += 1
    assert (
        collect_row_counts(
            tracing.acceptance_outcomes(
                read_records(spark, write_records(tmp_path, [clinic])).obs
            )
        )
        == expected
    )


def test_state_store_uses_rocksdb_without_session_config_and_excludes_relationships(
    spark, tmp_path, configure
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    configure({provider_key: spark.conf.get(provider_key)})
    spark.conf.unset(provider_key)
    ingest_and_collect = follow(
        spark, "contact_line_list", Clinic("a").couple().link(INDEX, CONTACT), tmp_path
    )
    assert ingest_and_collect("conviventePersonId") == Counter([(CONTACT,)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "target/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get(provider_key, None) is None
    state_df = spark.read.format("statestore").load(str(tmp_path / "target/checkpoint"))
    assert {row.key.kind for row in state_df.collect()} == {"person", "form"}


def test_initial_entry_load_avoids_interpreted_expressions_and_lookups(
    spark, tmp_path, monkeypatch, capsys
):
    obs = spark.createDataFrame(
        to_arrow_table(
            "obs", Clinic("a").tested("2024-06-02", codes.POSITIVE).rows["obs"]
        )
    )
    entries_df = facts.build_obs_entries(
        obs.repartition(2), facts.obs_subjects(DATES, lit(DATES.monitoring))
    )
    entries_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    batch_df = entries_df.withColumn("withdrawn", lit(False))
    subject_key = facts.SUBJECT_KEY
    entries_table = Target(str(tmp_path), buckets=2).table(
        "entries", batch_df, [*subject_key, "obs_id"], subject_key
    )
    monkeypatch.setattr(
        entries_table,
        "lookup",
        lambda _: pytest.fail("all stored subjects are this batch's"),
    )
    affected_df = corrections.upsert_and_get_subject_entries(entries_table, batch_df)
    assert collect_row_counts(affected_df.select("kind", "subject")) == Counter(
        [("person", CONTACT)]
    )


def test_static_tables_are_aggregated_to_one_entry_per_person(spark, tmp_path):
    clinic = Clinic("a").couple()
    for name in ("First", "Second", "Last"):
        clinic.add("person_name", person_id=CONTACT, given_name=name)
    folder = write_records(tmp_path / "records", [clinic])
    target = Target(str(tmp_path / "target"))
    line_list.LiveLineList(
        read_obs_stream(spark, f"{folder}/obs.parquet"),
        read_records(spark, folder),
        target,
        DATES,
    )
    entries_df = spark.read.parquet(
        *map(str, tmp_path.glob("target/fixed_records/data/*/*.parquet"))
    )
    contact_entries_df = entries_df.where(f"kind = 'person' AND subject = {CONTACT}")
    assert collect_row_counts(contact_entries_df.select("name.given_name")) == Counter(
        [("Last",)]
    )


def test_codegen_method_limit_is_set_for_each_daily_refresh(
    spark, tmp_path, monkeypatch
):
    folder = write_records(
        tmp_path / "records", [Clinic("a").tested("2024-06-02", codes.POSITIVE)]
    )
    obs = read_obs_stream(spark, f"{folder}/obs.parquet")
    target = Target(str(tmp_path / "live"), "1 second")
    limit_key, observed_limits, today = (
        "spark.sql.codegen.hugeMethodLimit",
        [],
        day("2024-06-01"),
    )
    live_job = followup.LiveSnapshot(obs, target, lambda: ReportDates.through(today))
    original_method = live_job._whole
    monkeypatch.setattr(
        live_job,
        "_whole",
        lambda dates: observed_limits.append(spark.conf.get(limit_key))
        or original_method(dates),
    )
    with closing(live_job.follow()) as snapshots:
        for today in (day("2024-06-01"), day("2024-06-02")):
            next(snapshots)
    assert observed_limits == ["8000", "8000"]
    assert spark.conf.get(limit_key, None) is None
