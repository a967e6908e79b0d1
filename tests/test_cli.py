"""End-to-end CLI tests, from facility source databases to the exported report."""

import uuid
from collections import Counter

import pytest

from kintrace import codes, read_records
from kintrace.cli import main
from kintrace.storage import files
from tests.clinic import Clinic, write_records
from tests.comparison import collect_row_counts


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    clinics = [
        Clinic(us).couple().worker("w1").allocate("2024-03-01", "w1")
        for us in ("a", "b")
    ]
    return write_records(tmp_path_factory.mktemp("cli"), clinics)


@pytest.mark.parametrize(
    ("command", "stored", "facilities"),
    [
        ("report --facilities b", "report", {"b"}),
        ("reload --facilities a", "facility_report", {"a"}),
        ("resume --facilities-per-step 1", "facility_report", {"a", "b"}),
        ("merge --loose-text", "change_log", {"a", "b"}),
        ("answers", "latest_answers", {"a", "b"}),
        ("stream line-list --loose-text", "line_list", {"a", "b"}),
        ("stream caseloads", "caseloads", {"a", "b"}),
    ],
)
def test_jobs_write_exportable_table(
    spark, run, folder, tmp_path, command, stored, facilities
):
    run(*command.split(), "--records", folder, "--target", tmp_path / "target")
    run("export", tmp_path / "target" / stored, "--output", tmp_path / "plain")
    assert {
        row.us for row in spark.read.parquet(str(tmp_path / "plain")).collect()
    } == facilities


def test_handouts_are_partitioned_by_facility(spark, run, folder, tmp_path):
    run(
        "handouts",
        "--records",
        folder,
        "--through",
        "2024-03-31",
        "--output",
        tmp_path / "queues",
    )
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "queues/us=a")).select("days_waiting")
    ) == Counter([(30,)])


def test_validate_routes_each_non_voided_observation_to_exactly_one_table(
    spark, run, messy_folder, tmp_path
):
    run("validate", "--records", messy_folder, "--output", tmp_path / "checked")
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / f"checked/table={t}"))
        for t in ("clean", "quarantine")
    )
    non_voided_df = read_records(spark, messy_folder).obs.where("voided = 0")
    assert collect_row_counts(clean_df.drop("rules")) + collect_row_counts(
        quarantine_df.drop("rules")
    ) == collect_row_counts(non_voided_df)


def test_query_applies_cutoff_date_and_writes_csv(spark, run, folder, tmp_path):
    for end_date, expected_count in (("2024-01-31", 0), ("2024-02-01", 2)):
        output = tmp_path / end_date
        run(
            "query",
            "index_cases",
            "--records",
            folder,
            "--through",
            end_date,
            "--output",
            output,
            "--format",
            "csv",
        )
        assert spark.read.csv(str(output), header=True).count() == expected_count


def test_sync_fails_when_no_source_can_be_read(run, folder, tmp_path):
    with pytest.raises(SystemExit, match="none of the 1 sources"):
        run(
            *("sync", "--source", tmp_path / "{facility}", "--facilities", "down"),
            *(
                "--org-units",
                f"{folder}/org_units.parquet",
                "--target",
                tmp_path / "target",
            ),
        )


def test_fixed_date_query_rejects_date_arguments(run, folder, tmp_path):
    with pytest.raises(SystemExit, match="takes no dates"):
        run(
            "query",
            "not_found_risk_model",
            "--records",
            folder,
            "--through",
            "2024-05-01",
            "--output",
            tmp_path / "x",
        )


def test_deidentify_exports_report_and_unused_lists_superseded_exports(
    spark, run, folder, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("KINTRACE_TOKEN_SECRET", "made up for this test")
    run("report", "--records", folder, "--target", tmp_path)
    for min_group_size in (5, 2):
        # Reset module state to simulate each command running in a separate process.
        monkeypatch.setattr(files, "_own_folders", set())
        run("deidentify", "--target", tmp_path, "--smallest-group", min_group_size)
    run("unused", tmp_path)
    first_path, second_path, superseded_path = capsys.readouterr().out.splitlines()
    assert superseded_path == first_path
    for export_path, masked in ((first_path, True), (second_path, False)):
        assert collect_row_counts(
            spark.read.parquet(export_path).select("masked")
        ) == Counter([(masked,)] * 2)


def test_stream_cutoff_defaults_to_current_date(spark, run, tmp_path):
    clinic = Clinic("a").obs(1, codes.CARD_NUMBER, "2024-06-01", value_text="past")
    folder = write_records(
        tmp_path, [clinic.obs(1, codes.CARD_NUMBER, "2999-01-01", value_text="future")]
    )
    for cutoff_args in (["--through", "2024-05-01"], []):
        run(
            "stream",
            "followup-snapshot",
            "--records",
            folder,
            "--target",
            tmp_path / "live",
            *cutoff_args,
        )
    run("export", tmp_path / "live/followup_snapshot", "--output", tmp_path / "plain")
    assert spark.read.parquet(str(tmp_path / "plain")).first().nidContact == "past"


def test_intake_ingests_source_files(spark, run, folder, tmp_path):
    run("intake", "person", folder, "--target", tmp_path)
    run("export", tmp_path / "person", "--output", tmp_path / "plain")
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "plain"))
    ) == collect_row_counts(read_records(spark, folder).person)
