"""Check that each source file is loaded atomically and exactly once, or rejected in full. All faults are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kintrace.sources import intake
from kintrace.sources.intake import Intake, ingest_files
from tests.comparison import assert_same_table


@pytest.fixture
def parts(messy_folder):
    obs = pq.read_table(Path(messy_folder, "obs.parquet"))
    return [obs[start : start + 20] for start in range(0, 200, 20)]


def replace_column(table: pa.Table, name: str, values: pa.Array) -> pa.Table:
    return table.set_column(table.column_names.index(name), name, values)


def count_load_outcomes(result: Intake) -> Counter:
    rows = result.outcomes.read().collect()
    assert all((row.status == "loaded") == (row.reason is None) for row in rows)
    return Counter(
        (Path(row.path).name, row.reason, row.bad_column, row.rows_loaded)
        for row in rows
    )


@pytest.mark.parametrize("small_file_bytes", [1 << 20, 0])
def test_invalid_files_are_rejected_without_affecting_valid_files(
    spark, tmp_path, parts, small_file_bytes
):
    folder = tmp_path / "in box" / "us=ignored"
    folder.mkdir(parents=True)
    reordered = replace_column(
        parts[1], "obs_id", parts[1]["obs_id"].cast(pa.int32())
    ).select(parts[1].column_names[::-1])
    files = {
        "sound": parts[0],
        "turned": reordered.rename_columns({"us": "US"}).append_column(
            "extra", parts[1]["us"]
        ),
        "no rows": parts[0][:0],
        "lacking": parts[2].drop(["value_coded"]),
        "mistyped": replace_column(
            parts[3], "concept_id", parts[3]["concept_id"].cast(pa.string())
        ),
        "gap": replace_column(parts[4], "person_id", pa.array([1] * 19 + [None])),
        "cut": parts[5],
        "garbled": parts[6],
    }
    for name, table in files.items():
        pq.write_table(table, folder / name)
    (folder / "cut").write_bytes((folder / "cut").read_bytes()[:900])
    (folder / "garbled").write_bytes(
        b"PAR1" + b"\xff" * 200 + (folder / "garbled").read_bytes()[204:]
    )
    original_contents = {file: file.read_bytes() for file in folder.iterdir()}

    result = ingest_files(
        spark,
        str(folder.parent),
        str(tmp_path / "target"),
        small_file_bytes=small_file_bytes,
    )

    assert count_load_outcomes(result) == Counter(
        [
            *[
                ("sound", None, None, 20),
                ("turned", None, None, 20),
                ("no rows", None, None, 0),
            ],
            ("lacking", "missing_column", "value_coded", 0),
            ("mistyped", "wrong_type", "concept_id", 0),
            ("gap", "null_in_required_column", "person_id", 0),
            *[("cut", "unreadable", None, 0), ("garbled", "unreadable", None, 0)],
        ]
    )
    assert_same_table(result.rows.read().toArrow(), pa.concat_tables(parts[:2]))
    assert len(result.rows.read().inputFiles()) == 1
    assert {file: file.read_bytes() for file in folder.iterdir()} == original_contents


def test_files_load_exactly_once_after_interruption_rerun_repair_or_copy(
    spark, tmp_path, parts, monkeypatch
):
    folder = tmp_path / "inbox"
    target = str(tmp_path / "target")
    commits = []
    original_commit = intake.commit_together
    folder.mkdir()
    for name, table in zip(
        "abcd", [parts[0], parts[0], parts[1].drop(["voided"]), parts[2]]
    ):
        pq.write_table(table, folder / name)

    def fail_on_second_commit(staged):
        if commits:
            raise InterruptedError("made-up stop")
        commits.append(original_commit(staged))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(intake, "commit_together", fail_on_second_commit)
        ingest_files(spark, str(folder), target, files_per_step=3)
    for name, table in zip("ace", [parts[3], parts[1], parts[0]]):
        pq.write_table(table, folder / name)
    committed_version = ingest_files(spark, str(folder), target).rows.version()
    result = ingest_files(spark, str(folder), target)

    assert result.rows.version() == committed_version
    assert_same_table(result.rows.read().toArrow(), pa.concat_tables(parts[:3]))
    loaded = [(name, None, None, 20) for name in "acd"]
    duplicates = [(name, "duplicate", None, 0) for name in "be"]
    assert count_load_outcomes(result) == Counter(
        [*loaded, *duplicates, ("c", "missing_column", "voided", 0)]
    )
