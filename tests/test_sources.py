"""Tests for delimited text dumps, extracts with schema drift and fault-tolerant ingestion."""

import time
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import Future
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from kintrace import schemas
from kintrace.concurrency import DeadlineExceededError, run_with_timeout
from kintrace.operators.shape import SchemaMismatchError, conform_to_schema
from kintrace.sources import footers
from kintrace.sources.delimited import (
    WHOLE_LINE_MARKER,
    load_delimited,
    parse_delimited,
    write_delimited,
)
from kintrace.sources.extracts import read_extracts, read_org_units
from kintrace.sources.records import read_records
from kintrace.storage.files import SharedPath
from tests.clinic import Clinic, to_arrow_table, day
from tests.comparison import collect_row_counts, table

TABLES = ("person", "obs")


def test_delimited_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "N",
        "ã",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    texts = [None, "x" * 100_000] + [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    df = table(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    write_delimited(df, str(tmp_path / "dump"), rows_per_file=100)
    parsed_df = parse_delimited(spark, str(tmp_path / "dump"), df.schema)
    assert collect_row_counts(parsed_df) == Counter(
        (*row, None, None) for row in df.collect()
    )


def test_malformed_rows_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic data with deliberately malformed lines.
    lines = ['1,a,"",1990-01-02,', "2,a,F,0000-00-00,x", ",a,F,,0", "4,a"]
    (tmp_path / "person.csv").write_text(
        "\n".join(["person_id,us,gender,birthdate,patient_voided", *lines])
    )
    result = load_delimited(
        spark, str(tmp_path / "person.csv"), "person", str(tmp_path / "loaded")
    )
    assert collect_row_counts(result.clean) == Counter(
        [(1, "a", "", day("1990-01-02"), None)]
    )
    assert collect_row_counts(
        result.quarantine.select("person_id", "bad_column", "bad_text")
    ) == Counter(
        [
            (2, "birthdate", "0000-00-00"),
            (None, "person_id", None),
            (4, WHOLE_LINE_MARKER, "4,a"),
        ]
    )


def test_parse_delimited_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        parse_delimited(
            spark, str(tmp_path), schemas.columns(a=schemas.INT, b=schemas.INT)
        ).collect()


def test_extracts_are_unioned_by_name_in_any_order(spark, tmp_path):
    paths = [str(tmp_path / name) for name in "abc"]
    table(spark, [(1, 0, "")], "id bigint, voided int, note string").write.parquet(
        paths[0]
    )
    for path in paths[1:]:
        table(spark, [(True, 2)], "voided boolean, id int").write.parquet(path)
    schema = schemas.columns(id=schemas.ID, voided=schemas.INT, note=schemas.TEXT)
    for ordered_paths in (paths, paths[::-1]):
        assert collect_row_counts(
            read_extracts(spark, ordered_paths, schema)
        ) == Counter([(1, 0, ""), (2, 1, None), (2, 1, None)])


def test_reads_org_units_from_csv(spark, tmp_path):
    (tmp_path / "units.csv").write_text(
        'us_names,orgunit_parent\r\na ,"Vale, Alto"\r\nb,\r\n'
    )
    assert collect_row_counts(
        read_org_units(spark, str(tmp_path / "units.csv"))
    ) == Counter([("a ", "Vale, Alto"), ("b", None)])


def deliver(clinic: Clinic, folder: Path, tables: Sequence[str] = TABLES) -> Path:
    folder.mkdir()
    for name in tables:
        pq.write_table(
            to_arrow_table(name, clinic.rows[name]).drop(["us"]),
            folder / f"{name}.parquet",
        )
    return folder


def test_schema_validation_accepts_partition_columns(spark, tmp_path, messy_folder):
    person_df = read_records(spark, messy_folder).person
    person_df.write.partitionBy("patient_voided").parquet(
        str(tmp_path / "person.parquet")
    )
    assert collect_row_counts(
        read_records(spark, str(tmp_path)).person
    ) == collect_row_counts(person_df)


def test_timeout_frees_all_cores_and_cancels_subsequent_jobs(spark):
    num_cores = spark.sparkContext.defaultParallelism
    errors_future = Future()
    slow_df = spark.range(num_cores, numPartitions=num_cores).selectExpr(
        "reflect('java.lang.Thread', 'sleep', id + 600000)"
    )

    def retry_after_cancellation(cancelled):
        with pytest.raises(Py4JJavaError) as first_error:
            slow_df.collect()
        with pytest.raises(Py4JJavaError) as retry_error:
            slow_df.collect()
        errors_future.set_result([str(first_error.value), str(retry_error.value)])

    start_time = time.monotonic()
    with pytest.raises(DeadlineExceededError):
        run_with_timeout(spark, 2, retry_after_cancellation)
    assert all("cancelled" in error for error in errors_future.result(60))
    assert run_with_timeout(spark, 60, lambda _: spark.range(100).count()) == 100
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("bad_file", [3, 200])
def test_validates_many_small_files_with_spark_job_and_large_files_by_footer(
    spark, tmp_path, monkeypatch, bad_file
):
    folder = tmp_path / "person.parquet"
    person_table = to_arrow_table("person", [{"person_id": n * n} for n in range(2000)])
    folder.mkdir()
    parts = [*(person_table[n : n + 1] for n in range(200)), person_table]
    opened_files = []
    original_parquet_columns = SharedPath.parquet_columns
    for i, part in enumerate(parts):
        pq.write_table(part, folder / f"{i}.parquet")
    monkeypatch.setattr(footers, "SMALL_FILE_BYTES", 5000)
    monkeypatch.setattr(
        SharedPath,
        "parquet_columns",
        lambda path: opened_files.append(path.name) or original_parquet_columns(path),
    )

    assert read_records(spark, str(tmp_path)).person.count() == 2200
    assert opened_files == ["200.parquet"]
    pq.write_table(parts[bad_file].drop(["gender"]), folder / f"{bad_file}.parquet")
    with pytest.raises(SchemaMismatchError, match="^person: gender is missing$"):
        read_records(spark, str(tmp_path)).table("person")
