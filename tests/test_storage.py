"""Tests for versioned and bucketed tables, snapshot expiration and scratch storage."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, expr, lit, raise_error, when

from kintrace import schemas
from kintrace.storage import files
from kintrace.storage.bucketed import BucketedTable
from kintrace.storage.files import SharedPath
from kintrace.storage.history import CommitLog, Overtaken
from kintrace.storage.targets import expire, old_copies, open_table
from kintrace.storage.versioned import FacilityTable, VersionedTable
from kintrace.storage.workspace import (
    materialize,
    materialized,
    scratch_scope,
    shared_folder,
)
from tests.comparison import (
    collect_row_counts,
    rows_scanned,
    count_shuffled_scans,
    table,
)

SCHEMA = schemas.columns(id=schemas.INT, note=schemas.TEXT)


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, values, "id int, note string")


@pytest.fixture
def stored(spark, tmp_path):
    return BucketedTable(spark, str(tmp_path), SCHEMA, ["id"], max_folders=3)


def test_unwritten_table_is_empty(stored):
    assert not stored.exists()
    assert stored.read().schema == SCHEMA
    assert stored.read().isEmpty()


def test_upserts_replace_all_rows_per_key_and_survive_compaction(stored, rows):
    stored.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    stored.update(rows((1, None), (4, "e")), cleared=rows((1, None), (2, None)))
    assert collect_row_counts(stored.read()) == Counter([(1, None), (3, "d"), (4, "e")])
    stored.update(rows((2, "back")), cleared=rows((4, None)))
    stored.update(rows())
    assert stored.version().updates == []
    assert collect_row_counts(stored.read()) == Counter(
        [(1, None), (2, "back"), (3, "d")]
    )


def test_reader_keeps_snapshot_after_table_is_replaced(stored, rows, tmp_path):
    stored.replace(rows((1, "old")))
    snapshot_df = stored.read()
    stored.replace(rows((1, "new")))
    assert collect_row_counts(snapshot_df) == Counter([(1, "old")])
    assert len(old_copies(stored.spark, str(tmp_path))) == 1


def test_staged_update_is_invisible_and_conflicts_with_concurrent_commit(stored, rows):
    stored.replace(rows((1, "old")), step=1)
    staged = stored.stage_update(rows((1, "staged")))
    assert collect_row_counts(stored.read()) == Counter([(1, "old")])
    stored.update(rows((1, "other")))
    with pytest.raises(Overtaken):
        stored.commit(staged, step=2)
    assert (collect_row_counts(stored.read()), stored.note("step")) == (
        Counter([(1, "other")]),
        1,
    )


def test_append_matches_columns_by_name_and_table_opens_from_metadata(
    spark, tmp_path, rows
):
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path))
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    versioned_table.append(rows((1, "a")))
    versioned_table.append(rows((1, "a")).select("note", "id"))
    assert collect_row_counts(open_table(spark, str(tmp_path)).read()) == Counter(
        [(1, "a")] * 2
    )


FACILITY_SCHEMA = schemas.columns(id=schemas.ID, us=schemas.TEXT)
FACILITIES = ["", "a/b=c", "é"]


def of_facilities(spark, ids: range, facilities=FACILITIES):
    return spark.range(ids.start, ids.stop).withColumn("us", explode(lit(facilities)))


def read_rows_on_disk(spark, folder: Path) -> Counter:
    recursive_reader = spark.read.schema(FACILITY_SCHEMA).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return collect_row_counts(recursive_reader.parquet(str(folder)))


def test_small_appends_are_compacted(spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, max_folders=3)
    for i in range(4):
        versioned_table.append(rows((i, "a")))
    assert (
        len(versioned_table.paths()),
        collect_row_counts(versioned_table.read()),
    ) == (2, Counter((i, "a") for i in range(4)))


def test_facility_overwrite_needs_no_join_and_preserves_other_partitions(
    spark, tmp_path, as_if_large
):
    facility_table = FacilityTable(spark, str(tmp_path), FACILITY_SCHEMA)
    facility_table.replace(of_facilities(spark, range(2)))
    paths_before = set(facility_table.paths())
    facility_table.commit(
        facility_table.stage_swap(
            of_facilities(spark, range(7, 8), ["é"]), cleared=["a/b=c"]
        )
    )
    assert collect_row_counts(facility_table.read()) == Counter(
        [(0, ""), (1, ""), (7, "é")]
    )
    assert (
        facility_table.facilities(),
        len(paths_before & set(facility_table.paths())),
    ) == ({"", "é"}, 1)
    assert not any(
        node in facility_table.read()._jdf.queryExecution().toString()
        for node in ("Exchange", "Join")
    )


BUCKETS, IDS = 1024, range(100_000)


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory):
    """Return a bucketed table with special characters in its path, after an update deletes ID 0 from one facility."""
    folder = str(tmp_path_factory.mktemp("buckets") / "it's 100%")
    bucketed_table = BucketedTable(
        spark, folder, FACILITY_SCHEMA, ["id", "us"], buckets=BUCKETS
    )
    bucketed_table.replace(of_facilities(spark, IDS))
    bucketed_table.update(
        of_facilities(spark, range(0)), cleared=of_facilities(spark, range(1), ["é"])
    )
    return open_table(spark, folder)


@pytest.mark.parametrize("count", [0, 20, 400, 600])
def test_lookup_prunes_buckets_without_shuffling_stored_rows(
    spark, bucketed, configure, count
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    expected = [(n, "é") for n in Random(count).sample(IDS[1:], count)]
    keys_df = table(spark, [(0, "é"), *expected, *expected], "id int, us string")
    bucket_expr = expr("hash(bigint(id), us)") % BUCKETS
    target_buckets = {
        bucket % BUCKETS for (bucket,) in keys_df.select(bucket_expr).collect()
    }
    bucket_sizes = of_facilities(spark, IDS).groupBy(bucket_expr).count().collect()
    result_df = bucketed.lookup(keys_df)
    assert (
        rows_scanned(result_df)
        <= 1
        + sum(
            size for bucket, size in bucket_sizes if bucket % BUCKETS in target_buckets
        )
        < 150_000
    )
    assert collect_row_counts(result_df) == Counter(expected)
    assert count_shuffled_scans(result_df) == count_shuffled_scans(bucketed.read()) == 0


def test_hot_index_key_is_split_across_buckets_and_lookup_returns_all_rows(
    spark, tmp_path
):
    bucketed_table = BucketedTable(
        spark, str(tmp_path), FACILITY_SCHEMA, ["id", "us"], index=["us"], buckets=8
    )
    skewed_key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    bucketed_table.replace(spark.range(60_000).withColumn("us", skewed_key))
    rows_per_file_df = (
        spark.read.parquet(*bucketed_table.paths())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(row_count for _, row_count in rows_per_file_df.collect()) < 15_000
    bucketed_table.update(
        of_facilities(spark, range(3), ["hot"]),
        cleared=of_facilities(spark, range(3, 10), ["hot"]),
    )
    result_df = bucketed_table.lookup(table(spark, [("hot",), ("4",)], "us string"))
    assert collect_row_counts(result_df) == Counter(
        [(4, "4"), *((n, "hot") for n in (0, 1, 2, *range(12, 60_000, 3)))]
    )


def test_expire_retains_only_current_rows_and_unmanaged_files(spark, tmp_path):
    def open_facility_table() -> FacilityTable:
        return FacilityTable(spark, str(tmp_path / "table"), FACILITY_SCHEMA)

    open_facility_table().replace(of_facilities(spark, range(100, 101), ["old"]))
    open_facility_table().replace(of_facilities(spark, range(1)))
    open_facility_table().commit(
        open_facility_table().stage_swap(
            of_facilities(spark, range(1, 2), ["é"]), cleared=[""]
        )
    )
    uncommitted = open_facility_table().stage_replacement(
        of_facilities(spark, range(5, 6))
    )
    unmanaged_files = [
        tmp_path / "notes.txt",
        tmp_path / "table/data/notes.txt",
        tmp_path / f"table/data/{'0' * 32}/notes.txt",
    ]
    for file in unmanaged_files:
        file.parent.mkdir(exist_ok=True)
        file.write_text("someone else's")

    assert expire(spark, str(tmp_path)) == []
    paths_after_expire = sorted(tmp_path.rglob("*"))
    assert (
        expire(spark, str(tmp_path)) == []
        and sorted(tmp_path.rglob("*")) == paths_after_expire
    )
    with pytest.raises(Overtaken):
        open_facility_table().commit(uncommitted)
    assert (
        read_rows_on_disk(spark, tmp_path)
        == collect_row_counts(open_facility_table().read())
        == Counter([(0, "a/b=c"), (1, "é")])
    )
    assert all(file.exists() for file in unmanaged_files)


def test_other_process_can_list_but_not_delete_old_copies(spark, tmp_path, monkeypatch):
    versioned_table = VersionedTable(spark, str(tmp_path), FACILITY_SCHEMA)
    for ids in (range(1), range(1, 2)):
        versioned_table.replace(of_facilities(spark, ids))
    with pytest.raises(PySparkException, match="made-up failure"):
        versioned_table.replace(
            of_facilities(spark, range(1)).withColumn(
                "us", raise_error("made-up failure").cast("string")
            )
        )
    rows_before = read_rows_on_disk(spark, tmp_path)
    monkeypatch.setattr(files, "_own_folders", set())

    assert sorted(copy.pending for copy in old_copies(spark, str(tmp_path))) == [
        False,
        True,
    ]
    remaining_copies = expire(spark, str(tmp_path))
    assert sorted((copy.write.version, copy.pending) for copy in remaining_copies) == [
        (1, False),
        (3, False),
    ]
    with pytest.raises(PermissionError):
        remaining_copies[0].folder.remove()
    assert read_rows_on_disk(spark, tmp_path) == rows_before


def test_exactly_one_concurrent_writer_commits(spark, tmp_path):
    commit_log = CommitLog(SharedPath(spark, str(tmp_path)))
    with ThreadPoolExecutor(12) as pool:
        for version in range(1, 6):
            futures = [
                pool.submit(commit_log.add, version, {"t": {"by": n}})
                for n in range(12)
            ]
            errors = [future.exception() for future in futures]
            assert Counter(map(type, errors)) == {Overtaken: 11, type(None): 1}
            assert commit_log.tables(commit_log.latest()) == {
                "t": {"by": errors.index(None)}
            }


def test_resolves_latest_version_and_raises_on_missing_history(stored, tmp_path):
    for version in range(1, 12):
        stored.commit(stored.version().successor(), step=version)
        assert stored.note("step") == stored.version().number == version
    min((tmp_path / "versions").glob("*.json")).unlink()
    with pytest.raises(FileNotFoundError):
        stored.version()


def test_materialized_deletes_files_on_exit_and_keeps_derived_tables(spark):
    with materialized(spark.range(5)) as temp_df:
        temp_files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        derived_df = materialize(temp_df.where("id > 2"))
    assert temp_files and not any(path.exists() for path in temp_files)
    assert collect_row_counts(derived_df) == Counter([(3,), (4,)])


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark, rows):
    outer_df = materialize(rows((1, "a")))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(urlparse(shared_folder(spark)).path)
    assert not scratch_file.exists()
    assert outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_bucketing_parquet_input_avoids_extra_copy_and_struct_rebuild(
    spark, tmp_path, monkeypatch, capsys
):
    spark.range(20).selectExpr(
        "id", "id % 3 AS k", "struct(id AS n) AS fact"
    ).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows")).where("id > 4")
    bucketed_table = BucketedTable(
        spark, str(tmp_path / "table"), df.schema, ["k", "id"], ["k"]
    )
    monkeypatch.setattr(
        "kintrace.storage.workspace.scratch_folder",
        lambda *_: pytest.fail("the rows were copied"),
    )
    bucketed_table.replace(df.select("fact", "k", "id"))
    bucketed_table.read().explain()
    assert "named_struct" not in capsys.readouterr().out
    assert collect_row_counts(bucketed_table.read()) == collect_row_counts(df)
