"""Maintenance of job outputs by path: opening an existing table and expiring stale data."""

from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from kintrace.storage.bucketed import BucketedTable
from kintrace.storage.files import SharedPath
from kintrace.storage.history import CommitLog, WriteJournal, Overtaken, WriteRecord
from kintrace.storage.versioned import (
    STANDALONE_NAME,
    FACILITY_FOLDER_PREFIX,
    FacilityTable,
    TableVersion,
    VersionedTable,
)

_TABLE_CLASSES = {
    "plain": VersionedTable,
    "by facility": FacilityTable,
    "bucketed": BucketedTable,
}


class StaleCopy(NamedTuple):
    """An unreferenced data `folder` and the `write` that created it. A `pending` write may still be committed."""

    folder: SharedPath
    write: WriteRecord
    pending: bool


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open an existing table with its most recently committed schema and layout."""
    commit_log, name = _get_commit_log(SharedPath(spark, path))
    metadata = commit_log.tables(commit_log.latest()).get(name)
    if metadata is None:
        raise FileNotFoundError(f"no table was ever committed in {path}")
    layout = metadata["layout"] | ({} if name == STANDALONE_NAME else {"grouped": True})
    return _TABLE_CLASSES[layout.pop("kind")](
        spark, path, StructType.fromJson(metadata["schema"]), **layout
    )


def old_copies(
    spark: SparkSession, target: str, versions_kept: int = 1
) -> list[StaleCopy]:
    """List data folders not referenced by the last `versions_kept` versions.

    `target` is a single table or a job's target folder. The listed folders contain superseded, deleted or uncommitted
    rows. They are found through the write journal, which records every write before it starts, regardless of the
    writing process or the outcome. Files without a journal record are never listed.
    """
    return [
        copy
        for path in _list_tables(SharedPath(spark, target))
        for copy in _find_stale_copies(path, versions_kept)
    ]


def remove_superseded(
    spark: SparkSession, target: str, versions_kept: int = 1
) -> list[StaleCopy]:
    """Delete the `old_copies` written by this process, and return those of other processes without deleting them.

    Pending writes are skipped. The returned folders will never be needed again, so the site's retention policy can
    safely delete them. Retained data is untouched, so interruption is safe. Older versions may become unreadable.
    """
    remaining = []
    for copy in old_copies(spark, target, versions_kept):
        if not copy.pending:
            if copy.folder.is_own():
                copy.folder.remove()
            else:
                remaining.append(copy)
    return remaining


def expire(spark: SparkSession, target: str) -> list[StaleCopy]:
    """Like `remove_superseded`, but also expire pending writes. Idempotent.

    Pending writes are fenced off first, so an active writer gets `Overtaken` instead of committing
    deleted files.
    """
    for table_path in _list_tables(SharedPath(spark, target)):
        if pending_versions := [
            copy.write.version
            for copy in _find_stale_copies(table_path, 1)
            if copy.pending
        ]:
            # If a concurrent writer commits first, its commit fences off the other writers too.
            with suppress(Overtaken):
                _get_commit_log(table_path)[0].add(min(pending_versions), {})
    return remove_superseded(spark, target)


def _list_tables(target: SharedPath) -> list[SharedPath]:
    target = target.absolute()
    folders = [
        target,
        *(target / name for name in target.names() if not (target / name).is_file()),
    ]
    return [folder for folder in folders if (folder / "writes").exists()]


def _get_commit_log(path: SharedPath) -> tuple[CommitLog, str]:
    """Return a table's commit log and the table's name in that log."""
    return (
        (CommitLog(path.parent), path.name)
        if WriteJournal(path).is_grouped()
        else (CommitLog(path), STANDALONE_NAME)
    )


def _find_stale_copies(
    table_path: SharedPath, versions_kept: int
) -> Iterator[StaleCopy]:
    commit_log, name = _get_commit_log(table_path)
    latest = commit_log.latest()
    retained = [
        commit_log.tables(version).get(name)
        for version in range(latest + 1)[-versions_kept:]
    ]
    in_use = {
        folder
        for metadata in retained
        if metadata
        for folder in TableVersion(**metadata["state"]).folders
    }
    writes_in_use = {folder.partition("/")[0] for folder in in_use}
    for write in WriteJournal(table_path).writes():
        unused = [write.name]
        if write.name in writes_in_use:
            entries = (
                []
                if write.name in in_use
                else (table_path / f"data/{write.name}").names()
            )
            partitions = {
                f"{write.name}/{entry}"
                for entry in entries
                if entry.startswith(FACILITY_FOLDER_PREFIX)
            }
            unused = sorted(partitions - in_use)
        yield from (
            StaleCopy(table_path / f"data/{folder}", write, write.version > latest)
            for folder in unused
        )
