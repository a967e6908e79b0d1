"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so concurrent readers and failed runs can end up with a partial
table. Here each write goes to a new folder under `data/` and becomes visible only once a version in the table's
`CommitLog` references it. Nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from kintrace.operators.shape import cast_to_schema, create_empty_table
from kintrace.storage.files import SharedPath
from kintrace.storage.history import CommitLog, WriteJournal

# Table name used in a commit log that tracks a single table.
STANDALONE_NAME = "."
# Prefix of facility partition folders. The facility name follows, hex-encoded to be safe on any file system.
FACILITY_FOLDER_PREFIX = "_facility=x"
# Appended folders below this size are compacted together. Larger ones are never rewritten.
_SMALL_FOLDER_BYTES = 256 << 20


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: base data folders, update folders and the writer's commit metadata (`notes`)."""

    number: int = 0
    base: Sequence[str] = ()
    updates: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [*self.base, *self.updates]

    def successor(self, **changes: Any) -> TableVersion:
        return replace(self, number=self.number + 1, **changes)

    def noting(self, **notes: Any) -> TableVersion:
        return replace(self, notes=self.notes | notes)


class VersionedTable:
    """A table that supports atomic overwrite and append. Small folders are compacted every `max_folders` appends.

    Tables that are `grouped` share their parent folder's commit log and can be committed together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        max_folders: int = 24,
        grouped: bool = False,
    ):
        self.spark = spark
        self.schema = schema.toNullable()
        self._root = SharedPath(spark, path).absolute()
        self._max_folders = max_folders
        self._history = CommitLog(self._root.parent if grouped else self._root)
        self._name = self._root.name if grouped else STANDALONE_NAME

    def version(self, number: int | None = None) -> TableVersion:
        """Return a committed version, by default the latest. A table that was never written is at version 0."""
        number = self._history.latest() if number is None else number
        metadata = self._history.tables(number).get(self._name)
        if metadata and metadata["layout"] != self._layout():
            raise ValueError(
                f"{self._root} is not laid out as {self._layout()}; write the table to a new folder"
            )
        return (
            TableVersion(number, **metadata["state"])
            if metadata
            else TableVersion(number)
        )

    def exists(self) -> bool:
        """Return whether the table has ever been committed, even with no rows."""
        return self._name in self._history.tables(self._history.latest())

    def note(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value from the latest version."""
        return self.version().notes.get(name, default)

    def paths(self, version: TableVersion | None = None) -> list[str]:
        """Return the data folder paths of a version, by default the latest."""
        return [self._path(name) for name in (version or self.version()).folders]

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, by default the latest. The result is a snapshot, unaffected by later writes."""
        paths = self.paths(version)
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_table(self.spark, self.schema)
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Atomically replace the table's contents with `rows`."""
        self.commit(self.stage_replacement(rows), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append `rows`, matching columns by name."""
        self.commit(self.stage_append(rows), **notes)

    def stage_replacement(
        self, rows: DataFrame, parent_version: TableVersion | None = None
    ) -> TableVersion:
        """Stage a full overwrite. Readers do not see it until the returned version is committed."""
        staged = (parent_version or self.version()).successor(updates=[])
        return replace(
            staged, base=self._write(cast_to_schema(rows, self.schema), staged)
        )

    def stage_append(
        self, rows: DataFrame, parent_version: TableVersion | None = None
    ) -> TableVersion:
        """Stage an append. Readers do not see it until the returned version is committed."""
        staged = (parent_version or self.version()).successor()
        folders = [*staged.base, *self._write(rows.to(self.schema), staged)]
        if len(folders) % self._max_folders == 0:
            small = [
                name
                for name in folders
                if SharedPath(self.spark, self._path(name)).size() < _SMALL_FOLDER_BYTES
            ]
            if len(small) > 1:
                compacted = self._write(
                    self.read(TableVersion(base=small)).hint("rebalance"), staged
                )
                folders = [*(name for name in folders if name not in small), *compacted]
        return replace(staged, base=folders)

    def commit(self, version: TableVersion, **notes: Any) -> None:
        """Commit a staged version with `notes`. Raises `Overtaken` if the table changed since staging."""
        commit_together({self: version.noting(**notes)})

    def _layout(self) -> dict[str, Any]:
        """Return the layout metadata that readers need in addition to the schema."""
        return {"kind": "plain"}

    def _path(self, name: str) -> str:
        return f"{self._root}/data/{name}"

    def _begin(self, staged: TableVersion) -> str:
        return WriteJournal(self._root).begin(
            staged.number,
            self._name != STANDALONE_NAME,
            self.spark.sparkContext.applicationId,
        )

    def _write(self, rows: DataFrame, staged: TableVersion) -> list[str]:
        name = self._begin(staged)
        rows.write.mode("append").parquet(self._path(name))
        return [name]


class FacilityTable(VersionedTable):
    """A table partitioned by facility (`us`), so one facility can be overwritten without reading the others."""

    def facilities(self) -> set[str]:
        """Return the facilities that have rows."""
        return set(map(_parse_facility, self.version().folders))

    def stage_swap(
        self, rows: DataFrame, cleared: Collection[str] = ()
    ) -> TableVersion:
        """Stage a partition overwrite of the facilities in `rows`, dropping any other facilities in `cleared`."""
        staged = self.version().successor()
        written = self._write(rows.to(self.schema), staged)
        replaced = {*cleared, *map(_parse_facility, written)}
        return replace(
            staged,
            base=[
                *(
                    name
                    for name in staged.base
                    if _parse_facility(name) not in replaced
                ),
                *written,
            ],
        )

    def _layout(self) -> dict[str, Any]:
        return {"kind": "by facility"}

    def _write(self, rows: DataFrame, staged: TableVersion) -> list[str]:
        name, (partition_col, value_prefix) = self._begin(
            staged
        ), FACILITY_FOLDER_PREFIX.split("=")
        rows = rows.withColumn(partition_col, concat(lit(value_prefix), F.hex("us")))
        # Range partitioning keeps the file count low. The row hash lets a large facility be split across tasks.
        partitioned = rows.repartitionByRange(partition_col, F.hash(*rows.columns))
        partitioned.write.mode("append").partitionBy(partition_col).parquet(
            self._path(name)
        )
        entries = SharedPath(self.spark, self._path(name)).names()
        return [
            f"{name}/{entry}"
            for entry in entries
            if entry.startswith(FACILITY_FOLDER_PREFIX)
        ]


def commit_together(staged: Mapping[VersionedTable, TableVersion]) -> None:
    """Atomically commit the staged versions of grouped tables, or raise `Overtaken` and commit none."""
    if (
        len(
            {
                (str(table._history.root), version.number)
                for table, version in staged.items()
            }
        )
        > 1
    ):
        raise ValueError(
            "the tables must share a history, and be staged after one and the same version of it"
        )
    metadata_by_table = {
        table._name: {
            "layout": table._layout(),
            "schema": table.schema.jsonValue(),
            "state": {
                "base": version.base,
                "updates": version.updates,
                "notes": version.notes,
            },
        }
        for table, version in staged.items()
    }
    table, version = next(iter(staged.items()))
    table._history.add(version.number, metadata_by_table)


def _parse_facility(folder: str) -> str:
    return bytes.fromhex(folder.partition(FACILITY_FOLDER_PREFIX)[2]).decode()
