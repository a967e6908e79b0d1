"""Transaction metadata for stored tables: a log of committed versions and a journal of all started writes."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from typing import Any, NamedTuple

from kintrace.storage.files import SharedPath


class Overtaken(FileExistsError):
    """Another writer committed after this writer read its snapshot. None of this writer's changes are visible."""


class CommitLog:
    """A log of numbered files under `versions/`, each describing a snapshot of one or more tables.

    Commits use optimistic concurrency control: a version file is created atomically, and only if it does not exist.
    Tables that share a log therefore change together, a failed writer holds no lock, and exactly one of two writers
    starting from the same snapshot succeeds.
    """

    def __init__(self, root: SharedPath):
        self.root = root
        self._known = 0

    def latest(self) -> int:
        """Return the latest version number, or 0. Versions are contiguous, so binary search avoids listing them."""

        def is_missing(number: int) -> bool:
            return not self._file(number).exists()

        lower_bound = self._known if self._known and not is_missing(1) else 0
        step = 1
        while not is_missing(lower_bound + step):
            lower_bound, step = lower_bound + step, 2 * step
        self._known = (
            bisect_left(
                range(lower_bound + step), True, lo=lower_bound + 1, key=is_missing
            )
            - 1
        )
        if (
            not self._known
            and any(name.endswith(".json") for name in (self.root / "versions").names())
            and is_missing(1)
        ):
            raise FileNotFoundError(
                f"{self.root} has lost its first version files; they must never be expired"
            )
        return self._known

    def tables(self, number: int) -> dict[str, dict[str, Any]]:
        """Return each table's metadata at the given version, keyed by directory name."""
        return json.loads(self._file(number).read_text())["tables"] if number else {}

    def add(self, number: int, changed_tables: Mapping[str, dict[str, Any]]) -> None:
        """Commit a version that updates only `changed_tables`. Raise `Overtaken` if it already exists."""
        try:
            self._file(number).create_text(
                json.dumps({"tables": self.tables(number - 1) | dict(changed_tables)})
            )
        except FileExistsError:
            raise Overtaken(
                f"another writer has already committed version {number} of {self.root}"
            ) from None

    def _file(self, number: int) -> SharedPath:
        return self.root / f"versions/{number:012d}.json"


class WriteRecord(NamedTuple):
    """Journal entry for a write: its directory `name` under `data/`, the only `version` that can commit it, whether
    that version belongs to `grouped` tables, and which application started the write and when.
    """

    name: str
    version: int
    grouped: bool
    application: str
    begun_at: str


class WriteJournal:
    """A write-ahead journal with one file under `writes/` per table write, so a crash cannot leave untracked data."""

    def __init__(self, root: SharedPath):
        self._root = root

    def begin(self, version: int, grouped: bool, application_id: str) -> str:
        """Record a write, create its empty data directory and return the directory name."""
        record = WriteRecord(
            uuid.uuid4().hex,
            version,
            grouped,
            application_id,
            datetime.now(UTC).isoformat(),
        )
        (self._root / f"writes/{record.name}.json").create_text(
            json.dumps(record._asdict())
        )
        (self._root / f"data/{record.name}").create_folder()
        return record.name

    def writes(self) -> Iterator[WriteRecord]:
        """Return the recorded writes whose directories still exist. Other `data/` entries are not part of the table."""
        recorded_names = {
            name.removesuffix(".json") for name in (self._root / "writes").names()
        }
        existing_names = [
            name for name in (self._root / "data").names() if name in recorded_names
        ]
        return (
            WriteRecord(**json.loads((self._root / f"writes/{name}.json").read_text()))
            for name in existing_names
        )

    def is_grouped(self) -> bool:
        """Return whether the table is committed atomically with its sibling tables."""
        return next((record.grouped for record in self.writes()), False)
