"""Streaming jobs whose output depends on the current date as well as on incoming data.

Spark's streaming state cannot be queried as of another date. Rows dated after the job's first day are therefore keyed
separately by their effective date (`due`) and included from that date on. All earlier rows are due on the first day.
"""

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from kintrace.dates import ReportDates
from kintrace.functions.observations import obs_day
from kintrace.session import ROCKSDB_STATE_SETTINGS, WIDE_ROW_SETTINGS, preferring
from kintrace.storage.bucketed import BucketedTable
from kintrace.storage.files import SharedPath
from kintrace.storage.workspace import materialize, scratch_scope
from kintrace.streaming.runner import Target

# Fixed report dates, or a callable that returns the current ones.
Clock = ReportDates | Callable[[], ReportDates]

# How often an idle job polls the clock.
_CLOCK_INTERVAL_SECONDS = 2


def through_today() -> ReportDates:
    return ReportDates.through(date.today())


class ClockedJob(ABC):
    """A job whose output table (`shown`) matches a batch query over all rows received, as of the clock's dates.

    It can be resumed on or after its first day. An earlier day or a different start date raises `ValueError`.
    """

    shown: BucketedTable

    def __init__(self, spark: SparkSession, target: Target, clock: Clock):
        self._spark = spark
        self._target = target
        self._writing = Lock()
        self._clock = clock if callable(clock) else lambda: clock
        initial_dates_path = SharedPath(spark, f"{target.folder}/first_dates.txt")
        if not initial_dates_path.exists():
            initial_dates_path.create_text(str(self._clock()))
        self._first = ReportDates.parse(initial_dates_path.read_text())

    def follow(self) -> Iterator[DataFrame]:
        """Run the job, yielding the output table each time it catches up. Closing the iterator stops the job."""
        self._dates()
        with ExitStack() as stack:
            # A streaming query retains the configuration it was started with.
            with preferring(self._spark, ROCKSDB_STATE_SETTINGS):
                query = stack.enter_context(
                    self._target.running(self._changes(), self._absorb)
                )
            process_available = (
                query.processAllAvailable
                if self._target.every
                else query.awaitTermination
            )
            while True:
                process_available()
                with self._writing, preferring(
                    self._spark, WIDE_ROW_SETTINGS
                ), scratch_scope(self._spark):
                    if not self._shows(dates := self._dates()):
                        self._show_whole(dates)
                yield self.shown.read()
                if query.awaitTermination(_CLOCK_INTERVAL_SECONDS):
                    return

    def run(self) -> DataFrame:
        """Run `follow` with the target's trigger until the query terminates, and return the output table."""
        return deque(self.follow(), maxlen=1).pop()

    @abstractmethod
    def _changes(self) -> DataFrame:
        """Return the stream of new and updated state rows. It must not depend on the clock."""

    @abstractmethod
    def _store(self, changes: DataFrame) -> None:
        """Store a micro-batch of `_changes`. Must be idempotent, since batches may be replayed."""

    @abstractmethod
    def _apply(self, changes: DataFrame, dates: ReportDates) -> None:
        """Store a micro-batch and update the output rows it can affect."""

    @abstractmethod
    def _whole(self, dates: ReportDates) -> DataFrame:
        """Recompute the full output from stored state."""

    def _due(self) -> Column:
        """Return an observation's effective date."""
        return greatest(obs_day(), lit(self._first.monitoring)).alias("due")

    def _dates(self) -> ReportDates:
        dates = self._clock()
        if (
            dates.start != self._first.start
            or dates.monitoring < self._first.monitoring
        ):
            raise ValueError(
                f"{self._target.folder} was begun with {self._first}; {dates} needs a new folder"
            )
        return dates

    def _absorb(self, batch: DataFrame, _: int) -> None:
        with self._writing, preferring(self._spark, WIDE_ROW_SETTINGS):
            changes = materialize(batch, self._spark)
            dates = self._dates()
            if self._shows(dates):
                self._apply(changes, dates)
            else:
                self._store(changes)
                self._show_whole(dates)

    def _shows(self, dates: ReportDates) -> bool:
        return self.shown.note("dates") == str(dates)

    def _show_whole(self, dates: ReportDates) -> None:
        self.shown.replace(self._whole(dates), dates=str(dates))
