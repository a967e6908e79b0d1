"""Read the observation log as a stream and apply its micro-batches to stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kintrace.schemas import CLINICAL_TABLES, OBS_CHANGE
from kintrace.sources.records import Records, read_records, table_path
from kintrace.storage.bucketed import BucketedTable
from kintrace.storage.files import SharedPath
from kintrace.storage.targets import remove_superseded
from kintrace.storage.workspace import materialize, scratch_scope


def read_obs_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream observations from a folder's existing and new Parquet files. A single file is read as a bounded stream."""
    return read_stream(spark, path, CLINICAL_TABLES["obs"], files_per_batch)


def read_change_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream observation change events (edits, voids and deletes). See `read_obs_stream` for path handling."""
    return read_stream(spark, path, OBS_CHANGE, files_per_batch)


def read_record_streams(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> Records:
    """Read a folder's clinical tables as streams and its facility lookup tables as static DataFrames."""
    static_records = read_records(spark, folder)

    def read_table(name: str) -> DataFrame:
        if name not in CLINICAL_TABLES:
            return static_records.table(name)
        return read_stream(
            spark, table_path(folder, name), CLINICAL_TABLES[name], files_per_batch
        )

    return Records(read_table)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files with the given schema. See `read_obs_stream` for path handling."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if SharedPath(spark, path).is_file():
        # Spark's file source only accepts directories and globs, so use a glob that matches just this file.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    # By default Spark ignores files a week older than the newest one. Raise the limit so late files are never skipped.
    return reader.option("maxFileAge", "36500d").parquet(path).select(schema.names)


@dataclass(frozen=True)
class Target:
    """Storage and trigger settings for a streaming job.

    Attributes:
        folder: Location of the tables and checkpoint. Must be accessible cluster-wide and exclusive to this job.
        every: Processing-time trigger interval, such as '5 minutes'. If unset, the job processes the available data
            and returns, which suits scheduled runs.
        buckets: Number of buckets per table. By default, it is derived from each table's size.
        versions_kept: Number of table versions whose files are retained for readers. Every `versions_kept` batches,
            the job deletes the older versions it has written since it started.
    """

    folder: str
    every: str | None = None
    buckets: int | None = None
    versions_kept: int = 50

    def table(
        self, name: str, df: DataFrame, key: Sequence[str], index: Sequence[str] = ()
    ) -> BucketedTable:
        """Return a bucketed table in the job's folder with the schema of `df`."""
        return BucketedTable(
            df.sparkSession,
            f"{self.folder}/{name}",
            df.schema,
            key,
            index,
            self.buckets,
        )

    @contextmanager
    def running(
        self, changes: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> Iterator[StreamingQuery]:
        """Pass each micro-batch of new or updated rows to `process_batch` while the context is open.

        The last batch may be replayed after a restart.
        """

        def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(changes.sparkSession):
                process_batch(batch_df, batch_id)
            if (batch_id + 1) % self.versions_kept == 0:
                remove_superseded(changes.sparkSession, self.folder, self.versions_kept)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            changes.writeStream.outputMode("update")
            .foreachBatch(process_and_clean_up)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()
        try:
            yield query
        finally:
            query.stop()

    def for_each_batch(
        self, changes: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Start the query with `running` and block until it terminates."""
        with self.running(changes, process_batch) as query:
            query.awaitTermination()

    def upsert(self, changes: DataFrame, name: str, key: list[str]) -> DataFrame:
        """Upsert each micro-batch into a table by key and return the table's contents. Writes are idempotent."""
        table = self.table(name, changes, key)
        self.for_each_batch(
            changes,
            lambda batch_df, _: table.update(materialize(batch_df, table.spark)),
        )
        return table.read()
