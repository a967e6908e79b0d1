"""Validate that Parquet files contain their declared columns, since Spark silently reads missing columns as null."""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kintrace.concurrency import parallel_map
from kintrace.storage.files import SharedPath

# Files up to this size are read whole by one task. Larger files are relatively few, so they are opened individually.
SMALL_FILE_BYTES = 32 << 20
# Up to this many files, reading footers on the driver is faster than launching a Spark job.
_MAX_DRIVER_FILES = 16
# Matches a Spark part file name and captures the ID of the write that produced it.
_SPARK_PART_FILE = re.compile(r".*/part-\d+-([0-9a-f-]{36})[^/]*$")
_PARTITION_FOLDER = re.compile(r"/(\w+)=")


def find_missing_columns(
    spark: SparkSession, path: str, files: Iterable[str], columns: Sequence[str]
) -> list[str]:
    """Return the columns missing from any of the `files` under `path`. Partition columns count as present.

    Files from the same Spark write share a schema, so only one footer is read per write. Externally delivered files
    are checked individually, on the executors if there are many.
    """
    sample_files, missing = (
        list(
            {
                _SPARK_PART_FILE.sub(r"\1", file): unquote(file) for file in files
            }.values()
        ),
        set(),
    )
    if len(sample_files) > _MAX_DRIVER_FILES:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        sample_files = [
            row.path
            for row in files_df.where(col("length") > SMALL_FILE_BYTES)
            .select("path")
            .collect()
        ]
        missing = _find_missing_on_executors(
            files_df.where(col("length") <= SMALL_FILE_BYTES), columns
        )

    def find_missing_in_file(file: str) -> set[str]:
        present = [
            *SharedPath(spark, file).parquet_columns(),
            *_PARTITION_FOLDER.findall(file),
        ]
        return {
            column
            for column in columns
            if column.lower() not in map(str.lower, present)
        }

    missing = missing.union(
        *(
            parallel_map(spark, find_missing_in_file, sample_files)
            if len(sample_files) > 1
            else map(find_missing_in_file, sample_files)
        )
    )
    return [column for column in columns if column in missing]


def _find_missing_on_executors(files: DataFrame, columns: Collection[str]) -> set[str]:
    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing = set()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                present = [
                    *pq.read_schema(content.as_buffer()).names,
                    *_PARTITION_FOLDER.findall(path),
                ]
                missing |= {
                    column
                    for column in columns
                    if column.lower() not in map(str.lower, present)
                }
        yield pa.record_batch({"name": pa.array(missing, pa.string())})

    return {
        row.name
        for row in files.select("path", "content")
        .mapInArrow(check_footers, "name string")
        .distinct()
        .collect()
    }
