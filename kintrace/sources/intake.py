"""Incrementally ingest many small Parquet files into one compacted table.

Executors decode each file independently, so a bad file does not affect the others. A file's rows and its outcome are
committed atomically, and the stored outcomes are the only state that later runs need to detect new files.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from kintrace import schemas
from kintrace.concurrency import parallel_map
from kintrace.operators.joins import skew_join
from kintrace.operators.shape import (
    conform_to_schema,
    create_small_table,
    union_by_name,
)
from kintrace.sources.footers import SMALL_FILE_BYTES
from kintrace.sources.ingest import laid_out
from kintrace.storage.versioned import VersionedTable, commit_together
from kintrace.storage.workspace import materialize

# `file_id` is a hash of the file's path, size and modification time; `digest` is a hash of its content.
OUTCOME_SCHEMA = schemas.columns(
    path=schemas.TEXT,
    file_id=schemas.ID,
    digest=schemas.TEXT,
    status=schemas.TEXT,
    reason=schemas.TEXT,
    bad_column=schemas.TEXT,
    rows_loaded=LongType(),
)

_VALIDATION_SCHEMA = schemas.columns(
    reason=schemas.TEXT, bad_column=schemas.TEXT, rows=LongType()
)
_FILE_SCHEMA = schemas.concat_schemas(
    schemas.columns(path=schemas.TEXT, digest=schemas.TEXT), _VALIDATION_SCHEMA
)
_ROWS_PER_FILE = 5_000_000

SchemaValidator = Callable[[pa.Schema], tuple[str, str] | None]


class Intake(NamedTuple):
    """Output tables for one source table: the accepted `rows` and the per-file ingestion `outcomes`."""

    rows: VersionedTable
    outcomes: VersionedTable

    @classmethod
    def of(cls, spark: SparkSession, target: str, table: str = "obs") -> "Intake":
        return cls(
            VersionedTable(
                spark, f"{target}/{table}", schemas.SOURCE_TABLES[table], grouped=True
            ),
            VersionedTable(
                spark, f"{target}/{table}_files", OUTCOME_SCHEMA, grouped=True
            ),
        )


def ingest_files(
    spark: SparkSession,
    folder: str,
    target: str,
    table: str = "obs",
    files_per_step: int = 20_000,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> Intake:
    """Validate new files under `folder` against the table's schema and append the rows of valid files to `target`.

    Columns are matched by name, ignoring order and case, and extra columns are dropped. A file is rejected as a whole
    with reason 'unreadable', 'missing_column', 'wrong_type', 'null_in_required_column' or 'duplicate' (same content
    as a loaded file). A rejected file is revalidated once it changes. A loaded path is never read again.

    Source files are never modified. Spark skips empty files and names starting with a dot or an underscore, so a
    sender can upload under such a name and rename when done. An interruption loses at most one batch of
    `files_per_step` files. Files larger than `small_file_bytes` are split across tasks by Spark's native reader and
    are not deduplicated.
    """
    intake = Intake.of(spark, target, table)
    validator = _make_schema_validator(table)
    file_id = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    files_df = files_df.withColumn("file_id", file_id)
    while True:
        version = intake.outcomes.version()
        processed_df = intake.outcomes.read(version)
        loaded_df = processed_df.where(col("status") == "loaded")
        new_files_df = files_df.join(processed_df, "file_id", "left_anti").join(
            loaded_df, "path", "left_anti"
        )
        batch = (
            new_files_df.select("path", "file_id", "length")
            .orderBy("path")
            .take(files_per_step)
        )
        if not batch:
            return intake

        large_files = [file for file in batch if file.length > small_file_bytes]
        dfs = parallel_map(
            spark,
            lambda file: _read_large_file(spark, file, table, validator),
            large_files,
        )
        if small_file_ids := [
            f"{file.file_id}L" for file in batch if file.length <= small_file_bytes
        ]:
            # Spark pushes file metadata filters down to the file listing, so other files are not opened.
            dfs.append(
                materialize(
                    _read_small_files(
                        files_df.where(f"file_id IN ({', '.join(small_file_ids)})"),
                        table,
                        validator,
                    )
                )
            )
        batch_df = union_by_name(dfs)
        outcomes_df = materialize(
            _resolve_outcomes(
                batch_df.where("file IS NOT NULL").select("file_id", "file.*"),
                loaded_df,
            )
        )
        accepted_df = outcomes_df.where(col("status") == "loaded")
        rows_df = skew_join(
            batch_df.where("row IS NOT NULL"), accepted_df, ["file_id"], "left_semi"
        ).select("row.*")
        staged = {intake.outcomes: intake.outcomes.stage_append(outcomes_df, version)}
        if row_count := accepted_df.agg(F.sum("rows_loaded")).first()[0]:
            compacted_df = rows_df.repartition(math.ceil(row_count / _ROWS_PER_FILE))
            staged[intake.rows] = intake.rows.stage_append(
                laid_out(compacted_df, table), intake.rows.version(version.number)
            )
        commit_together(staged)
        if len(batch) < files_per_step:
            return intake


def _make_schema_validator(table: str) -> SchemaValidator:
    """Build a validator that returns `(reason, column)` for an invalid file schema, or None for a valid one.

    The closure is serialized by value, so executors do not need this package installed.
    """
    expected_schema = to_arrow_schema(schemas.SOURCE_TABLES[table])

    def normalize_type(data_type: pa.DataType) -> str:
        data_type = (
            data_type.value_type if pa.types.is_dictionary(data_type) else data_type
        )
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "local time"
        return (
            "integer"
            if pa.types.is_integer(data_type)
            else str(data_type).removeprefix("large_")
        )

    def validate_schema(actual_schema: pa.Schema) -> tuple[str, str] | None:
        actual_types = {
            field.name.lower(): normalize_type(field.type) for field in actual_schema
        }
        for field in expected_schema:
            if field.name not in actual_types:
                return "missing_column", field.name
            if actual_types[field.name] not in (normalize_type(field.type), "null"):
                return "wrong_type", field.name
        return None

    return validate_schema


def _reader_output_schema(table: str) -> StructType:
    """Return the readers' schema: one `file` validation record per file, plus one `row` per row of a valid file."""
    return schemas.columns(
        file_id=schemas.ID, file=_FILE_SCHEMA, row=schemas.SOURCE_TABLES[table]
    )


def _read_small_files(
    files_df: DataFrame, table: str, judge: SchemaValidator
) -> DataFrame:
    output_schema = to_arrow_schema(_reader_output_schema(table))
    required_columns = schemas.REQUIRED_COLUMNS[table]
    row_type = output_schema.field("row").type

    def decode_file(content: pa.Buffer) -> pa.StructArray | tuple[str, str | None]:
        try:
            arrow_table = pq.ParquetFile(content, page_checksum_verification=True).read(
                use_threads=False
            )
            arrow_table.validate(full=True)
        except (OSError, ValueError, pa.ArrowNotImplementedError):
            return "unreadable", None
        if error := judge(arrow_table.schema):
            return error
        columns_by_name = dict(
            zip(map(str.lower, arrow_table.column_names), arrow_table.columns)
        )
        columns = []
        for field in row_type:
            if (
                field.name in required_columns
                and columns_by_name[field.name].null_count
            ):
                return "null_in_required_column", field.name
            try:
                columns.append(
                    columns_by_name[field.name].cast(field.type).combine_chunks()
                )
            except pa.ArrowInvalid:
                return "wrong_type", field.name
        return pa.StructArray.from_arrays(columns, fields=list(row_type))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"]
            ):
                decoded = decode_file(content.as_buffer())
                if isinstance(decoded, tuple):
                    file["reason"], file["bad_column"] = decoded
                else:
                    file["rows"] = row_count = len(decoded)
                    null_file_column = pa.nulls(
                        row_count, output_schema.field("file").type
                    )
                    yield pa.record_batch(
                        [
                            pa.repeat(file["file_id"], row_count),
                            null_file_column,
                            decoded,
                        ],
                        output_schema,
                    )
                yield pa.RecordBatch.from_pylist(
                    [{"file_id": file["file_id"], "file": file}], output_schema
                )

    hashed_df = files_df.select(
        "file_id", "path", sha2("content", 256).alias("digest"), "content"
    )
    return hashed_df.mapInArrow(decode_batches, _reader_output_schema(table))


def _read_large_file(
    spark: SparkSession, file: Row, table: str, judge: SchemaValidator
) -> DataFrame:
    expected_schema = schemas.SOURCE_TABLES[table]
    required_columns = schemas.REQUIRED_COLUMNS[table]

    def build_validation_df(
        reason: str | None, column: str | None, row_count: int | None = None
    ) -> DataFrame:
        record = (file.file_id, (file.path, None, reason, column, row_count), None)
        return create_small_table(spark, [record], _reader_output_schema(table))

    try:
        df = spark.read.parquet(file.path)
        if error := judge(to_arrow_schema(df.schema)):
            return build_validation_df(*error)
        df = conform_to_schema(df, expected_schema)
        # Counting each column's non-null values forces Spark to decode them all.
        counts = df.agg(
            count("*").alias("_rows"),
            *[count(name).alias(name) for name in expected_schema.names],
        ).first()
    except (Py4JJavaError, PySparkException):
        return build_validation_df("unreadable", None)
    if columns_with_nulls := [
        name for name in required_columns if counts[name] < counts["_rows"]
    ]:
        return build_validation_df("null_in_required_column", columns_with_nulls[0])
    rows_df = df.select(
        lit(file.file_id).cast("long").alias("file_id"), struct("*").alias("row")
    )
    return union_by_name([build_validation_df(None, None, counts["_rows"]), rows_df])


def _resolve_outcomes(validation_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Assign file statuses, deduplicating valid files by digest. Prefer a loaded file, then the smallest path."""
    sort_key = struct(col("status").isNull().alias("is_new"), "path")
    first_paths_df = (
        union_by_name([validation_df, loaded_df])
        .groupBy("digest")
        .agg(F.min(sort_key)["path"].alias("first_path"))
    )
    reason = coalesce("reason", when(col("first_path") != col("path"), "duplicate"))
    resolved_df = skew_join(
        validation_df, first_paths_df, ["digest"], "left"
    ).withColumn("reason", reason)
    is_valid = col("reason").isNull()
    status = when(is_valid, "loaded").otherwise("refused")
    row_count = when(is_valid, col("rows")).otherwise(0)
    return resolved_df.withColumns({"status": status, "rows_loaded": row_count}).to(
        OUTCOME_SCHEMA
    )
