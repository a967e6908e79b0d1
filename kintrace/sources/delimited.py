"""Read and write tables as UTF-8 CSV with a header row.

An empty field is null and a quoted empty field is ''. Values may contain line breaks, so the files are not
splittable: a large dump should be delivered as multiple files, as `write_delimited` produces.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from kintrace import schemas
from kintrace.storage.screened import ValidationResult, write_screened

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # With line separator auto-detection, the parser would rewrite carriage returns inside values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reported instead of a column name when a line has too few or too many fields.
WHOLE_LINE_MARKER = "(line)"


def write_delimited(
    df: DataFrame, output_dir: str, rows_per_file: int = 1_000_000
) -> None:
    """Write CSV files to a new directory so that every value round-trips through `parse_delimited`."""
    string_df = df.select(*[col(name).cast("string") for name in df.columns])
    string_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        output_dir
    )


def parse_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_columns: Collection[str] = (),
) -> DataFrame:
    """Parse CSV into typed rows, reporting each row's first invalid or missing value in `bad_column` and `bad_text`."""
    raw_schema = schemas.columns(
        **dict.fromkeys([*schema.names, "_line"], schemas.TEXT)
    )
    raw_df = (
        spark.read.schema(raw_schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord="_line",
        )
        # Spark reads any field equal to `nullValue` as null, even if quoted. A random sentinel preserves ''.
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )
    typed_columns = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }

    def build_error(column_name: str, text_column: str) -> Column:
        return struct(
            lit(column_name).alias("bad_column"), col(text_column).alias("bad_text")
        )

    error = when(col("_line").isNotNull(), build_error(WHOLE_LINE_MARKER, "_line"))
    for name, value in typed_columns.items():
        is_invalid = (
            value.isNull()
            if name in required_columns
            else value.isNull() & col(name).isNotNull()
        )
        error = error.when(is_invalid, build_error(name, name))
    parsed_df = raw_df.select(
        *[value.alias(name) for name, value in typed_columns.items()],
        error.alias("problem"),
    )
    return parsed_df.select(*typed_columns, "problem.*")


def load_delimited(
    spark: SparkSession, path: str, table_name: str, output_dir: str
) -> ValidationResult:
    """Load a CSV dump of a source table into a typed table, quarantining invalid rows."""
    parsed_df = parse_delimited(
        spark,
        path,
        schemas.SOURCE_TABLES[table_name],
        schemas.REQUIRED_COLUMNS[table_name],
    )
    return write_screened(
        parsed_df, output_dir, col("bad_column").isNotNull(), ["bad_column", "bad_text"]
    )
