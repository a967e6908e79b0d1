"""Definitions shared by all operators: document keys, word splitting and the holdout split."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

WHITESPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table stored at `{directory}/{name}.parquet`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Like `text_or_empty`, but substitute the Unicode replacement character for invalid UTF-8."""
    return make_valid_utf8(text_or_empty()).alias("text")


def doc_key() -> Column:
    """Return the document join key. It is never null, and only rows with the same id and text share it."""
    return struct(doc_id().alias("id"), xxhash64(text_or_empty()).alias("hash")).alias(
        "doc_key"
    )


def to_keyed_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_key` and nest the input columns in a `row` struct to avoid name clashes with intermediate columns."""
    return docs.select(doc_key(), struct("*").alias("row"), *extra_columns)


def held_out() -> Column:
    """Flag rows in the 20% of ids held out for model evaluation. Null ids are never held out."""
    return (
        (crc32(doc_id().cast("string").cast("binary")) % 5)
        .eqNullSafe(0)
        .alias("held_out")
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if `func` uses it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{WHITESPACE}]")
