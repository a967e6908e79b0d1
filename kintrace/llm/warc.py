"""Read web archives in the WARC format (ISO 28500) into DataFrames.

Records are parsed once, on Arrow batches. If parsing used Spark expressions, predicate pushdown would repeat it inside
every pushed-down filter.
"""

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, concat, get, lit
from pyspark.sql.pandas.types import from_arrow_schema

from kintrace.llm.blocks import BLOCK_BYTES

_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("record_id", "type", "url", "profile", "refers_to", "payload_digest"),
            pa.string(),
        ),
        "date": pa.timestamp("us", "UTC"),
        "truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under `path`, with the same output schema as `parse_records`.

    Each file is processed by a single task, one record at a time. Files named `*.gz` are streamed and can be any size.
    Other files are loaded into memory and must be under 2 GB. A corrupt file fails the read with an error that names it.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        )
        for name, chunks in groupby(rows, itemgetter(0)):
            stream = io.BufferedReader(
                _ChunkStream(chunk.as_buffer() for _, chunk in chunks)
            )
            decompressed = (
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2).startswith(_GZIP_MAGIC)
                else stream
            )
            try:
                yield from _parse_to_batches(_split_records(decompressed))
            except (EOFError, OSError, ValueError) as error:
                raise ValueError(f"{name} is not a whole WARC file: {error}") from error

    # Spark's text reader decompresses a gzip file sequentially in a single task and preserves the raw bytes.
    gzip_df = spark.read.text(path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.gz")
    chunks_df = gzip_df.select(
        "_metadata.file_path", concat(col("value").cast("binary"), lit(_BLANK_LINE))
    )
    whole_files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .where(~col("_metadata.file_name").endswith(".gz"))
    )
    return (
        whole_files_df.select("path", "content")
        .union(chunks_df)
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


class _ChunkStream(io.RawIOBase):
    """A readable stream over consecutive chunks of a file."""

    def __init__(self, chunks: Iterable[pa.Buffer]):
        self._pieces = (memoryview(chunk).cast("B") for chunk in chunks)
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or next(self._pieces, b"")
        data, self._rest = chunk[: len(buffer)], chunk[len(buffer) :]
        buffer[: len(data)] = data
        return len(data)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the raw WARC bytes in each row's `record` column.

    `record_id`, `type`, `url`, `profile`, `refers_to`, `payload_digest`, `date` and `truncated` come from the WARC
    header. For an HTTP response, `status` and `headers` (an array of lowercase `name` and `value` structs) are set, and
    `payload` is the raw response body. Otherwise `payload` is the entire content block. Missing or unparseable fields
    are null.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _parse_to_batches(
            record.as_py() or b"" for batch in batches for record in batch["record"]
        )

    return records.select(col("record").cast("binary")).mapInArrow(
        parse_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase `name`, or null if there is none."""
    return get(
        headers["value"], (array_position(headers["name"], name) - 1).cast("int")
    )


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    for header in stream:
        if not header.strip():
            continue
        if not header.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        while (line := stream.readline()).strip():
            header += line
        length = _parse_int(dict(_parse_headers(header)).get("content-length", ""))
        if length is None or len(block := stream.read(length)) < length:
            raise ValueError("a record does not have its declared length")
        yield header.rstrip() + _BLANK_LINE + block


def _parse_to_batches(records: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(_parse_record(record))
        batch_bytes += len(record) + len(_RECORD_SCHEMA)
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    header, _, content = record.partition(_BLANK_LINE)
    fields = dict(_parse_headers(header))
    row = {
        "record_id": fields.get("warc-record-id"),
        "type": fields.get("warc-type", "").lower() or None,
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "profile": fields.get("warc-profile"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "date": _parse_timestamp(fields.get("warc-date", "")),
        "truncated": "warc-truncated" in fields,
        "payload": content[: _parse_int(fields.get("content-length", ""))],
    }
    if row["payload"].startswith(b"HTTP/"):
        header, _, row["payload"] = row["payload"].partition(_BLANK_LINE)
        row["status"], row["headers"] = _parse_int(
            header.partition(b" ")[2][:3].decode("latin-1")
        ), _parse_headers(header)
    return row


def _parse_headers(header: bytes) -> list[tuple[str, str]]:
    """Parse the `name: value` lines after the first line, unfolding continuation lines that start with whitespace."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\n")[1:]
    )
    pairs = [line.split(":", 1) for line in lines if ":" in line]
    return [(name.strip().lower(), value.strip()) for name, value in pairs]


def _parse_int(text: str) -> int | None:
    return int(text) if text.isdecimal() and len(text) < 19 else None


def _parse_timestamp(text: str) -> datetime | None:
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None
