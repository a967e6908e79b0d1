"""Store a corpus as a single stream of token ids, with random access to any token without decoding its neighbours.

A store is a folder of two Parquet tables, so Spark's built-in writers and commit protocol work on any file system.
Each `segments` row holds about a megabyte of text as directly addressable codes, along with its document ids and
lengths. `directory` is written last and records the start position of each segment in the stream.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kintrace.llm import addressable_codes, blocks
from kintrace.llm.addressable_codes import Level
from kintrace.llm.corpus import doc_id, valid_utf8_text
from kintrace.llm.encoding import EncodingConfig, broadcast_encoder
from kintrace.operators.joins import skew_join

# Vocabularies assign low ids to frequent tokens, and most vocabularies fit in 16 bits.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_SEGMENT_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "levels array<struct<width: int, chunks: binary, continued: binary, ranks: binary>>"
)
_DIRECTORY_SCHEMA = "part int, offset long, n_tokens long, start long"
_SEGMENT_KEY = ["part", "offset"]
# Rows are large and already compact, so check the page size after every row and skip compression and dictionary encoding.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_PAGE_BITS = 18


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    widths: Sequence[int] = CHUNK_WIDTHS,
    encoding: EncodingConfig = EncodingConfig(),
) -> None:
    """Encode each `text` in full, append `end_id`, and write the token ids to a new store in ascending `doc_id` order.

    Texts are range-partitioned and sorted once. Each task encodes one partition (`part`) and computes `offset` relative
    to it, so the global prefix sum needs only one total per partition.

    A null or empty text is stored as just the end id. Rows with duplicate ids are all stored in a deterministic order,
    and null ids sort last. Empty input produces an empty store. An existing store is never overwritten. Encoding a text
    takes about 20 times its size in memory.
    """
    addressable_codes.validate_widths(widths)
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path, encoding)
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for block in blocks.row_blocks(batches):
            ids, bounds = get_encoder().ids(block["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            levels = [asdict(level) for level in addressable_codes.encode(ids, widths)]
            segment = (
                partition_id,
                offset,
                len(ids),
                block["doc_id"].to_pylist(),
                np.diff(bounds) + 1,
                levels,
            )
            yield pa.record_batch([[value] for value in segment], schema=schema)
            offset += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    texts = docs.select(doc_id(), valid_utf8_text()).withColumn("tie", xxhash64("text"))
    segments = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _SEGMENT_SCHEMA)
    )
    segments.write.options(**_WRITE_OPTIONS).parquet(f"{path}/segments")

    segment_sizes = _table(spark, path, "segments", _SEGMENT_SCHEMA).select(
        *_SEGMENT_KEY, "n_tokens"
    )
    partition_sizes = segment_sizes.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_start = F.sum("size").over(
        Window.partitionBy(lit(0)).orderBy("part")
    ) - col("size")
    directory = segment_sizes.join(
        partition_sizes.select("part", partition_start.alias("start")), "part"
    )
    directory.withColumn("start", col("start") + col("offset")).write.parquet(
        f"{path}/directory"
    )


def read_token_store(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return each stored document's `doc_id`, `start` position in the stream, `n_tokens` and `ids`, including the end id.

    `ids` is an array, or a binary value of little-endian unsigned 32-bit integers if `as_bytes` is set.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, levels in _iter_segments(batches):
            ids = addressable_codes.decode(levels, segment["n_tokens"])
            bounds = blocks.sizes_to_bounds(segment["lengths"])
            if as_bytes:
                ids = blocks.to_string_array(
                    ids.astype("<u4", copy=False).view(np.uint8), 4 * bounds
                ).view(pa.binary())
            else:
                ids = blocks.to_list_array(ids.astype(np.int64), bounds)
            columns = [
                pa.array(segment["doc_ids"], pa.int64()),
                segment["start"] + bounds[:-1],
                np.diff(bounds),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    partition_starts = (
        _table(spark, path, "directory", _DIRECTORY_SCHEMA)
        .where(col("offset") == 0)
        .select("part", "start")
    )
    # Safe to broadcast: there is one row per task that wrote the store, regardless of the number of documents.
    segments = _table(spark, path, "segments", _SEGMENT_SCHEMA).join(
        broadcast(partition_starts), "part"
    )
    output_schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return segments.withColumn("start", col("start") + col("offset")).mapInArrow(
        decode_partition, output_schema
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return the `token_id` at each distinct `position` in the stream. Null and out-of-range positions are dropped.

    Positions are matched to segments by a range join with `directory`, bucketed by page. Tokens are then read using the
    segment's rank directories.
    """
    spark = positions.sparkSession
    position = col("position")
    start = col("start")
    end = col("start") + col("n_tokens")
    pages = _table(spark, path, "directory", _DIRECTORY_SCHEMA).withColumn(
        "page", explode(_page_range(start, end))
    )
    requested = (
        positions.select(position.cast("long"))
        .distinct()
        .withColumn("page", shiftright(position, _PAGE_BITS))
    )
    matched = requested.join(pages, "page").where(
        (start <= position) & (position < end)
    )
    positions_by_segment = matched.groupBy(*_SEGMENT_KEY, "start").agg(
        collect_list(position).alias("positions")
    )

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, levels in _iter_segments(batches):
            token_positions = np.array(segment["positions"])
            ids = addressable_codes.values_at(
                levels, token_positions - segment["start"]
            )
            yield pa.record_batch({"position": token_positions, "token_id": ids})

    segments = _table(spark, path, "segments", _SEGMENT_SCHEMA).select(
        *_SEGMENT_KEY, "levels"
    )
    return skew_join(segments, positions_by_segment, _SEGMENT_KEY).mapInArrow(
        read_tokens, "position long, token_id long"
    )


def _table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{name}")


def _page_range(start: Column, end: Column) -> Column:
    return sequence(shiftright(start, _PAGE_BITS), shiftright(end - 1, _PAGE_BITS))


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[Level]]]:
    for batch in batches:
        for i in range(len(batch)):
            (segment,) = batch.slice(i, 1).to_pylist()
            yield segment, [Level(**level) for level in segment["levels"]]
