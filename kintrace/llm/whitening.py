"""PCA whitening of embeddings: rotate and scale them so that their covariance is the identity.

The centred rows are packed into the blocks of a distributed MLlib `BlockMatrix`. Its transpose times itself is the
scatter matrix, whose size depends only on the embedding dimension and whose eigenvectors are computed on the driver. A
second product, with the whitening matrix, projects the rows. Beyond that, the driver sees only the block indices.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructType

from kintrace.llm.vectors import to_matrix, to_vectors, embedding, is_finite, vec_id
from kintrace.storage.workspace import materialize

BLOCK_ENTRIES = 1 << 19
# Each matrix multiplication task holds all of its blocks in memory at once.
_ENTRIES_PER_TASK = 1 << 21
# Components whose variance is below this fraction of the largest are treated as rounding noise.
_VARIANCE_TOLERANCE = 1e-12
_DENSE_MATRIX_TYPE = 1


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening model. Variances are population variances (divided by `count`).

    Holds the `count` and `sums` of the training vectors, their unit principal `directions` as columns, the
    corresponding `variances` in descending order, and the `total_variance` over all directions.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix that centred rows are multiplied by."""
        return self.directions / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def whiten(
    embeddings: DataFrame,
    components: int | None = None,
    block_entries: int = BLOCK_ENTRIES,
) -> tuple[DataFrame, WhiteningModel]:
    """Fit a whitening model and return each row's `vec_id` and `whitened` vector, along with the model.

    Keeps the top `components` (all by default), excluding any with zero variance. A single row, or identical rows,
    therefore yield empty vectors, and an empty input yields no rows. Each direction's sign is chosen so that its
    largest entry is positive. Directions with equal variance form an arbitrary orthogonal basis.

    Rows are dropped if their vector is null or empty, has a null or non-finite entry, or does not have the most common
    dimension. Rows are not deduplicated, and null and duplicate ids pass through. `block_entries` caps the number of
    entries per block and affects only performance.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    count, sums = _count_and_sums(valid_df)
    if not count:
        model = WhiteningModel(0, sums, np.empty((0, 0)), np.empty(0), 0.0)
        return apply_whitening(embeddings, model), model
    centred = _CentredRows.store(valid_df, sums / count, count, block_entries)
    covariance = centred.scatter() / count
    variances, directions = (values[..., ::-1] for values in np.linalg.eigh(covariance))
    # Rounding error in the mean alone can give identical rows this much apparent variance.
    noise_floor = max(
        _VARIANCE_TOLERANCE * variances[0],
        np.square(_VARIANCE_TOLERANCE * sums / count).sum(),
    )
    top_idx = np.flatnonzero(variances > noise_floor)[:components]
    signs = np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(variances))]
    )
    model = WhiteningModel(
        count,
        sums,
        (directions * signs)[:, top_idx],
        variances[top_idx],
        float(np.trace(covariance)),
    )
    return (
        centred.times(model.matrix)
        if len(top_idx)
        else apply_whitening(embeddings, model)
    ), model


def apply_whitening(
    embeddings: DataFrame, model: WhiteningModel, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Whiten embeddings with an already fitted model, dropping vectors whose dimension does not match it."""
    valid_df = _filter_valid_embeddings(embeddings).where(
        F.size("embedding") == len(model.sums)
    )
    if len(model.variances) and (count := valid_df.count()):
        return _CentredRows.store(
            valid_df, model.sums / model.count, count, block_entries
        ).times(model.matrix)
    return valid_df.select("vec_id", array().cast("array<double>").alias("whitened"))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(vec_id(), embedding()).where(
        is_finite(col("embedding")) & (F.size("embedding") > 0)
    )


def _count_and_sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and element-wise sums of the vectors with the most common dimension (the larger on a tie)."""
    entries = rows.select(F.size("embedding").alias("width"), posexplode("embedding"))
    totals = (
        entries.groupBy("width", "pos")
        .agg(F.count("*").alias("rows"), F.sum("col").alias("total"))
        .collect()
    )
    count, width = max(((row.rows, row.width) for row in totals), default=(0, 0))
    return count, np.array([row.total for row in sorted(totals) if row.width == width])


@dataclass(frozen=True)
class _CentredRows:
    """Mean-centred rows, materialized as `blocks` of `height` by `width`.

    Each block has an index `number` (less than `slots`), the `ids` of its rows, and its `matrix`.
    """

    blocks: DataFrame
    height: int
    width: int
    slots: int

    @classmethod
    def store(
        cls, rows: DataFrame, mean: np.ndarray, count: int, block_entries: int
    ) -> "_CentredRows":
        """Centre the rows and pack them into blocks without a shuffle, zero-padding each partition's last block."""
        width = len(mean)
        rows = rows.where(F.size("embedding") == len(mean))
        height = max(
            min(block_entries // width, count // (8 * rows.rdd.getNumPartitions())), 1
        )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _rebatch(batches, height):
                centred = np.zeros((height, width))
                centred[: len(block)] = to_matrix(block["embedding"], width) - mean
                ids = pa.ListArray.from_arrays([0, len(block)], block["vec_id"])
                yield pa.record_batch({"ids": ids, "matrix": _to_mllib_matrix(centred)})

        packed = rows.mapInArrow(
            build_blocks,
            StructType().add("ids", ArrayType(LongType())).add("matrix", MatrixUDT()),
        )
        # The low 33 bits of monotonically_increasing_id are the row's index within its partition.
        position_cols = {
            "task": spark_partition_id(),
            "turn": monotonically_increasing_id() % (1 << 33),
        }
        blocks = materialize(packed.withColumns(position_cols))
        num_tasks, stride = blocks.agg(F.max("task") + 1, F.max("turn") + 1).first()
        return cls(
            blocks.withColumn("number", col("task") * stride + col("turn")),
            height,
            width,
            num_tasks * stride,
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix X^T X. Unless the inner dimension is split, MLlib sends all blocks to one task."""
        tall = _to_block_matrix(
            self.blocks,
            col("number"),
            lit(0),
            (self.height, self.width),
            (self.slots, 1),
        )
        num_splits = max(
            math.ceil(self.slots * self.height * self.width / _ENTRIES_PER_TASK),
            _num_partitions(tall),
        )
        (product,) = _blocks_to_dataframe(
            tall.transpose().multiply(tall, num_splits)
        ).collect()
        return np.reshape(product.entries, (self.width, self.width), order="F")

    def times(self, projection: np.ndarray) -> DataFrame:
        """Multiply each row by a local matrix, returning its `vec_id` and the product as `whitened`.

        MLlib partitions a product as a square grid, so a single column of blocks would get only the square root of
        the tasks. The blocks are therefore arranged in a square, with `projection` replicated along a block diagonal.
        """
        side, block_id, (height, out_dim) = (
            math.isqrt(self.slots - 1) + 1,
            col("number"),
            (self.height, projection.shape[1]),
        )
        square = _to_block_matrix(
            self.blocks,
            floor(block_id / side),
            block_id % side,
            (height, self.width),
            (side, side),
        )

        def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("matrix", _to_mllib_matrix(projection))
                for batch in _rebatch(batches, 1)
            )

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, entries in zip(batch["ids"], batch["entries"]):
                    rows = entries.values.to_numpy().reshape(
                        (height, out_dim), order="F"
                    )[: len(ids)]
                    yield pa.record_batch(
                        {"vec_id": ids.values, "whitened": to_vectors(rows)}
                    )

        # The product runs with as many tasks as the operand with the most partitions.
        num_tasks = math.ceil(self.slots * height * self.width / _ENTRIES_PER_TASK)
        diagonal_ids = self.blocks.sparkSession.range(side, numPartitions=num_tasks)
        replicas = diagonal_ids.mapInArrow(
            replicate, StructType().add("id", LongType()).add("matrix", MatrixUDT())
        )
        diagonal = _to_block_matrix(
            replicas, col("id"), col("id"), projection.shape, (side, side)
        )
        product = _blocks_to_dataframe(square.multiply(diagonal)).withColumn(
            "number", col("row") * side + col("column")
        )
        with_ids = product.join(self.blocks.select("number", "ids"), "number").select(
            "ids", "entries"
        )
        return with_ids.mapInArrow(unpack_blocks, "vec_id long, whitened array<double>")


def _to_block_matrix(
    blocks: DataFrame,
    row: Column,
    column: Column,
    block_shape: tuple[int, int],
    grid_shape: tuple[int, int],
) -> JavaObject:
    """Build a JVM `BlockMatrix` directly. The Python wrapper would pickle every entry and cannot split a product."""
    indexed_blocks = blocks.select(
        struct(row.cast("long"), column.cast("long")), "matrix"
    )
    shape = (size * count for size, count in zip(block_shape, grid_shape))
    return callMLlibFunc("createBlockMatrix", indexed_blocks, *block_shape, *shape)


def _num_partitions(matrix: JavaObject) -> int:
    return matrix.blocks().getNumPartitions()


def _blocks_to_dataframe(block_matrix: JavaObject) -> DataFrame:
    """Return each block's `row` and `column` in the grid, and its `entries` in column-major order."""
    blocks = callMLlibFunc("getMatrixBlocks", block_matrix).toDF("place", "matrix")
    return blocks.select("place.*", unwrap_udt("matrix")["values"]).toDF(
        "row", "column", "entries"
    )


def _to_mllib_matrix(matrix: np.ndarray) -> pa.Array:
    """Encode a dense matrix as a single-element Arrow array with the `MatrixUDT` storage schema."""
    udt_type = to_arrow_type(MatrixUDT.sqlType())
    (height, width), entries = matrix.shape, matrix.ravel(order="F")
    fields = {
        "type": _DENSE_MATRIX_TYPE,
        "numRows": height,
        "numCols": width,
        "values": entries,
        "isTransposed": False,
    }
    return pa.StructArray.from_arrays(
        [pa.array([fields.get(f.name)], f.type) for f in udt_type],
        fields=list(udt_type),
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of exactly `size`. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None and len(buffer):
        yield buffer
