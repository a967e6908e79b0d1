"""Materialization of intermediate results in the cluster's shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from kintrace.storage.files import SharedPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_MIN_TASK_BYTES = 4 << 20
_NARROW_ROWS_PER_TASK = 1_500_000

Materializer = Callable[[DataFrame], DataFrame]

_scope: ContextVar[SharedPath | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can read and write"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='kintrace-')}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch path in the shared folder, valid until the `scratch_scope` or application ends."""
    if scope := _scope.get():
        return f"{scope}/{purpose}-{uuid.uuid4().hex}"
    return str(
        SharedPath(spark, shared_folder(spark)).new_temporary_folder(
            f"kintrace-{purpose}"
        )
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so long-running jobs do not accumulate them."""
    with SharedPath(spark, shared_folder(spark)).holding_folder() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and gives downstream steps column pruning and size statistics for join planning. Pass
    `spark` to move a micro-batch out of its streaming session, where adaptive query execution is disabled.
    """
    spark = spark or rows.sparkSession
    folder = scratch_folder(spark, "step")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless the plan is a simple file scan, which is as cheap to read as a copy."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while (
        plan.nodeName() in ("Project", "Filter", "Repartition") and plan.deterministic()
    ):
        plan = plan.child()
    return (
        rows
        if plan.nodeName() == "LogicalRelation" and rows.inputFiles()
        else materialize(rows)
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame for the duration of the block, and delete its files on exit."""
    spark = rows.sparkSession
    with SharedPath(spark, shared_folder(spark)).holding_folder() as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For file-backed data, this is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce a materialized DataFrame according to its size. A single partition aggregates without a shuffle."""
    return df.coalesce(1 + estimate_size_bytes(df) // _MIN_TASK_BYTES)


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores and lets each task aggregate its share of narrow rows in memory."""
    return max(spark.sparkContext.defaultParallelism, rows // _NARROW_ROWS_PER_TASK)


@contextmanager
def caching() -> Iterator[Materializer]:
    """Yield a function that eagerly caches a DataFrame, with size statistics, until the block exits.

    This is faster than `materialize` for small steps over stored tables. Partitions on a lost executor are recomputed.
    """
    with ExitStack() as stack:

        def cache_eagerly(rows: DataFrame) -> DataFrame:
            stack.callback(rows.persist().unpersist)
            rows.write.format("noop").mode("append").save()
            return coalesce_by_size(rows.select("*"))

        yield cache_eagerly
