"""Helpers for running independent Spark jobs concurrently and enforcing timeouts."""

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from threading import Event, Thread
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class DeadlineExceededError(TimeoutError):
    """Raised when an operation does not finish before its deadline."""


def parallel_map(
    spark: SparkSession,
    func: Callable[..., Any],
    *iterables: Iterable,
    max_workers: int = 8,
) -> list:
    """Map `func` in a thread pool. Threads inherit the caller's job group, scheduler pool and scratch scope."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), *args
            )
            for args in zip(*iterables, strict=True)
        ]
        return [future.result() for future in futures]


def run_with_timeout(
    spark: SparkSession, seconds: float | None, func: Callable[[Event], Any]
) -> Any:
    """Return the result of `func`, or raise `DeadlineExceededError` if it takes longer than `seconds`.

    On timeout, its running and future Spark jobs are cancelled, their tasks are interrupted, and the event passed to
    `func` is set. Other jobs are unaffected. A call that blocks outside Spark cannot be stopped, so it is left running
    in a daemon thread that does not prevent the process from exiting.
    """
    cancel_event = Event()
    future = Future()
    job_group = f"deadline-{uuid.uuid4().hex}"
    if seconds is None:
        return func(cancel_event)

    def run() -> None:
        try:
            spark.sparkContext.setJobGroup(
                job_group,
                f"work with a deadline of {seconds:g} s",
                interruptOnCancel=True,
            )
            future.set_result(func(cancel_event))
        except BaseException as error:
            future.set_exception(error)

    Thread(
        target=copy_context().run,
        args=[inheritable_thread_target(spark)(run)],
        daemon=True,
    ).start()
    if wait([future], seconds).done:
        return future.result()
    cancel_event.set()
    spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs(job_group)
    raise DeadlineExceededError(f"not finished within {seconds:g} seconds")
