"""Spark session setup and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 8

# Spark runs one listing task per path, up to 10,000, and task overhead far exceeds the listing cost.
_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 64

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def start_session(app_name: str) -> SparkSession:
    """Get or create a session that optimizes skewed joins even at the cost of an extra shuffle.

    Unless already configured, partition discovery uses about one task per core (at least 64).
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )
    listing_tasks = max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    spark.conf.set(
        _LISTING_SETTING, spark.conf.get(_LISTING_SETTING, str(listing_tasks))
    )
    return spark


@contextmanager
def arrow_batch_size(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about `n_bytes` for jobs run inside the block."""
    previous_value = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, n_bytes)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, previous_value)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool, for work that blocks on Spark or storage I/O."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
