"""Run independent Spark actions concurrently so that small jobs share the cluster."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_THREADS = 24


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[Key, Callable[[], Result]],
    max_threads: int = MAX_THREADS,
) -> dict[Key, Result]:
    """Run the actions in a thread pool and return their results under the same keys.

    The threads inherit the caller's job group and scheduler pool. After a failure, actions that
    have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_threads)
    try:
        futures = {
            key: pool.submit(with_inherited_properties(spark, action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def with_inherited_properties(
    spark: SparkSession, action: Callable[[], Result]
) -> Callable[[], Result]:
    """Wrap an action so that it runs with the calling thread's Spark properties and tags."""
    return inheritable_thread_target(spark)(action)
