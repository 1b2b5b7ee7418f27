"""Submit independent Spark jobs concurrently, so that short stages do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Return ``[func(item) for item in items]``, on threads that inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item: threads sharing one copy of the local properties would corrupt it.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run all callables concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda func: func(), funcs, len(funcs))
