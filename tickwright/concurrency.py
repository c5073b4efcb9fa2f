"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 16


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
