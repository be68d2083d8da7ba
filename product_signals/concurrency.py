"""Submit independent Spark jobs concurrently, so that small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item concurrently and return the results in input order.

    Jobs inherit the caller's job group, and exceptions propagate to the caller.
    """
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job gets its own copy of the caller's local properties, because Spark mutates them while a query runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run the given jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
