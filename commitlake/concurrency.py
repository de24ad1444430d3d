"""Run independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_JOBS = 10


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``job`` over ``items`` concurrently, preserving order. Jobs inherit the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_JOBS) as pool:
        # Wrap the job separately for each item so that threads don't share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently and return their results in input order."""
    return parallel_map(spark, lambda job: job(), jobs)
