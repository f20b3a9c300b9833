"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run ``jobs`` in a thread pool and return their results in input order.

    The threads inherit the caller's job group and tags, so cancellation propagates to their Spark jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        return list(
            pool.map(
                lambda job: job(),
                [inheritable_thread_target(spark)(job) for job in jobs],
            )
        )
