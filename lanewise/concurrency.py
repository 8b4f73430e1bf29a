"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from statistics import median_low
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply `action` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def cache_capacity(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory of the active executors, in bytes."""
    sizes = [
        info.totalOnHeapStorageMemory()
        for info in spark._jsc.sc().statusTracker().getExecutorInfos()
    ]
    # Executors are identically sized. The driver is listed too, but only runs tasks when it is the sole entry.
    return median_low(sizes or [0]) * max(1, len(sizes) - 1)
