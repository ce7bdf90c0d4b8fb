"""Run independent Spark jobs concurrently to overlap query planning with task execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 8


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> Iterator[tuple[Item, Result]]:
    """Yield ``(item, result)`` pairs in completion order. Jobs inherit the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = {
            pool.submit(inheritable_thread_target(spark)(func), item): item
            for item in items
        }
        for future in as_completed(futures):
            yield futures[future], future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_all(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently and return the results in input order."""
    results = dict(
        run_concurrently(spark, lambda index: func(items[index]), range(len(items)))
    )
    return [results[index] for index in range(len(items))]
