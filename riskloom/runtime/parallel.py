"""Run independent Spark actions concurrently, so that small stages do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, *funcs: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run ``funcs`` in a thread pool, at most ``at_once`` at a time if set, and return the results in order.

    The threads inherit the caller's job group and scratch scope. If any calls fail, the first exception in
    argument order is raised after all calls have finished.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Apply ``func`` concurrently to a small collection of items, at most ``at_once`` at a time if set."""
    return run_in_parallel(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
