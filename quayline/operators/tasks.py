"""Utilities for running independent Spark jobs concurrently and shipping Python helpers to executors."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call `func` on each item concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run `steps` concurrently and return their results in order."""
    return list(run_in_parallel(spark, lambda step: step(), steps).values())


def runs_on_executors(function: Callable) -> Callable:
    """Register the helper's module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
