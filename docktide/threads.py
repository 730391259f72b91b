"""Thread pool helpers for I/O-bound work: file system calls and independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 32


def parallel_map(function: Callable, items: Iterable) -> list:
    """Map ``function`` over ``items`` in threads, keeping order. Errors are raised once running calls finish."""
    items = list(items)
    if len(items) < 2:
        return [*map(function, items)]
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        return [*pool.map(function, items)]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run ``steps`` concurrently in the caller's job group and return their results."""
    # A query stores its id and config in thread-local properties, so each step needs its own copy.
    return parallel_map(
        call, (inheritable_thread_target(spark)(step) for step in steps)
    )
