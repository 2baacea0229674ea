"""Run independent Spark jobs concurrently."""

import functools
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_THREADS = 12


def run_concurrently(spark: SparkSession, task: Callable, items: Iterable) -> list:
    """Run ``task`` on each item in the caller's job group and return the results in input order.

    If a task fails, tasks that have not started yet are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_THREADS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return functools.reduce(DataFrame.unionByName, dfs)
