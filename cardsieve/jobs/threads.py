"""Concurrent execution of independent sequences of Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Each model fit or data load is a long sequence of short Spark jobs. Running a few concurrently keeps executors busy.
_MAX_THREADS = 4


def run_concurrently[T](
    spark: SparkSession, func: Callable[..., T], arg_tuples: Iterable[tuple]
) -> list[T]:
    """Call `func` with each argument tuple, in threads that inherit the caller's job group and tags."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in arg_tuples
        ]
        return [future.result() for future in futures]
