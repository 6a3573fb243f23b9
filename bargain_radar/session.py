"""Helpers for creating a Spark session, overriding its config and running jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches reuse the same generated code, which does not fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_MAX_CONCURRENT_JOBS = 16


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from cluster config."""
    builder = SparkSession.builder.appName("bargain-radar")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime config within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def side_jobs() -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits actions to a thread pool, and wait for all of them on exit."""
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:

        def submit(action: Callable[[], Any]) -> Future:
            target = inheritable_thread_target(SparkSession.active())(action)
            futures.append(pool.submit(copy_context().run, target))
            return futures[-1]

        yield submit
        for future in futures:
            future.result()


def run_in_parallel(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use idle cores, and return their results in order."""
    with side_jobs() as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
