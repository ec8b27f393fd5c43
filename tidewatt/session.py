"""Spark session setup and concurrency helpers. The jobs are tuned for these settings but run in any session."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Searches run each candidate in its own scheduler pool, so that none is queued behind all of another's tasks.
    "spark.scheduler.mode": "FAIR",
    # The query plans are wide: cache their generated code, and avoid methods too large for the JVM to JIT-compile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative fits checkpoint repeatedly, so let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("tidewatt").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, at_once: int
) -> list:
    """Apply ``func`` to each item on up to ``at_once`` threads, to keep the cluster busy between one call's Spark jobs.

    If a call fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with :func:`map_concurrently` and return their results."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))


@contextmanager
def meanwhile(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a non-blocking ``submit(step, *args)`` function that runs steps sequentially on a background thread.

    Waits for all steps on exit, even if the ``with`` block fails. If the block succeeds, raises the first step error.
    """
    futures = []
    with ThreadPoolExecutor(1) as pool:
        yield lambda step, *args: futures.append(
            pool.submit(inheritable_thread_target(spark)(step), *args)
        )
    for future in futures:
        future.result()


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run this thread's Spark jobs, including those started via :func:`map_concurrently`, in a fair scheduler pool."""
    sc = spark.sparkContext
    property_key = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(property_key)
    sc.setLocalProperty(property_key, name)
    try:
        yield
    finally:
        sc.setLocalProperty(property_key, previous_pool)
