"""Spark session setup and helpers for running independent jobs concurrently."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect performance only, never results. Joins between growing tables have no
# broadcast hint: adaptive query execution broadcasts a side that is small at runtime, and
# otherwise splits skewed partitions.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark reports average block sizes above 2,000 shuffle partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 16


def session_builder(app_name: str = "starloom") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller configures the master and resource sizing."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
