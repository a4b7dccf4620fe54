"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect job results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Window functions and JSON parsing are CPU-heavy per shuffled byte, so small partitions help.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Capturing the Python call site of every expression dominates build time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single refresh or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset when using spark-submit."""
    builder = SparkSession.builder.appName("tickwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether all of the session's executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent actions as concurrent Spark jobs.

    Returns their results in order. Waits for all actions to finish before raising the first
    failure, so a retry never races with an in-flight write.
    """
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
