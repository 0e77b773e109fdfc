"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Tuning only: every job returns the same rows on a session without these settings.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default timestamp encoding has no min/max statistics for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loads and streams rerun the same plans, and the default of 100 cached classes is too small.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("martwright")
    builder = builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This improves utilisation, since the final tasks of one action rarely saturate a cluster. Waits
    for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        # Each action gets its own copy of the caller's job properties and context variables.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
