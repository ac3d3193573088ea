"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance and operational settings only. They do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that takes its master and resource settings from ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned to split even small files across all cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
    }
    return build_session({**local_settings, **(settings or {})})


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent actions concurrently so that straggler tasks do not leave executors idle.

    Blocks until all actions finish. If any fail, raises the first exception in submission order.
    """
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            name: pool.submit(with_job_properties(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
