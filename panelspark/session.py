"""SparkSession setup for the CLI and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("panelspark").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``actions``. The first exception is raised after all
    actions have finished. ``max_workers`` limits concurrency; by default all actions run at once.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max_workers or len(actions)) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    return [future.result() for future in futures]
