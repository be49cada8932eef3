"""SparkSession setup for the CLI and a helper for running Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results. They split skewed join partitions, avoid sorting small
# join partitions, speed up and clean up checkpoints, and avoid recompiling generated code.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("daybook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with_spark_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(with_spark_context(action)) for action in actions]
    return [future.result() for future in futures]
