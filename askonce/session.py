"""Spark session helpers: recommended configuration and sharing a session across threads."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting postings when joining them with cache partitions up to this size, or when
    # writing them to only a few output partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A micro-batch runs a few dozen stages. Keep their compiled code in the codegen cache so that
    # later batches and streams can reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column costs more than a small micro-batch does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "askonce", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are left to ``spark-submit``."""
    conf = SparkConf().setAll(list({**RECOMMENDED_CONF, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply :func:`set_defaults` within a block, e.g. to start a query that copies the config."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Stopping the caller's query cancels them too."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]
