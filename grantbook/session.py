"""Spark session setup and recommended configuration for the jobs."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# Split skewed join partitions even if the next operator then needs an extra shuffle.
FORCE_SKEW_JOIN_CONF_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# The streaming queries that count distinct pairs keep more state than fits on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_CONF_KEY: "true",
    # Iterative jobs cycle through more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by ``conf``.

    Omit ``master`` under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("grantbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force the skew join optimization that the joins rely on, unless explicitly configured."""
    if spark.conf.get(FORCE_SKEW_JOIN_CONF_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_CONF_KEY, "true")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextlib.contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of a ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Call ``job(key)`` for each key in a thread pool, so independent Spark jobs share the cluster.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
