"""Spark session creation and configuration for the library's jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

_STARTUP_SETTINGS = {
    # Recording the Python call site of every expression costs more than planning small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat their plans. These two settings let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid a sort when every dimension partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_LOCAL_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # In local mode, listing on the driver is faster than running a job with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Settings are session-wide, so one thread must not unset a value that another relies on.
_settings_lock = threading.RLock()


def build_session(
    app_name: str = "orderlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding all library defaults.

    Cluster configuration also takes precedence over the defaults, except those needed at startup.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(
        spark, {"spark.sql.session.timeZone": "UTC", **recommended_settings(spark)}
    )
    return spark


def recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Return the runtime-configurable defaults for the session's mode (local or cluster)."""
    if not is_local(spark):
        return dict(_DEFAULTS)
    cores = str(spark.sparkContext.defaultParallelism)
    return {**_DEFAULTS, **_LOCAL_DEFAULTS, "spark.sql.shuffle.partitions": cores}


def object_store_settings(
    endpoint: str, access_key: str | None = None, secret_key: str | None = None
) -> dict[str, str]:
    """Return session settings that point ``s3a://`` paths at an S3-compatible store.

    If no keys are given, Hadoop uses its default credential provider chain.
    """
    options = {
        "endpoint": endpoint,
        "path.style.access": "true",
        "access.key": access_key,
        "secret.key": secret_key,
    }
    return {
        f"spark.hadoop.fs.s3a.{name}": value for name, value in options.items() if value
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set. Holds a lock, so keep the block short."""
    with _settings_lock:
        applied_keys = apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any ``settings`` not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
