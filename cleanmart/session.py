"""Spark session configuration and helpers for running independent Spark jobs concurrently."""

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

JOB_DEFAULTS = {
    # Timesheets compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Tasks are sized by compressed bytes, and rows are 10-20x larger in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Python worker memory scales with Arrow batch size, and long texts produce large batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = Lock()


def apply_job_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_DEFAULTS`` to the session without overriding configs that are already set."""
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in this context as soon as the write finishes.

    Contexts may overlap across threads. An existing session value for the config is respected.
    """
    with _shuffle_cleanup_lock:
        if (
            owns_conf := spark in _shuffle_cleanup_refcounts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            _shuffle_cleanup_refcounts[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, use the one that ``spark-submit`` provides."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("cleanmart")
    return apply_job_defaults(
        builder.config(map=defaults | (settings or {})).getOrCreate()
    )


def get_cli_session() -> SparkSession:
    """Return the ``spark-submit`` session for a CLI command, falling back to a local session."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session()


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(job, *args)``, which runs a Spark action asynchronously.

    Jobs inherit the caller's job group and scheduler pool. Exiting waits for all jobs to finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Every job runs to completion even if another fails; the first failure is raised afterwards.
    """
    with job_pool(spark) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]
