"""Helpers to limit disk usage in long jobs and avoid unnecessary shuffles of text."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

from cleanmart.session import overridden, get_shuffle_partitions
from cleanmart.sources.scratch import materialize

# Maximum number of rows to broadcast, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize rows in the shared scratch directory and clean up upstream shuffle files."""
    with overridden(rows.sparkSession, _STAGE_SETTINGS):
        return materialize(rows, within)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow DataFrame and broadcast it if small enough, to avoid shuffling text."""
    return broadcast(rows) if rows.count() <= max_rows else rows


def bucket_count(documents: DataFrame, bytes_per_bucket: int) -> int:
    """Return enough buckets to use all cores and average at most ``bytes_per_bucket`` of text."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    spark = documents.sparkSession
    min_buckets = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(ceil(total_bytes / bytes_per_bucket), min_buckets)
