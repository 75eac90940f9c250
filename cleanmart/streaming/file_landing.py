"""Streaming ingestion of uploaded CSV files into raw landing tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, sha2, xxhash64

from cleanmart.functions.numbers import zero_fill
from cleanmart.operators.rows import table_counts
from cleanmart.plans.warehouse.uploads import OK, read_records, with_file_status
from cleanmart.session import run_concurrently
from cleanmart.sources.inputs import SOURCE_COLUMNS
from cleanmart.streaming.micro_batches import StreamJob

# Dedup key: files with the same source and content are one delivery, regardless of ID or name.
_DELIVERY_KEY = ["source_table", "content_sha256"]

# Number of hash buckets that partition the seen digests. This must not change between runs.
DIGEST_BUCKETS = 32


def find_deliveries(files_df: DataFrame) -> DataFrame:
    """Deduplicate files into deliveries, each with its lowest ``file_id`` and digest ``bucket``.

    Only digests are shuffled, never the file content.
    """
    return (
        with_file_status(files_df)
        .withColumn("content_sha256", sha2("content", 256))
        .groupBy(*_DELIVERY_KEY, "status")
        .agg(F.min("file_id").alias("file_id"), count("*").alias("files"))
        .withColumn("bucket", pmod(xxhash64("content_sha256"), lit(DIGEST_BUCKETS)))
    )


def _mark_new(deliveries_df: DataFrame, seen_df: DataFrame | None) -> DataFrame:
    if seen_df is None:
        return deliveries_df.withColumn("is_new", lit(True))
    seen_keys_df = seen_df.select(*_DELIVERY_KEY, lit(False).alias("is_new"))
    return deliveries_df.join(seen_keys_df, _DELIVERY_KEY, "left").fillna(
        {"is_new": True}
    )


def stream_land_source_files(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each uploaded file exactly once, skipping duplicates and rejecting invalid files.

    The ``deliveries`` table logs every delivery with its status, including rejected ones.
    Returns cumulative totals per source.
    """
    job = StreamJob(spark, warehouse_dir, "uploads")
    delivery_log = job.ledger("deliveries")
    state_store = job.memory("seen_digests", "bucket")
    raw_logs = {source: job.ledger(source) for source in SOURCE_COLUMNS}
    is_new = col("is_new")
    is_valid = col("status") == OK

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        deduped_df = job.hold(find_deliveries(files_df))
        deliveries_df = job.hold(
            _mark_new(deduped_df, state_store.recall(deduped_df, batch_id))
        )
        accepted_df = files_df.join(
            deliveries_df.filter(is_new & is_valid), "file_id", "left_semi"
        )
        writes = [
            (delivery_log.append, deliveries_df.drop("bucket")),
            (
                state_store.remember,
                deliveries_df.filter(is_new).select(*_DELIVERY_KEY, "bucket"),
            ),
            *(
                (raw_logs[source].append, read_records(accepted_df, source))
                for source in raw_logs
            ),
        ]
        run_concurrently(spark, (partial(write, df, batch_id) for write, df in writes))

    job.consume(input_dir, "source_files", process_batch)
    totals_df = (
        delivery_log.read()
        .groupBy("source_table")
        .agg(
            F.sum("files").alias("files_seen"),
            (F.sum("files") - count_if(is_new)).alias("files_repeated"),
            count_if(is_new & is_valid).alias("files_landed"),
            count_if(is_new & ~is_valid).alias("files_rejected"),
        )
    )
    counts_df = table_counts(
        {source: log.read() for source, log in raw_logs.items()}, "source_table"
    )
    return totals_df.join(counts_df, "source_table", "left").select(
        *totals_df.columns, zero_fill("row_count", "bigint").alias("rows_landed")
    )
