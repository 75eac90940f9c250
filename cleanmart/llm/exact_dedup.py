"""Exact deduplication with stateful Structured Streaming, using only DataFrame operations.

A file stream over the corpus keeps one RocksDB state entry per digest, with no expiry. Each entry
stores the occurrence count and the id and locator (file path and row index) of the document to
keep, but no text. When a digest occurs more than once, the text is read back from that location
and compared in full, so a hash collision cannot affect the result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    when,
)

from cleanmart.llm.staging import broadcast_if_small, stage
from cleanmart.operators.joins import join_group_summary
from cleanmart.session import overridden
from cleanmart.sources.scratch import new_scratch_folder

# Each locator includes a file path, so it takes a few hundred bytes.
MAX_BROADCAST_LOCATORS = 100_000

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise RocksDB preallocates several megabytes of local disk per partition, however small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalize_text(text: Column) -> Column:
    """Lowercase ASCII letters only, and replace null with an empty string."""
    text = coalesce(text, lit(""))
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(content, 256)


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _dedup_aggregates() -> list[Column]:
    return [
        F.max(struct("doc_id", "locator")).alias("keeper"),
        count("*").alias("copies"),
    ]


@dataclass(frozen=True)
class DedupStream:
    """Incrementally deduplicates the Parquet file or folder ``corpus``, checkpointing to ``state``.

    ``state`` must be a folder shared by all executors. The corpus is append-only: files may be
    added between runs, but not modified or deleted.
    """

    spark: SparkSession
    corpus: str
    state: str
    files_per_batch: int = 10_000
    digest: Callable[[Column], Column] = sha256

    def _described(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(
            col("doc_id").cast("long"),
            _row_locator(source_df).alias("locator"),
            normalize_text(col("text").cast("string")).alias("content"),
        ).withColumn("digest", self.digest(col("content")))

    def catch_up(self) -> None:
        """Ingest the files added since the last run into the state store, each exactly once."""
        reader = self.spark.readStream.schema(
            self.spark.read.parquet(self.corpus).schema
        )
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        parent, slash, name = self.corpus.rstrip("/").rpartition("/")
        stream_df = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            f"{parent}{slash}{{{name}}}"
        )
        agg_df = self._described(stream_df).groupBy("digest").agg(*_dedup_aggregates())
        with overridden(self.spark, _STATE_SETTINGS):
            writer = (
                agg_df.writeStream.outputMode("update")
                .format("noop")
                .trigger(availableNow=True)
            )
            writer.option("checkpointLocation", self.state).start().awaitTermination()

    def remembered(self) -> DataFrame:
        """Snapshot the state store: each ``digest`` with its ``keeper`` and ``copies`` count."""
        with overridden(self.spark, _STATE_SETTINGS):
            state_df = self.spark.read.format("statestore").load(self.state)
            return stage(
                state_df.select("key.digest", "value.*").toDF(
                    "digest", "keeper", "copies"
                )
            )

    def verdicts(self) -> DataFrame:
        """Ingest new files, then map every corpus row to the row kept from its duplicate group.

        Texts are compared after ASCII lowercasing, with null treated as empty. The row with the
        largest id is kept. Null ids sort lowest and ties go to the largest locator, so exactly one
        row is kept per distinct text. A corpus whose files have no rows yields an empty result.

        Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        self.catch_up()
        df = self._described(self.spark.read.parquet(self.corpus))
        is_candidate = col("copies") > 1
        df = join_group_summary(df, self.remembered(), "digest", "copies", ["locator"])
        df = stage(df.withColumn("content", when(is_candidate, col("content"))))
        resolved_df = (
            df.filter(~is_candidate)
            .drop("content")
            .unionByName(_resolve_hash_collisions(df.filter(is_candidate)))
        )
        return resolved_df.select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )


def _resolve_hash_collisions(candidates_df: DataFrame) -> DataFrame:
    """Compare each candidate's text with that of its ``keeper``, and regroup mismatches by text."""
    canonical_df = candidates_df.filter(col("locator") == col("keeper.locator"))
    canonical_df = canonical_df.select(
        "digest", "copies", col("content").alias("original")
    )
    variant = array_remove(array("content"), col("original")).alias("variant")
    compared_df = join_group_summary(
        candidates_df.drop("copies"), canonical_df, "digest", "copies", ["locator"]
    )
    compared_df = stage(compared_df.select("doc_id", "locator", "digest", variant))
    groups_df = compared_df.groupBy("digest", "variant").agg(*_dedup_aggregates())
    regrouped_df = join_group_summary(
        compared_df, groups_df, ["digest", "variant"], "copies", ["locator"]
    )
    return regrouped_df.drop("variant")


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Keep one full row per distinct text, as selected by ``DedupStream.verdicts``.

    The input is first written to scratch storage, because the stream needs a file source.
    """
    spark = documents_df.sparkSession
    corpus_path = new_scratch_folder(spark)
    documents_df.write.parquet(corpus_path)
    results_df = DedupStream(spark, corpus_path, new_scratch_folder(spark)).verdicts()
    duplicates_df = stage(results_df.filter(~col("kept")).select("locator"))
    corpus_df = spark.read.parquet(corpus_path)
    indexed_df = corpus_df.select(
        struct("*").alias("row"), _row_locator(corpus_df).alias("locator")
    )
    duplicates_df = broadcast_if_small(duplicates_df, MAX_BROADCAST_LOCATORS)
    return indexed_df.join(duplicates_df, "locator", "left_anti").select("row.*")
