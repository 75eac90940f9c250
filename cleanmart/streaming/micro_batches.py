"""Idempotent micro-batch writes from a stream to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cleanmart.operators.rows import literal_rows
from cleanmart.operators.upsert import distinct_partitions, replace_partitions
from cleanmart.sources.inputs import stream_input
from cleanmart.sources.store import Draft, Manifest, Table, Warehouse

MICRO_BATCH = "micro_batch"


@dataclass(frozen=True)
class MicroBatchLog:
    """An append-only table partitioned by micro-batch. A replay overwrites an unpublished batch.

    The manifest tracks only the last published batch ID, and appends never read earlier batches.
    """

    table: Table

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch, unless a previous attempt already published it."""
        current = self.table.manifest()
        if current.properties.get(MICRO_BATCH, -1) >= batch_id:
            return
        df.write.mode("overwrite").parquet(
            f"{self.table.location}/{MICRO_BATCH}={batch_id}"
        )
        manifest = Manifest(current.version + 1, df.schema.jsonValue(), MICRO_BATCH)
        Draft(self.table, manifest).publish(**{MICRO_BATCH: batch_id})

    def read(self) -> DataFrame:
        """Read the rows of all published micro-batches."""
        manifest = self.table.published_manifest()
        schema = StructType.fromJson(manifest.schema).add(MICRO_BATCH, "long")
        df = self.table.spark.read.schema(schema).parquet(self.table.location)
        return df.filter(col(MICRO_BATCH) <= manifest.properties[MICRO_BATCH]).drop(
            MICRO_BATCH
        )


@dataclass(frozen=True)
class DedupStateStore:
    """Deduplication state for a stream, partitioned by a column whose value duplicates share.

    A micro-batch reads and rewrites only the partitions its rows belong to. The rewrite also
    compacts earlier batches, so the file count does not grow with the number of batches.
    """

    table: Table
    partition_by: str

    def recall(self, df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return earlier batches' state for the partitions in ``df``; ``None`` before any write."""
        if not self.table.exists():
            return None
        state_df = self.table.read(distinct_partitions(df, self.partition_by))
        return state_df.filter(col(MICRO_BATCH) < batch_id)

    def remember(self, df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the state, replacing rows from previous attempts at that batch."""
        state_df = df.withColumn(MICRO_BATCH, lit(batch_id).cast("bigint"))
        if previous_df := self.recall(df, batch_id):
            state_df = state_df.unionByName(previous_df)
        replace_partitions(self.table, state_df, self.partition_by).publish()


class StreamJob:
    """A streaming job whose checkpoint and tables are stored in a dedicated warehouse layer."""

    def __init__(self, spark: SparkSession, warehouse_dir: str | None, name: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.layer = f"streams/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to one of the job's tables."""
        return self.warehouse.table(self.layer, name)

    def ledger(self, name: str) -> MicroBatchLog:
        """Return a handle to one of the job's append-only tables."""
        return MicroBatchLog(self.table(name))

    def memory(self, name: str, partition_by: str) -> DedupStateStore:
        """Return a handle to one of the job's deduplication state stores."""
        return DedupStateStore(self.table(name), partition_by)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for reuse, in a table that later calls overwrite."""
        return self.table("current_batch").replace(df)

    def consume(
        self,
        input_dir: str,
        table_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch(df, batch_id)`` on each available micro-batch of an input table.

        On restart, an unfinished micro-batch is replayed with the same rows and ID. If no data has
        ever arrived, an empty batch with ID -1 is processed so that the job's tables exist.
        """
        stream_df = stream_input(self.spark, input_dir, table_name)
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                f"{self.warehouse.location}/{self.layer}/checkpoint",
            )
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if not self.table("current_batch").exists():
            process_batch(literal_rows(self.spark, [], stream_df.schema), -1)
