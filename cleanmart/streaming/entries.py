"""Incrementally maintain timesheet entries and their aggregates from the update stream.

Each micro-batch is upserted into a table holding the latest version of each entry. The affected
groups of a derived table are then recomputed from those versions, which retracts superseded hours
and makes batch replays idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cleanmart.operators.upsert import Scope
from cleanmart.plans.incremental.versions import (
    get_entry_table,
    validate_updates,
    get_valid_versions,
    get_latest_versions,
)
from cleanmart.plans.warehouse.catalog import MODELS
from cleanmart.plans.warehouse.models import Dimensions, entry_totals
from cleanmart.plans.warehouse.rules import MAX_HOURS, sum_hours, timesheet_id
from cleanmart.streaming.micro_batches import StreamJob


def stream_upsert_fact(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each entry into the enriched fact table."""
    job = StreamJob(spark, warehouse_dir, "fact")
    fact_table = get_entry_table(job.warehouse, job.layer, "fct_timesheets")
    dimensions = Dimensions.read(spark, input_dir)

    def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
        latest_df = job.hold(
            get_latest_versions(
                get_valid_versions(validate_updates(updates_df, dimensions))
            )
        )
        fact_table.upsert(
            dimensions.enrich(latest_df).select(timesheet_id(), "*")
        ).publish()

    job.consume(input_dir, "timesheet_updates", process_batch)
    return fact_table.read().select(*MODELS["fct_timesheets"].columns, "update_id")


def _maintain_summary(
    job: StreamJob,
    input_dir: str,
    table_name: str,
    group_cols: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Maintain ``table_name`` by rerunning ``summarize`` on the entries of each affected group."""
    entries = get_entry_table(job.warehouse, job.layer, "entries")
    summary = job.table(table_name)
    dimensions = Dimensions.read(job.spark, input_dir)

    def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
        versions_df = job.hold(
            get_valid_versions(validate_updates(updates_df, dimensions))
        )
        entries.upsert(versions_df).publish()
        affected_scope = Scope.of(versions_df, group_cols, "month")
        affected_scope.restate(
            summary, summarize(entries.read(affected_scope))
        ).publish()

    job.consume(input_dir, "timesheet_updates", process_batch)
    return summary.read()


def stream_monthly_hours(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain monthly entry counts, hours and headcount per project, with no late-data cutoff."""

    def aggregate_monthly(entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy("project_id", "month").agg(*entry_totals())

    job = StreamJob(spark, warehouse_dir, "monthly_hours")
    return _maintain_summary(
        job, input_dir, "monthly_hours", ["project_id"], aggregate_monthly
    )


def stream_overbooked_days(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag days on which an employee logs over 24 hours, clearing the flag once corrected."""

    def find_overbooked(entries_df: DataFrame) -> DataFrame:
        daily_df = entries_df.groupBy("employee_id", "date", "month").agg(
            sum_hours().alias("total_hours"),
            count("*").cast("int").alias("project_count"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
        return daily_df.filter(col("total_hours") > MAX_HOURS)

    job = StreamJob(spark, warehouse_dir, "overbooked_days")
    return _maintain_summary(
        job, input_dir, "open_flags", ["employee_id", "date"], find_overbooked
    ).drop("month")
