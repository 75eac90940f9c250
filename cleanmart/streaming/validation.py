"""Streaming validation of timesheet updates, deduplicated so that each update counts once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from cleanmart.functions.dates import utc_day
from cleanmart.operators.upsert import distinct_partitions
from cleanmart.plans.incremental.versions import validate_updates
from cleanmart.plans.warehouse.models import Dimensions
from cleanmart.plans.warehouse.rules import (
    ACCEPTED,
    fails_date_check,
    fails_hours_check,
    select_accepted_entries,
)
from cleanmart.session import run_concurrently
from cleanmart.streaming.micro_batches import DedupStateStore, StreamJob

# Alert when more than this percentage of a day's updates fail a quality check.
ALERT_PERCENT = 10


def deduplicate_updates(
    df: DataFrame, batch_id: int, state_store: DedupStateStore
) -> DataFrame:
    """Deduplicate updates within and across micro-batches. Assumes duplicates are exact copies."""
    seen_df = state_store.recall(df, batch_id)
    df = df.distinct()
    return df.join(seen_df, "update_id", "left_anti") if seen_df else df


def stream_validate_updates(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse each update and route it to ``accepted`` or, with its raw values, to ``quarantine``."""
    job = StreamJob(spark, warehouse_dir, "validated_updates")
    accepted_log = job.ledger("accepted")
    quarantine_log = job.ledger("quarantine")
    state_store = job.memory("seen_updates", "batch_date")
    dimensions = Dimensions.read(spark, input_dir)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_updates(updates_df, batch_id, state_store)
        validated_df = job.hold(
            validate_updates(new_df, dimensions).drop("known_employee", "known_project")
        )
        accepted_df = select_accepted_entries(
            validated_df, "update_id", "submitted_at", "batch_date"
        )
        rejected_df = validated_df.filter(col("status") != ACCEPTED).withColumnRenamed(
            "status", "reason"
        )
        writes = [
            partial(accepted_log.append, accepted_df, batch_id),
            partial(quarantine_log.append, rejected_df, batch_id),
            partial(
                state_store.remember,
                validated_df.select("update_id", "batch_date"),
                batch_id,
            ),
        ]
        run_concurrently(spark, writes)

    job.consume(input_dir, "timesheet_updates", process_batch)
    id_cols = ("update_id", "employee_id", "project_id")
    return (
        accepted_log.read()
        .select(*id_cols, "date", "hours", lit(ACCEPTED).alias("status"))
        .union(
            quarantine_log.read().select(*id_cols, "work_date", "work_hours", "reason")
        )
    )


def _flag_check_failures(updates_df: DataFrame) -> DataFrame:
    return updates_df.select(
        "update_id",
        utc_day("submitted_at").alias("submitted_on"),
        (isnull("employee_id") | isnull("project_id")).alias("missing_id"),
        fails_date_check("date").alias("bad_date"),
        fails_hours_check("hours").alias("bad_hours"),
    )


def _compute_daily_metrics(checks_df: DataFrame) -> DataFrame:
    has_failure = col("missing_id") | col("bad_date") | col("bad_hours")
    metrics_df = checks_df.groupBy("submitted_on").agg(
        count("*").alias("updates"),
        count_if("missing_id").alias("missing_ids"),
        count_if("bad_date").alias("bad_dates"),
        count_if("bad_hours").alias("bad_hours"),
        count_if(has_failure).alias("failing"),
    )
    return metrics_df.withColumn(
        "alert", col("failing") * 100 > col("updates") * ALERT_PERCENT
    )


def stream_quality_alerts(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain daily quality metrics, flagging days with a failure rate above ``ALERT_PERCENT``."""
    job = StreamJob(spark, warehouse_dir, "quality_alerts")
    state_store = job.memory("checked_updates", "submitted_on")
    daily_table = job.table("daily_figures")

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        checks_df = job.hold(
            deduplicate_updates(_flag_check_failures(updates_df), batch_id, state_store)
        )
        state_store.remember(checks_df, batch_id)
        days = distinct_partitions(checks_df, "submitted_on")
        metrics_df = _compute_daily_metrics(state_store.table.read(days))
        if daily_table.exists():
            metrics_df = metrics_df.union(
                daily_table.read().filter(~col("submitted_on").isin(days))
            )
        daily_table.replace(metrics_df)

    job.consume(input_dir, "timesheet_updates", process_batch)
    return daily_table.read()
