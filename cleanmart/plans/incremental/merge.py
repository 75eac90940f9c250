"""Incremental merge of the weekly feed's new, late and corrected entries into fact and rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from cleanmart.functions.dates import month_start
from cleanmart.functions.numbers import safe_ratio
from cleanmart.operators.rollups import exact_count, exact_sum
from cleanmart.operators.rows import union_by_name
from cleanmart.operators.upsert import Scope, replace_partitions
from cleanmart.plans.incremental.progress import Increment, get_pending_increments
from cleanmart.plans.incremental.versions import (
    get_entry_table,
    validate_updates,
    get_valid_versions,
    get_latest_versions,
)
from cleanmart.plans.warehouse.catalog import MARTS, MODELS, QUARANTINE
from cleanmart.plans.warehouse.models import (
    Dimensions,
    Star,
    entry_totals,
    deduplicate_daily_entries,
)
from cleanmart.plans.warehouse.rules import (
    ACCEPTED,
    ASSIGNMENT_KEY,
    ENTRY_KEY,
    timesheet_id,
)
from cleanmart.session import job_pool, run_concurrently
from cleanmart.sources.inputs import read_input
from cleanmart.sources.scratch import materialize
from cleanmart.sources.store import Warehouse


def _validate_increment(increment: Increment, dimensions: Dimensions) -> DataFrame:
    return materialize(validate_updates(increment.rows, dimensions))


class MergedFact:
    """A fact table of accepted entries, loaded once and then updated incrementally from the feed.

    In addition to its hours and version, each entry records whether it was in the initial load
    (``in_export``) and the latest batch with a valid update for it (``last_batch``).
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.entries = get_entry_table(
            warehouse,
            MARTS,
            "fct_timesheets_merged",
            highest=("in_export", "last_batch"),
        )
        self.quarantine = warehouse.table(QUARANTINE, "timesheet_updates")

    def start(self, accepted: DataFrame) -> None:
        """Run the initial load if needed, keeping the lowest hours among duplicate entries."""
        self._load(deduplicate_daily_entries(accepted.repartition(*ASSIGNMENT_KEY)))

    def start_from(self, star: Star) -> None:
        """Like ``start`` for a ``Star``'s accepted entries, but deduplicate at the staging step."""
        self._load(star.accepted(deduplicate_daily_entries(star.stg_timesheets)))

    def _load(self, entries: DataFrame) -> None:
        if self.entries.settled.exists():
            return
        initial_columns = {
            "submitted_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("bigint"),
            "last_batch": lit(None).cast("date"),
            "month": month_start("date"),
            "in_export": lit(True),
        }
        self.entries.load(entries.withColumns(initial_columns)).publish()

    def apply(self, increment: Increment, dimensions: Dimensions) -> DataFrame:
        """Upsert an increment's valid updates, quarantine the others, and return the valid ones."""
        return self.apply_judged(increment, _validate_increment(increment, dimensions))

    def apply_judged(self, increment: Increment, validated: DataFrame) -> DataFrame:
        """Like ``apply``, for an increment whose updates already have a validation status."""
        rejected = validated.filter(col("status") != ACCEPTED).select(
            *increment.rows.columns, col("status").alias("reason")
        )
        versions = get_valid_versions(validated, col("batch_date").alias("last_batch"))
        quarantined, upserted = run_concurrently(
            self.spark,
            [
                lambda: replace_partitions(
                    self.quarantine, rejected, "batch_date", increment.days
                ),
                lambda: self.entries.upsert(
                    versions.withColumn("in_export", lit(False))
                ),
            ],
        )
        quarantined.publish()
        # Publish the upsert last, because it marks the increment as applied.
        upserted.publish(**increment.progress(upserted.table))
        return versions


def merge_timesheet_updates(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Upsert pending batches into the fact table and return its entries.

    The ``action`` column shows the feed's effect on each entry: kept, updated or inserted.
    """
    star = Star.read(spark, input_dir)
    fact = MergedFact(Warehouse(spark, warehouse_dir))
    feed = read_input(spark, input_dir, "timesheet_updates")
    # Validation publishes nothing, so it can run alongside the initial load. Upserts must wait.
    with job_pool(spark) as submit:
        initial_load = submit(fact.start_from, star)
        pending = get_pending_increments(
            fact.entries.recent, feed, "batch_date", increments
        )
        validation_futures = [
            submit(_validate_increment, increment, star) for increment in pending
        ]
        initial_load.result()
        for increment, future in zip(pending, validation_futures, strict=True):
            fact.apply_judged(increment, future.result())
    action = (
        when(isnull("update_id"), "kept")
        .when(col("in_export"), "updated")
        .otherwise("inserted")
        .alias("action")
    )
    return fact.entries.read().select(
        timesheet_id(), *ENTRY_KEY, "hours", "update_id", action
    )


def _monthly_rollup(entries: DataFrame) -> DataFrame:
    last_batch = F.max("last_batch").alias("last_batch")
    return entries.groupBy("project_id", "month").agg(*entry_totals(), last_batch)


def incremental_monthly_rollup(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Refresh the monthly project rollup, recomputing only the affected project-months.

    Distinct counts are not additive and cannot be updated from a delta, so each affected
    project-month is recomputed from its merged entries.
    """
    star = Star.read(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fact = MergedFact(warehouse)
    rollup = warehouse.table(MARTS, "agg_hours_per_project_monthly_merged")

    fact.start_from(star)
    if not rollup.exists():
        replace_partitions(
            rollup, _monthly_rollup(fact.entries.read()), "month"
        ).publish()
    feed = read_input(spark, input_dir, "timesheet_updates")
    for increment in get_pending_increments(rollup, feed, "batch_date", increments):
        scope = Scope.of(fact.apply(increment, star), ["project_id"], "month")
        restated = scope.restate(rollup, _monthly_rollup(fact.entries.read(scope)))
        restated.publish(**increment.progress(rollup))
    enriched = star.with_project(rollup.read(), "project_name")
    return enriched.select(
        *MODELS["agg_hours_per_project_monthly"].columns, "last_batch"
    )


def economics_version_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the economics report before and after the feed, returning the projects that changed.

    Both versions are computed in a single pass, with old and new hours on each entry.
    """
    star = Star.read(spark, input_dir)
    validated = validate_updates(
        read_input(spark, input_dir, "timesheet_updates"), star
    )
    exported = star.int_timesheets_validated.select(
        *ENTRY_KEY, col("hours").alias("exported")
    )
    latest_versions = get_latest_versions(get_valid_versions(validated)).select(
        *ENTRY_KEY, "hours"
    )

    merged_hours = coalesce(F.max("hours"), F.min("exported"))
    old_hours = col("old_hours")
    new_hours = col("new_hours")
    changed_projects = (
        union_by_name([exported, latest_versions])
        .groupBy(*ENTRY_KEY)
        .agg(F.sum("exported").alias("old"), merged_hours.alias("new"))
        .groupBy("project_id", "employee_id")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .groupBy("project_id")
        .agg(
            exact_sum("old").alias("old_hours"),
            exact_sum("new").alias("new_hours"),
            exact_count("old").alias("old_employees"),
            exact_count("new").alias("new_employees"),
        )
        .filter(
            (old_hours != new_hours) | (col("old_employees") != col("new_employees"))
        )
    )
    return star.with_project(changed_projects, "budget").select(
        "project_id",
        old_hours,
        new_hours,
        (new_hours - old_hours).cast("decimal(12,2)").alias("hours_change"),
        "old_employees",
        "new_employees",
        safe_ratio("budget", old_hours).alias("old_budget_per_hour"),
        safe_ratio("budget", new_hours).alias("new_budget_per_hour"),
    )
