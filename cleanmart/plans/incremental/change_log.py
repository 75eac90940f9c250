"""An audit trail of the changes that each update batch made to the fact table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    isnotnull,
    lag,
    struct,
    when,
)

from cleanmart.functions.dates import month_start
from cleanmart.operators.cleanse import latest_by_key
from cleanmart.operators.joins import fits_broadcast
from cleanmart.operators.rows import union_by_name
from cleanmart.operators.upsert import Scope, filter_partitions, replace_partitions
from cleanmart.plans.incremental.progress import (
    Increment,
    get_applied_delivery_dates,
    get_pending_increments,
)
from cleanmart.plans.incremental.versions import (
    VERSION_COLUMNS,
    validate_updates,
    get_valid_versions,
)
from cleanmart.plans.warehouse.catalog import INTERMEDIATE, MARTS
from cleanmart.plans.warehouse.models import Dimensions, Star, deduplicate_daily_entries
from cleanmart.plans.warehouse.rules import ASSIGNMENT_KEY, ENTRY_KEY
from cleanmart.sources.inputs import read_input
from cleanmart.sources.store import Warehouse


def changes(history: DataFrame) -> DataFrame:
    """Return a row for each batch that inserted an entry or changed its hours.

    ``history`` holds each entry's latest version per batch, plus its initial hours under a null
    ``batch_date``. An entry therefore has at most one row per delivery date.
    """
    running_window = Window.partitionBy(*ENTRY_KEY).orderBy(
        asc_nulls_first("batch_date")
    )
    old_hours = col("old_hours")
    new_hours = col("winner.hours")
    return (
        history.withColumn(
            "winner", F.max(struct(*VERSION_COLUMNS, "hours")).over(running_window)
        )
        .withColumn("old_hours", lag(new_hours).over(running_window))
        .filter(isnotnull("batch_date") & ~new_hours.eqNullSafe(old_hours))
        .select(
            "batch_date",
            *ENTRY_KEY,
            when(old_hours.isNull(), "inserted").otherwise("corrected").alias("change"),
            old_hours,
            new_hours.alias("new_hours"),
            "winner.update_id",
        )
    )


def get_entry_history(scope: Scope, history: DataFrame) -> DataFrame:
    """Filter history to the entries in scope. Each has few rows, so no skew handling is needed."""
    keys = scope.groups.select(*ENTRY_KEY)
    history = filter_partitions(history, scope.partition_by, scope.partitions)
    lookup_keys = broadcast(keys) if fits_broadcast(keys) else keys
    return history.join(lookup_keys, list(ENTRY_KEY), "left_semi")


class ChangeLog:
    """The change log table, plus the initial entries and delivered versions it is derived from."""

    def __init__(self, warehouse: Warehouse):
        self.starting = warehouse.table(INTERMEDIATE, "starting_entries")
        self.versions = warehouse.table(INTERMEDIATE, "delivered_versions")
        self.log = warehouse.table(MARTS, "timesheet_change_log")

    def start(self, accepted: DataFrame) -> None:
        """Load the initial entries, unless they are already loaded."""
        if not self.starting.exists():
            entries = deduplicate_daily_entries(accepted.repartition(*ASSIGNMENT_KEY))
            entries = entries.withColumn("month", month_start("date"))
            replace_partitions(self.starting, entries, "month").publish()

    def apply(self, increment: Increment, dimensions: Dimensions) -> None:
        """Log an increment's changes.

        A late-arriving batch can alter what later batches changed, so their log rows are also
        recomputed for the affected entries.
        """
        valid = get_valid_versions(
            validate_updates(increment.rows, dimensions), "batch_date"
        )
        latest = latest_by_key(valid, [*ENTRY_KEY, "batch_date"], VERSION_COLUMNS)
        replace_partitions(
            self.versions, latest, "batch_date", increment.days
        ).publish()

        scope = Scope.of(self.versions.read(increment.days), ENTRY_KEY, "month")
        restated = changes(
            get_entry_history(
                scope, union_by_name([self.starting.read(), self.versions.read()])
            )
        )
        batch_dates = get_applied_delivery_dates(self.log).union(increment.days)
        affected_dates = sorted(
            day for day in batch_dates if day >= min(increment.days)
        )
        restated = restated.filter(col("batch_date").isin(affected_dates))
        if self.log.exists():
            unaffected = self.log.read(affected_dates).join(
                scope.groups, list(ENTRY_KEY), "left_anti"
            )
            restated = restated.unionByName(unaffected)
        draft = replace_partitions(self.log, restated, "batch_date", affected_dates)
        draft.publish(**increment.progress(self.log))


def timesheet_change_log(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Log the entries that each new delivery inserted or corrected, with old and new hours."""
    star = Star.read(spark, input_dir)
    change_log = ChangeLog(Warehouse(spark, warehouse_dir))
    change_log.start(star.int_timesheets_validated)
    feed = read_input(spark, input_dir, "timesheet_updates")
    for increment in get_pending_increments(
        change_log.log, feed, "batch_date", increments
    ):
        change_log.apply(increment, star)
    if not change_log.log.exists():
        change_log.apply(Increment([], feed), star)
    return change_log.log.read()
