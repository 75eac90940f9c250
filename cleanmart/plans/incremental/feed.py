"""Freshness monitoring and late-arriving dimension handling for the update feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    when,
)

from cleanmart.functions.dates import month_start, parse_date, utc_day
from cleanmart.operators.joins import star_enrich
from cleanmart.plans.warehouse.catalog import INTERMEDIATE, QUARANTINE
from cleanmart.plans.warehouse.rules import filter_valid_entries
from cleanmart.session import run_concurrently
from cleanmart.sources.inputs import read_input
from cleanmart.sources.scratch import materialize
from cleanmart.sources.store import Warehouse

# An update counts as delayed if it is delivered more than this many days after submission.
MAX_DELIVERY_DAYS = 7


def feed_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each delivery's volume and lateness, and how far back it restates closed months."""
    submitted_on = utc_day("submitted_at")
    month = month_start("work_date")
    is_delayed = datediff("batch_date", submitted_on) > MAX_DELIVERY_DAYS
    return (
        read_input(spark, input_dir, "timesheet_updates")
        .groupBy("update_id", "batch_date", "submitted_at", "date")
        .count()
        .withColumn("work_date", parse_date("date"))
        .groupBy("batch_date")
        .agg(
            F.sum("count").alias("delivered_rows"),
            count("*").alias("updates"),
            F.max("submitted_at").alias("newest_submitted_at"),
            count_if(is_delayed).alias("delayed_updates"),
            count_if(month < month_start(submitted_on)).alias("backdated_updates"),
            count_distinct(month).cast("int").alias("months_touched"),
            F.min("work_date").alias("oldest_date"),
        )
    )


def late_dimension_recovery(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine updates with an unknown employee or project until it appears in an extract."""
    warehouse = Warehouse(spark, warehouse_dir)
    valid_updates = filter_valid_entries(
        read_input(spark, input_dir, "timesheet_updates").distinct()
    )
    first_seen_lookups = {
        f"{entity}_id": read_input(spark, input_dir, f"{entity}_extracts")
        .groupBy(f"{entity}_id")
        .agg(F.min("extract_date").alias(f"{entity}_since"))
        for entity in ("employee", "project")
    }

    both_matched = isnotnull("employee_since") & isnotnull("project_since")
    released_on = when(
        both_matched, greatest("batch_date", "employee_since", "project_since")
    )
    days_held = datediff(released_on, "batch_date")
    status = (
        when(days_held == 0, "immediate")
        .when(both_matched, "recovered")
        .otherwise("held")
    )
    routed = materialize(
        star_enrich(valid_updates, first_seen_lookups, spread_by=["update_id"])
        .withColumns(
            {"status": status, "released_on": released_on, "days_held": days_held}
        )
        .drop("date", "hours", "employee_since", "project_since")
    )

    is_held = col("status") == "held"
    writes = [
        partial(
            warehouse.table(INTERMEDIATE, "released_updates").replace,
            routed.filter(~is_held),
        ),
        partial(
            warehouse.table(QUARANTINE, "held_updates").replace, routed.filter(is_held)
        ),
    ]
    released, held = run_concurrently(spark, writes)
    return released.union(held).select(
        "update_id",
        "employee_id",
        "project_id",
        "batch_date",
        "status",
        "released_on",
        "days_held",
    )
