"""Project hours and budget reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    datediff,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    xxhash64,
)

from cleanmart.functions.dates import month_start
from cleanmart.functions.numbers import share, zero_fill
from cleanmart.operators.history import rolling_totals
from cleanmart.operators.ranking import allocate_cents, first_per_group
from cleanmart.operators.rows import union_with_label
from cleanmart.plans.warehouse.catalog import MARTS
from cleanmart.plans.warehouse.models import Star
from cleanmart.plans.warehouse.rules import HOURS_SUM_TYPE, sum_hours
from cleanmart.sources.store import Warehouse

TOP_CONTRIBUTORS = 3
ROLLING_WINDOW_DAYS = 28
YEAR_END = date(2024, 12, 31)

# A project is considered stalled after more than this many days without a timesheet entry.
MAX_IDLE_DAYS = 90

# HyperLogLog sketches use 2^14 registers, for a standard error of about 0.8%.
SKETCH_PRECISION = 14


def project_burn_down(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each project's cumulative hours and budget per hour, filling in inactive months."""
    star = Star.read(spark, input_dir)
    month = col("active_month")
    project_window = Window.partitionBy("project_id").orderBy(month)
    fill_until = coalesce(add_months(lead(month).over(project_window), -1), month)
    monthly_totals = (
        star.effort(month_start("date").alias("active_month"))
        .groupBy("project_id", month)
        .agg(sum_hours().alias("hours"))
        .withColumns(
            {"so_far": F.sum("hours").over(project_window), "quiet_until": fill_until}
        )
    )
    month_offsets = sequence(lit(0), months_between("quiet_until", month).cast("int"))
    return (
        star.with_project(monthly_totals, "budget")
        .withColumn("ahead", explode(month_offsets))
        .select(
            "project_id",
            add_months(month, "ahead").alias("month"),
            zero_fill(when(col("ahead") == 0, col("hours")), HOURS_SUM_TYPE).alias(
                "hours"
            ),
            col("so_far").cast(HOURS_SUM_TYPE).alias("cumulative_hours"),
            share("budget", "so_far").alias("budget_per_hour_to_date"),
        )
    )


def rolling_project_tempo(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each project's hours and exact distinct employee count over the trailing 28 days."""
    entries = Star.read(spark, input_dir).int_timesheets_validated
    return rolling_totals(
        entries, "project_id", "employee_id", "date", "hours", ROLLING_WINDOW_DAYS
    ).select(
        "project_id",
        "date",
        col("day_total").cast(HOURS_SUM_TYPE).alias("day_hours"),
        col("window_total").cast(HOURS_SUM_TYPE).alias("hours_28d"),
        col("window_members").alias("employees_28d"),
    )


def top_contributors_per_project(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top three employees by hours on each project, with their share of its hours."""
    star = Star.read(spark, input_dir)
    effort = star.effort()
    totals = effort.groupBy("project_id").agg(F.sum("hours").alias("project_hours"))
    order_by = [desc("hours"), "employee_id"]
    top_contributors = first_per_group(
        effort, ["project_id"], order_by, TOP_CONTRIBUTORS
    )
    return star.with_employee(
        top_contributors.join(totals, "project_id"), "name"
    ).select(
        "project_id",
        "position",
        "employee_id",
        col("name").alias("employee_name"),
        col("hours").cast(HOURS_SUM_TYPE).alias("total_hours"),
        share("hours", "project_hours").alias("hours_share"),
    )


def idle_funded_projects(
    spark: SparkSession, input_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """List the funded projects that had not started or had stalled as of the report date."""
    star = Star.read(spark, input_dir)
    activity = (
        star.int_timesheets_validated.filter(col("date") <= lit(as_of))
        .groupBy("project_id")
        .agg(F.max("date").alias("last_date"), F.sum("hours").alias("hours"))
    )
    not_started = isnull("last_date")
    idle_days = datediff(lit(as_of), "last_date")
    return (
        star.dim_projects.filter(col("budget") > 0)
        .join(activity, "project_id", "left")
        .filter(not_started | (idle_days > MAX_IDLE_DAYS))
        .select(
            "project_id",
            "project_name",
            "budget",
            when(not_started, "not_started").otherwise("stalled").alias("status"),
            "last_date",
            idle_days.alias("idle_days"),
            zero_fill("hours", HOURS_SUM_TYPE).alias("total_hours"),
        )
    )


def budget_allocation_by_role(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each project's budget across roles in proportion to hours, exact to the cent."""
    star = Star.read(spark, input_dir)
    hours_by_role = (
        star.with_employee(star.effort(), "role")
        .groupBy("project_id", "role")
        .agg(sum_hours().alias("total_hours"))
    )
    return allocate_cents(
        star.with_project(hours_by_role, "budget"),
        group="project_id",
        member="role",
        weight="total_hours",
        amount="budget",
        allocated="allocated_budget",
    ).drop("budget")


def hours_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate timesheets into a cube by project, role and quarter, with all subtotals."""
    star = Star.read(spark, input_dir)
    dims = {"project": "project_id", "role": "role", "quarter": "quarter"}
    grouped_by = concat_ws(
        "+", *(when(grouping(dims[label]) == 0, label) for label in dims)
    )
    measures = {
        "timesheet_count": F.sum("timesheet_count"),
        "total_hours": sum_hours(),
        "distinct_employees": count_distinct("employee_id"),
    }
    return (
        star.with_employee(
            star.effort(trunc("date", "quarter").alias("quarter")), "role"
        )
        .cube(*dims.values())
        .agg(
            when(grouped_by == "", "total").otherwise(grouped_by).alias("grouped_by"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grouped_by", *dims.values(), *measures)
    )


def estimate_distinct_staff(sketches: DataFrame) -> DataFrame:
    """Merge monthly staff sketches into distinct counts by ``month``, ``year`` and ``all`` time."""
    period_starts = {
        "month": col("month"),
        "year": trunc("month", "year"),
        "all": lit(None).cast("date"),
    }
    dfs = {
        grain: sketches.withColumn("period_start", day)
        for grain, day in period_starts.items()
    }
    return (
        union_with_label(dfs, "grain")
        .groupBy("project_id", "grain", "period_start")
        .agg(
            F.sum("timesheet_count").alias("timesheet_count"),
            hll_sketch_estimate(hll_union_agg("staff")).alias("approx_employees"),
        )
    )


def approx_distinct_staff(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a staff sketch per project and month, and estimate team sizes from the sketches.

    Distinct counts are not additive across months, but HyperLogLog sketches can be merged.
    """
    sketches = (
        Star.read(spark, input_dir)
        .effort(month_start("date").alias("month"))
        .groupBy("project_id", "month")
        .agg(
            F.sum("timesheet_count").alias("timesheet_count"),
            # Hash the IDs because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("employee_id"), SKETCH_PRECISION).alias("staff"),
        )
    )
    table = Warehouse(spark, warehouse_dir).table(MARTS, "project_staff_sketches")
    return estimate_distinct_staff(table.replace(sketches))
