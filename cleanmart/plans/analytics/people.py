"""Employee workload and time allocation reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    greatest,
    lead,
    lit,
    percentile_approx,
    trunc,
    when,
)

from cleanmart.functions.dates import is_weekend, month_start, weekdays_between
from cleanmart.operators.history import sessionize_days
from cleanmart.operators.joins import as_of_join
from cleanmart.plans.warehouse.models import Star, deduplicate_by_id
from cleanmart.plans.warehouse.rules import ASSIGNMENT_KEY, HOURS_SUM_TYPE, sum_hours
from cleanmart.sources.inputs import read_input

FULL_WEEK_HOURS = 40

# Maximum gap, in days, allowed within one continuous assignment.
MAX_GAP_DAYS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of the quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def employee_weekly_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report weekly hours, days worked, project count, weekend hours and overtime per employee."""
    star = Star.read(spark, input_dir)
    # Count days with a weekday bitmask to avoid a second distinct aggregation.
    weekday_bit = expr("shiftleft(1, weekday(date))")
    weekly_totals = star.int_timesheets_validated.groupBy(
        "employee_id", trunc("date", "week").alias("week_start")
    ).agg(
        bit_count(bit_or(weekday_bit)).alias("days_worked"),
        count_distinct("project_id").cast("int").alias("project_count"),
        sum_hours().alias("total_hours"),
        sum_hours(when(is_weekend("date"), col("hours"))).alias("weekend_hours"),
    )
    overtime = greatest(col("total_hours") - FULL_WEEK_HOURS, lit(0))
    return star.with_employee(weekly_totals, "role").select(
        "employee_id",
        "week_start",
        "role",
        "days_worked",
        "project_count",
        "total_hours",
        "weekend_hours",
        overtime.cast(HOURS_SUM_TYPE).alias("overtime_hours"),
    )


def timesheet_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find weekday gaps between each employee's entries, to follow up on missing timesheets."""
    entries = Star.read(spark, input_dir).int_timesheets_validated
    employee_window = Window.partitionBy("employee_id").orderBy("last_logged")
    missing_weekdays = weekdays_between(date_add("last_logged", 1), "next_logged")
    return (
        entries.select("employee_id", col("date").alias("last_logged"))
        .distinct()
        .withColumn("next_logged", lead("last_logged").over(employee_window))
        .withColumn("missing_weekdays", missing_weekdays)
        .filter(col("missing_weekdays") > 0)
    )


def assignment_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize timesheet entries into continuous assignment periods per employee and project."""
    entries = Star.read(spark, input_dir).int_timesheets_validated
    hours = sum_hours().alias("total_hours")
    sessions = sessionize_days(
        entries, ["employee_id", "project_id"], "date", MAX_GAP_DAYS, hours
    )
    return sessions.withColumnRenamed("days", "days_worked")


def hours_by_role_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly hours by each employee's role as of the work date, not their current role."""
    star = Star.read(spark, input_dir)
    extracts = read_input(spark, input_dir, "employee_extracts")
    role_history = deduplicate_by_id(extracts, "employee_id", "extract_date")
    join_options = {"spread_by": ASSIGNMENT_KEY, "keys_like": star.logged_ids}
    entries = as_of_join(
        star.int_timesheets_validated.drop("timesheet_id"),
        role_history.withColumnRenamed("role", "role_then"),
        key="employee_id",
        at="date",
        since="extract_date",
        value="role_then",
        **join_options,
    )
    is_reassigned = ~col("role_then").eqNullSafe(col("role"))
    return (
        star.with_employee(entries, "role", **join_options)
        .groupBy(month_start("date").alias("month"), "role_then")
        .agg(
            count("*").alias("timesheet_count"),
            sum_hours().alias("total_hours"),
            sum_hours(when(is_reassigned, col("hours"))).alias("reassigned_hours"),
        )
    )


def approx_daily_hours_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily hours worked, per role and month."""
    star = Star.read(spark, input_dir)
    daily_totals = star.int_timesheets_validated.groupBy("employee_id", "date").agg(
        (F.sum("hours") * 100).cast("bigint").alias("hundredths")
    )
    estimates = percentile_approx(
        "hundredths", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        star.with_employee(daily_totals, "role")
        .groupBy("role", month_start("date").alias("month"))
        .agg(
            count("*").alias("working_days"),
            *(
                (estimates[index].cast("decimal(18,0)") / 100)
                .cast(HOURS_SUM_TYPE)
                .alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
