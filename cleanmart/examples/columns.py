"""Examples of the column functions, showing results alongside the raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions.dates import month_start, parse_date, parse_date_lenient
from cleanmart.functions.numbers import (
    safe_ratio,
    strict_cast,
    try_decimal,
    try_double,
    zero_fill,
)
from cleanmart.functions.text import format_sample, surrogate_key
from cleanmart.plans.warehouse.models import Star
from cleanmart.sources.inputs import read_input


def budgets_as_decimals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw budgets as decimals, returning null on invalid input or overflow."""
    projects = read_input(spark, input_dir, "projects")
    return projects.withColumn("amount", try_decimal("budget", 12, 2))


def hours_as_doubles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw hours as unrounded doubles, as the range check does."""
    return read_input(spark, input_dir, "timesheets").withColumn(
        "unrounded", try_double("hours")
    )


def strictly_parsed_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw dates using the three formats accepted by staging."""
    return read_input(spark, input_dir, "timesheets").withColumn(
        "work_date", parse_date("date")
    )


def leniently_parsed_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw dates using the lenient formats accepted by the date check."""
    timesheets = read_input(spark, input_dir, "timesheets")
    return timesheets.withColumn("lenient_date", parse_date_lenient("date"))


def timesheets_with_surrogate_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the surrogate key to each raw row, so fact rows can be traced to their source."""
    key = surrogate_key("employee_id", "project_id", parse_date("date"))
    return read_input(spark, input_dir, "timesheets").withColumn("timesheet_id", key)


def timesheets_with_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the rollup month to each raw row."""
    timesheets = read_input(spark, input_dir, "timesheets")
    return timesheets.withColumn("month", month_start(parse_date("date")))


def budgets_or_zero(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return projects with missing or invalid budgets replaced by a decimal zero."""
    projects = Star.read(spark, input_dir).dim_projects
    return projects.withColumn("budget", zero_fill("budget", "decimal(12,2)"))


def budget_per_employee(spark: SparkSession, input_dir: str) -> DataFrame:
    """Divide each project's budget by its employee count, returning null if it has no employees."""
    ratio = safe_ratio("budget", "distinct_employees").alias("budget_per_employee")
    return Star.read(spark, input_dir).rpt_project_economics.select("project_id", ratio)


def hours_per_day_worked(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum staged hours by date and cast to the declared type, failing on overflow."""
    total = strict_cast(F.sum("hours"), "decimal(14,2)").alias("total_hours")
    return Star.read(spark, input_dir).stg_timesheets.groupBy("date").agg(total)


def formatted_budget_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each raw project's ID and budget as a validation report sample."""
    sample = format_sample("%s(%s)", "project_id", "budget")
    return read_input(spark, input_dir, "projects").withColumn("rendering", sample)
