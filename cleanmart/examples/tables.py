"""Examples of the operators that clean, join, aggregate and sort tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cleanmart.operators import cleanse, joins, rollups
from cleanmart.operators.rows import project_rename, sort_rows
from cleanmart.plans.warehouse.models import Star, entry_totals, recompute_timesheet_id
from cleanmart.plans.warehouse.rules import (
    ASSIGNMENT_KEY,
    ENTRY_KEY,
    MAX_HOURS,
    parse_budget,
    parse_hours,
    typed_values,
)
from cleanmart.sources.inputs import read_input


def renamed_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename the raw employee columns to match the fact table."""
    employees = read_input(spark, input_dir, "employees")
    return project_rename(
        employees, employee_id="employee_id", employee_name="name", employee_role="role"
    )


def timesheets_with_non_null_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep raw rows with non-null employee and project IDs."""
    timesheets = read_input(spark, input_dir, "timesheets")
    return cleanse.require_keys(timesheets, "employee_id", "project_id")


def parsed_timesheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw dates and hours, dropping rows where either fails to parse."""
    timesheets = read_input(spark, input_dir, "timesheets")
    return cleanse.drop_unparsed(timesheets, typed_values(timesheets))


def timesheets_with_valid_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep raw rows whose rounded hours are greater than 0 and at most 24."""
    timesheets = read_input(spark, input_dir, "timesheets")
    parsed = cleanse.with_parsed(timesheets, {"hours": parse_hours("hours")})
    return cleanse.range_filter(parsed, "hours", 0, MAX_HOURS)


def projects_with_cleaned_budgets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Set unparseable or negative budgets to null, keeping every raw project row."""
    parsed = read_input(spark, input_dir, "projects").withColumn(
        "budget", parse_budget("budget")
    )
    return cleanse.nullify_invalid(parsed, "budget", col("budget") < 0)


def deduplicated_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate raw projects by ID, including the original row count for each ID."""
    projects = read_input(spark, input_dir, "projects")
    return cleanse.dedup_by_key(projects, ["project_id"], copies="copies")


def deduplicated_timesheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate raw timesheets by employee, project and unparsed date string."""
    return cleanse.dedup_by_key(read_input(spark, input_dir, "timesheets"), ENTRY_KEY)


def timesheets_with_known_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep raw rows whose employee and project IDs both exist in the parent tables."""
    star = Star.read(spark, input_dir)
    parent_tables = {"employee_id": star.employees, "project_id": star.projects}
    return joins.fk_filter(star.timesheets, parent_tables)


def staged_with_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich staged entries with dimension attributes, which are null for unmatched IDs."""
    star = Star.read(spark, input_dir)
    dimensions = {"employee_id": star.dim_employees, "project_id": star.dim_projects}
    options = {"spread_by": ASSIGNMENT_KEY, "keys_like": star.logged_ids}
    return recompute_timesheet_id(
        joins.star_enrich(star.stg_timesheets, dimensions, **options)
    )


def employees_with_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all employees with their total validated hours, including those with no entries."""
    star = Star.read(spark, input_dir)
    total_hours = rollups.exact_sum("hours").alias("total_hours")
    totals = star.effort().groupBy("employee_id").agg(total_hours)
    return joins.dim_preserving_join(star.dim_employees, totals, "employee_id")


def entries_per_project_and_role(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count fact rows by project and role. Null roles form their own group."""
    grouped = Star.read(spark, input_dir).fct_timesheets.groupBy(
        "project_id", "employee_role"
    )
    return grouped.agg(rollups.exact_count().alias("timesheet_count"))


def hours_per_employee(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact sum of validated hours per employee."""
    grouped = Star.read(spark, input_dir).effort().groupBy("employee_id")
    return grouped.agg(rollups.exact_sum("hours").alias("total_hours"))


def days_per_project(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact count of distinct work dates per project."""
    grouped = Star.read(spark, input_dir).int_timesheets_validated.groupBy("project_id")
    return grouped.agg(rollups.exact_distinct("date").alias("days_worked"))


def quarterly_project_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each project's entry count, hours and employee count by calendar quarter."""
    entries = Star.read(spark, input_dir).int_timesheets_validated
    return rollups.period_rollup(
        entries, ["project_id"], "date", "quarter", *entry_totals()
    )


def employees_sorted_by_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort employees with entries by total hours descending, breaking ties by ID."""
    return sort_rows(
        hours_per_employee(spark, input_dir), "-total_hours", "employee_id"
    )


def assignments_sorted_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return entry counts per employee and project, sorted by project, then employee."""
    assignments = Star.read(spark, input_dir).effort().drop("hours")
    return sort_rows(assignments, "project_id", "employee_id")
