"""Validation rules for timesheet entries, budgets and roles, shared by batch and streaming jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, isnull, when

from cleanmart.functions import ColumnOrName
from cleanmart.functions.dates import parse_date
from cleanmart.functions.numbers import in_range, try_decimal, zero_fill
from cleanmart.functions.text import surrogate_key
from cleanmart.operators import checks
from cleanmart.operators.cleanse import drop_unparsed, range_filter, require_keys
from cleanmart.operators.joins import flag_known

# Natural key: one entry per employee, project and day.
ENTRY_KEY = ("employee_id", "project_id", "date")

# An assignment is an employee-project pair. With at most about one entry a day, it has no hot keys.
ASSIGNMENT_KEY = ("employee_id", "project_id")

# The key column of each dimension source.
DIMENSION_KEYS = {"employees": "employee_id", "projects": "project_id"}

# Valid hours are greater than zero and at most this value.
MAX_HOURS = 24

# Job titles allowed in the employee source.
ACCEPTED_ROLES = (
    "Data Engineer",
    "Data Analyst",
    "Backend Engineer",
    "Data Scientist",
    "Product Manager",
    "Analytics Engineer",
    "DevOps Engineer",
    "Project Manager",
)

ACCEPTED = "accepted"

# Data type of summed hours in reports.
HOURS_SUM_TYPE = "decimal(18,2)"

# Raw columns, accessible by name.
RawColumns = DataFrame | Mapping[str, Column]


def parse_hours(column: ColumnOrName) -> Column:
    """Parse hours as ``decimal(5,2)`` without checking the allowed range."""
    return try_decimal(column, 5, 2)


def parse_budget(column: ColumnOrName) -> Column:
    """Parse a budget as ``decimal(12,2)``, allowing negative values."""
    return try_decimal(column, 12, 2)


def nullify_out_of_range_hours(hours: Column) -> Column:
    """Set hours outside the allowed range to null."""
    return when(in_range(hours, 0, MAX_HOURS), hours)


def fails_date_check(column: str) -> Column:
    """Flag raw dates that fail the quality check, which accepts more formats than staging."""
    return checks.date_parseable.fails(column)


def fails_hours_check(column: str) -> Column:
    """Flag raw hours that fail the quality check, which, unlike staging, does not round them."""
    return checks.number_in_range.fails(column, 0, MAX_HOURS)


def sum_hours(hours: ColumnOrName = "hours") -> Column:
    """Sum hours for a report, returning zero when there are no values."""
    return zero_fill(F.sum(hours), HOURS_SUM_TYPE)


def timesheet_id() -> Column:
    """Derive an entry's surrogate key from its natural key. The date must already be parsed."""
    return surrogate_key(*ENTRY_KEY).alias("timesheet_id")


def typed_values(raw: RawColumns) -> dict[str, Column]:
    """Parse a raw entry's ``date`` and ``hours`` without range checks."""
    return {"date": parse_date(raw["date"]), "hours": parse_hours(raw["hours"])}


def readings(raw: RawColumns) -> dict[str, Column]:
    """Return parsed ``work_date`` and ``work_hours`` columns to add alongside the raw ones."""
    return {f"work_{name}": value for name, value in typed_values(raw).items()}


def filter_valid_entries(raw: DataFrame) -> DataFrame:
    """Keep raw entries with both ids, a valid date and hours in range, adding parsed columns."""
    parsed_df = drop_unparsed(
        require_keys(raw, "employee_id", "project_id"), readings(raw)
    )
    return range_filter(parsed_df, "work_hours", 0, MAX_HOURS)


def validate_entries(
    entries: DataFrame, employees: DataFrame, projects: DataFrame, **options
) -> DataFrame:
    """Add a ``status`` column with each entry's first validation failure, or ``accepted``.

    ``entries`` must include the parsed columns from ``readings``. Out-of-range hours are set to
    null, and ``known_employee`` and ``known_project`` flag whether each id exists in its dimension.
    ``options`` are passed to ``lookup_join``.
    """
    status = (
        when(isnull("employee_id"), "missing_employee")
        .when(isnull("work_date"), "bad_date")
        .when(isnull("work_hours"), "bad_hours")
        .when(isnull("project_id"), "missing_project")
        .when(~col("known_employee"), "unknown_employee")
        .when(~col("known_project"), "unknown_project")
        .otherwise(ACCEPTED)
    )
    return (
        entries.withColumn("work_hours", nullify_out_of_range_hours(col("work_hours")))
        .transform(flag_known, "employee_id", employees, "known_employee", **options)
        .transform(flag_known, "project_id", projects, "known_project", **options)
        .withColumn("status", status)
    )


def select_accepted_entries(
    validated_df: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Select the accepted entries, replacing the raw date and hours with their parsed values."""
    return validated_df.filter(col("status") == ACCEPTED).select(
        "employee_id",
        "project_id",
        col("work_date").alias("date"),
        col("work_hours").alias("hours"),
        *extra_cols,
    )


def review_issues(source: str) -> Column:
    """Return an array of the data quality issues in a raw ``employees`` or ``projects`` row."""
    if source == "employees":
        issues = {"missing_name": isnull("name"), "missing_role": isnull("role")}
    else:
        issues = {
            "missing_name": isnull("project_name"),
            "invalid_budget": checks.valid_amount.fails("budget"),
        }
    return array_compact(array(*(when(cond, issue) for issue, cond in issues.items())))
