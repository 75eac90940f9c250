"""Examples of data quality checks and constraints beyond the built-in suite."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cleanmart.functions.numbers import in_range
from cleanmart.operators import checks, contracts, suite
from cleanmart.operators.cleanse import with_parsed
from cleanmart.operators.rows import union_with_label
from cleanmart.operators.suite import Audits, Check
from cleanmart.plans.warehouse.checklist import SOURCE_CHECKS
from cleanmart.plans.warehouse.models import Star
from cleanmart.plans.warehouse.rules import MAX_HOURS, DIMENSION_KEYS, typed_values
from cleanmart.sources.inputs import read_input
from cleanmart.sources.store import Warehouse


def audit_feed(spark: SparkSession, input_dir: str) -> Audits:
    """Run the timesheet checks on the update feed by substituting it for the timesheets table."""
    tables = {name: read_input(spark, input_dir, name) for name in DIMENSION_KEYS}
    tables["timesheets"] = read_input(spark, input_dir, "timesheet_updates")
    timesheet_checks = [check for check in SOURCE_CHECKS if check.table == "timesheets"]
    return suite.store_failures(Warehouse(spark), timesheet_checks, tables)


def feed_check_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report pass, warn or error for each timesheet check on the update feed."""
    return suite.check_outcomes(audit_feed(spark, input_dir))


def feed_failure_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sample invalid values for each timesheet check that fails on the update feed."""
    samples = suite.failure_samples(audit_feed(spark, input_dir))
    return samples.select("check_name", "column_name", "failures", "samples")


def redelivered_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the built-in uniqueness check on the update feed and return its audit table."""
    check = Check("unique", "feed", "update_id", checks.unique, {"column": "update_id"})
    tables = {"feed": read_input(spark, input_dir, "timesheet_updates")}
    return suite.store_failures(Warehouse(spark), [check], tables)[check]


@checks.RowCheck
def matches_pattern(column: str, pattern: str) -> Column:
    """Flag rows whose value is non-null and does not match a regular expression."""
    return ~col(column).rlike(pattern)


def malformed_employee_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find malformed employee IDs using a custom row check with arguments and a severity."""
    arguments = {"column": "employee_id", "pattern": r"\AE\d+\z"}
    check = Check(
        "shape",
        "timesheets",
        "employee_id",
        matches_pattern,
        arguments,
        severity="warn",
    )
    return suite.store_failures(Warehouse(spark), [check], Star.read(spark, input_dir))[
        check
    ]


def unknown_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the results of both foreign key checks, labelled by the column checked."""
    star = Star.read(spark, input_dir)
    orphans_by_key = {
        key: checks.find_orphan_keys(star.timesheets, key, star[parent])
        for parent, key in DIMENSION_KEYS.items()
    }
    return union_with_label(orphans_by_key, "column_name")


def incomplete_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return projects that would violate NOT NULL constraints on name and budget."""
    projects = Star.read(spark, input_dir).dim_projects
    return contracts.null_violations(projects, ["project_name", "budget"])


def feed_rule_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rule violations in the update feed without enforcing the rules."""
    feed = read_input(spark, input_dir, "timesheet_updates")
    rules = {
        "hours_range": in_range("hours", 0, MAX_HOURS),
        "date_not_null": isnotnull("date"),
        "worked_before_delivery": col("date") <= col("batch_date"),
    }
    return contracts.count_rule_violations(with_parsed(feed, typed_values(feed)), rules)
