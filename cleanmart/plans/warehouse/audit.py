"""Data quality checks, their audit tables and the validation report. Checks never modify data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cleanmart.operators.rows import union_by_name, union_with_label
from cleanmart.operators.suite import (
    Audits,
    Check,
    CheckRun,
    check_outcomes,
    failure_samples,
    run_checks,
    store_failures,
)
from cleanmart.plans.warehouse.checklist import ALL_CHECKS, MART_CHECKS, SOURCE_CHECKS
from cleanmart.plans.warehouse.models import Star
from cleanmart.session import run_concurrently
from cleanmart.sources.csv import write_csv_file
from cleanmart.sources.inputs import ALL_SOURCE_COLUMNS
from cleanmart.sources.scratch import materialize, new_scratch_folder
from cleanmart.sources.store import Warehouse

REPORT_NAME = "validation_issues"


def report_location(output_dir: str) -> str:
    """Return the path of the validation report in the output directory."""
    return f"{output_dir}/{REPORT_NAME}.csv"


def format_report_column(check: Check) -> str:
    """Format a check's column for the report, showing foreign keys as ``column -> parent``."""
    parent = check.related.get("parent")
    return f"{check.column} -> {parent}" if parent else check.column


def write_report(audits: Audits, output_dir: str) -> DataFrame:
    """Summarize the audit tables of source and user checks as one CSV file, and return its rows."""
    audits = {check: df for check, df in audits.items() if check not in MART_CHECKS}
    column = col("column_name")
    for check in audits:
        if check.related:
            column = when(
                col("check_id") == check.id, format_report_column(check)
            ).otherwise(column)
    is_error = col("severity") == "error"
    issues = failure_samples(audits).select(
        "check_name",
        "source_table",
        column.alias("column"),
        when(is_error, "hard").otherwise("soft").alias("severity"),
        when(is_error, "rejected").otherwise("review").alias("status"),
        col("failures").alias("failing_row_count"),
        col("samples").alias("sample_failing_values"),
        "how_handled",
    )
    report = materialize(issues).orderBy(
        "severity", "source_table", "column", "check_name"
    )
    write_csv_file(report, report_location(output_dir), max_rows=len(audits))
    return report


def check_sources_and_models(
    star: Star, warehouse: Warehouse, user_checks: Sequence[Check] = ()
) -> CheckRun:
    """Run the nineteen built-in checks, plus user-defined checks on any raw table or model."""
    return run_checks(warehouse, [*ALL_CHECKS, *user_checks], star)


def _run_checks(
    check_name: str, spark: SparkSession, input_dir: str, warehouse_dir: str | None
) -> Audits:
    selected = [check for check in SOURCE_CHECKS if check.name == check_name]
    return store_failures(
        Warehouse(spark, warehouse_dir), selected, Star.read(spark, input_dir)
    )


def run_data_checks(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all nineteen checks, store the failing rows, and report pass, warn or error for each."""
    star = Star.read(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def check_marts() -> Audits:
        star.share("fct_timesheets")
        return store_failures(warehouse, MART_CHECKS, star)

    mart_audits, source_audits = run_concurrently(
        spark, [check_marts, lambda: store_failures(warehouse, SOURCE_CHECKS, star)]
    )
    return check_outcomes({**source_audits, **mart_audits})


def validation_report(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the sources, and report each failing check's count, samples and handling."""
    star = Star.read(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    audits = store_failures(warehouse, SOURCE_CHECKS, star)
    return write_report(audits, output_dir or new_scratch_folder(spark))


def check_not_null(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the full raw rows with a null in a required column, once per failing column."""
    failing_rows = union_by_name(
        df.withColumns(
            {"source_table": lit(check.table), "column_name": lit(check.column)}
        )
        for check, df in _run_checks(
            "not_null", spark, input_dir, warehouse_dir
        ).items()
    )
    return failing_rows.select("source_table", "column_name", *ALL_SOURCE_COLUMNS)


def check_unique(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the project and employee ids that are duplicated in their source."""
    audits = _run_checks("unique", spark, input_dir, warehouse_dir)
    return union_with_label(
        {check.table: df for check, df in audits.items()}, "source_table"
    )


def check_relationships(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the orphan key of every timesheet row with no matching employee or project."""
    audits = _run_checks("relationships", spark, input_dir, warehouse_dir)
    return union_with_label(
        {check.column: df for check, df in audits.items()}, "column_name"
    )


def check_accepted_values(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the roles that are not among the accepted values, with their row counts."""
    return union_by_name(
        _run_checks("accepted_values", spark, input_dir, warehouse_dir).values()
    )


def check_unique_natural_key(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the duplicate natural keys (employee, project, date) in the raw timesheets."""
    return union_by_name(
        _run_checks("unique_natural_key", spark, input_dir, warehouse_dir).values()
    )


def check_hours_in_range(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the timesheet rows whose hours are missing, non-numeric or out of range."""
    return union_by_name(
        _run_checks("hours_in_range", spark, input_dir, warehouse_dir).values()
    )


def check_date_parseable(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the timesheet rows whose date cannot be parsed in any accepted format."""
    return union_by_name(
        _run_checks("date_parseable", spark, input_dir, warehouse_dir).values()
    )


def check_invalid_budget(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the project rows whose budget is missing, not a valid amount or negative."""
    return union_by_name(
        _run_checks("invalid_budget", spark, input_dir, warehouse_dir).values()
    )
