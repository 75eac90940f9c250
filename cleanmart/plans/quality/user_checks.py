"""Example user-defined checks. Pass this module, or one like it, to ``--checks``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cleanmart.operators.checks import RowCheck
from cleanmart.operators.rows import literal_rows
from cleanmart.operators.suite import Check, check_outcomes
from cleanmart.plans.warehouse.audit import (
    check_sources_and_models,
    format_report_column,
    write_report,
)
from cleanmart.plans.warehouse.models import Star
from cleanmart.plans.warehouse.rules import MAX_HOURS, sum_hours
from cleanmart.sources.scratch import new_scratch_folder
from cleanmart.sources.store import Warehouse


@RowCheck
def id_format(column: str, letter: str) -> Column:
    """Flag non-null ids that do not consist of ``letter`` followed by one or more ASCII digits."""
    return ~col(column).rlike(rf"\A{letter}[0-9]+\z")


def daily_hours(facts: DataFrame, limit: int) -> DataFrame:
    """Find the days on which an employee's hours across all projects exceed ``limit``."""
    daily_totals = facts.groupBy("employee_id", "date").agg(
        sum_hours().alias("total_hours")
    )
    return daily_totals.filter(col("total_hours") > limit)


def _id_check(table: str, column: str, letter: str, severity: str) -> Check:
    arguments = {"column": column, "letter": letter}
    options = {
        "severity": severity,
        "sample": ("%s", column),
        "handling": "kept in dim, as given",
    }
    return Check("id_format", table, column, id_format, arguments, **options)


CHECKS = (
    _id_check("employees", "employee_id", "E", "error"),
    _id_check("projects", "project_id", "P", "warn"),
    Check(
        "daily_hours",
        "fct_timesheets",
        "hours",
        daily_hours,
        {"limit": MAX_HOURS},
        sample=("%s/%s", "employee_id", "date"),
        handling="kept in the fact",
    ),
)


def run_user_checks(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run user-defined and built-in checks, and return each check's outcome and report entry."""
    star = Star.read(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    star.share("fct_timesheets")
    audits = check_sources_and_models(star, warehouse, CHECKS).complete()
    report = write_report(audits, output_dir or new_scratch_folder(spark)).select(
        "check_name",
        "source_table",
        "column",
        col("failing_row_count").alias("reported_count"),
        col("sample_failing_values").alias("reported_samples"),
    )
    origins = literal_rows(
        spark,
        [
            (
                c.name,
                c.table,
                c.column,
                "user" if c in CHECKS else "built_in",
                format_report_column(c),
            )
            for c in audits
        ],
        "check_name string, source_table string, column_name string, origin string, column string",
    )
    return (
        origins.join(
            check_outcomes(audits), ["check_name", "source_table", "column_name"]
        )
        .join(report, ["check_name", "source_table", "column"], "left")
        .drop("column")
    )
