"""Reports on schemas, keys and declared constraints. None of them blocks a build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from cleanmart.functions.numbers import in_range
from cleanmart.operators.checks import find_orphan_keys
from cleanmart.operators.cleanse import with_parsed
from cleanmart.operators.contracts import (
    any_null,
    compare_schema,
    count_rule_violations,
    key_violations,
)
from cleanmart.operators.rollups import period_rollup
from cleanmart.operators.rows import literal_rows, union_by_name, union_with_label
from cleanmart.operators.suite import Check, store_failures
from cleanmart.plans.warehouse.build import stage_models
from cleanmart.plans.warehouse.catalog import MODELS
from cleanmart.plans.warehouse.models import Star
from cleanmart.plans.warehouse.rules import (
    ENTRY_KEY,
    MAX_HOURS,
    parse_budget,
    sum_hours,
    typed_values,
)
from cleanmart.sources.inputs import input_location
from cleanmart.sources.store import Warehouse

MAX_MONTHLY_HOURS = 200

# Maps each input table to the model it would feed if loaded as is.
_INPUT_MODELS = {
    "employees": "dim_employees",
    "projects": "dim_projects",
    "project_extracts": "dim_projects",
    "timesheets": "int_timesheets_validated",
}

# Maps each rollup to the name of its foreign key constraint on the project dimension.
_ROLLUP_RULES = {
    "agg_hours_per_project": "agg_fkey",
    "agg_hours_per_project_monthly": "monthly_fkey",
    "rpt_project_economics": "economics_fkey",
}
_MEASURES = ("timesheet_count", "total_hours", "distinct_employees")


def contract_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the schemas of the inputs and the built fact table with their model contracts."""
    candidates = [
        (name, spark.read.parquet(input_location(input_dir, name)), model)
        for name, model in _INPUT_MODELS.items()
    ]
    candidates.append(
        ("fct_timesheets", Star.read(spark, input_dir).fct_timesheets, "fct_timesheets")
    )
    return literal_rows(
        spark,
        [
            (candidate, model, *column_result)
            for candidate, df, model in candidates
            for column_result in compare_schema(df, MODELS[model].contract)
        ],
        "candidate string, model string, column_name string, declared_type string,"
        " actual_type string, verdict string",
    )


def contract_primary_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find staged keys that would violate the grain of one entry per employee, project and day."""
    return key_violations(Star.read(spark, input_dir).stg_timesheets, ENTRY_KEY)


def _count_foreign_key_violations(
    rule: str, rows: DataFrame, key: str, parent: DataFrame
) -> DataFrame:
    orphan_counts = find_orphan_keys(rows, key, parent).select(lit(rule), "n_records")
    zero_row = literal_rows(
        rows.sparkSession, [(rule, 0)], "rule string, violations bigint"
    )
    return zero_row.union(orphan_counts)


def _count_star_violations(
    entries: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    entry_rules = {
        "hours_range": in_range("hours", 0, MAX_HOURS),
        "date_not_null": isnotnull("date"),
        "hours_not_null": isnotnull("hours"),
    }
    return union_by_name(
        [
            count_rule_violations(projects, {"budget_nonneg": col("budget") >= 0}),
            count_rule_violations(entries, entry_rules),
            _count_foreign_key_violations(
                "employee_fkey", entries, "employee_id", employees
            ),
            _count_foreign_key_violations(
                "project_fkey", entries, "project_id", projects
            ),
        ]
    )


def count_constraint_violations(star: Star) -> DataFrame:
    """Count the rows that violate each declared constraint in the raw tables and the marts."""
    raw_counts = _count_star_violations(
        with_parsed(star.timesheets, typed_values(star.timesheets)),
        star.employees,
        star.projects.withColumn("budget", parse_budget("budget")),
    )
    mart_counts = [
        _count_star_violations(
            star.fct_timesheets, star.dim_employees, star.dim_projects
        )
    ]
    for name, rule in _ROLLUP_RULES.items():
        rollup = star[name]
        measures_not_null = ~any_null(
            [column for column in _MEASURES if column in rollup.columns]
        )
        mart_counts.append(
            count_rule_violations(rollup, {"measures_not_null": measures_not_null})
        )
        mart_counts.append(
            _count_foreign_key_violations(rule, rollup, "project_id", star.dim_projects)
        )
    violations = union_with_label(
        {"raw": raw_counts, "marts": union_by_name(mart_counts)}, "layer"
    )
    return violations.groupBy("layer", "rule").agg(
        F.sum("violations").alias("violations")
    )


def declared_constraint_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count violations of unenforced range, not-null and key rules, before and after cleaning."""
    star = Star.read(spark, input_dir)
    star.share("fct_timesheets")
    stage_models(star, Warehouse(spark), ["dim_projects", *_ROLLUP_RULES])
    return count_constraint_violations(star)


def sum_within_limit(
    rows: DataFrame, owner: str, day: str, period: str, measure: str, limit: float
) -> DataFrame:
    """Sum ``measure`` per ``owner`` and day, week, month or year; return totals over ``limit``."""
    totals = period_rollup(
        rows, [owner], day, period, sum_hours(measure).alias("total_hours")
    )
    return totals.withColumnRenamed(period, "period_start").filter(
        col("total_hours") > limit
    )


def _hour_limit_check(name: str, period: str, limit: int, severity: str) -> Check:
    arguments = dict(
        owner="employee_id", day="date", period=period, measure="hours", limit=limit
    )
    return Check(
        name, "fct_timesheets", "hours", sum_within_limit, arguments, severity=severity
    )


HOUR_LIMIT_CHECKS = (
    _hour_limit_check("daily_hours", "day", MAX_HOURS, "error"),
    _hour_limit_check("monthly_hours", "month", MAX_MONTHLY_HOURS, "warn"),
)


def custom_check_hour_limits(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the days and months in which an employee exceeds the hour limit across all projects."""
    star = Star.read(spark, input_dir)
    star.share("fct_timesheets")
    audits = store_failures(Warehouse(spark, warehouse_dir), HOUR_LIMIT_CHECKS, star)
    failures_by_check = {
        check.name: df.select(lit(check.severity).alias("severity"), "*")
        for check, df in audits.items()
    }
    return union_with_label(failures_by_check, "check_id")
