"""Review queues for data stewards, and data quality trends over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    trunc,
    when,
)

from cleanmart.functions.numbers import zero_fill
from cleanmart.operators import checks
from cleanmart.operators.cleanse import require_keys
from cleanmart.operators.history import snapshot_calendar, build_validity_periods
from cleanmart.operators.ranking import first_per_group, shortlist
from cleanmart.operators.rows import union_with_label
from cleanmart.operators.suite import AUDIT_LAYER
from cleanmart.plans.warehouse.models import (
    Star,
    deduplicate_by_id,
    recompute_timesheet_id,
)
from cleanmart.plans.warehouse.rules import (
    ACCEPTED_ROLES,
    ASSIGNMENT_KEY,
    HOURS_SUM_TYPE,
    DIMENSION_KEYS,
    review_issues,
)
from cleanmart.sources.inputs import EXTRACTS, read_input
from cleanmart.sources.scratch import materialize
from cleanmart.sources.store import Warehouse

# An issue open for more than this many days is escalated from a warning to an error.
ESCALATE_AFTER_DAYS = 60

# A check raises an alert when its failure rate grows by more than this factor.
ALERT_FACTOR = 2

SAMPLE_SIZE = 3


def review_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """List deduplicated employees and projects that have review issues, with the hours affected."""
    star = Star.read(spark, input_dir)
    effort = star.effort()

    def build_queue(source: str, raw_value: Column) -> DataFrame:
        key = DIMENSION_KEYS[source]
        deduped = deduplicate_by_id(star[source], key)
        issues = deduped.withColumn("issue", explode(review_issues(source)))
        totals = effort.groupBy(key).agg(
            F.sum("timesheet_count").alias("entries"), F.sum("hours").alias("hours")
        )
        return issues.join(totals, key, "left").select(
            col(key).alias("member_id"),
            "issue",
            raw_value.cast("string").alias("raw_value"),
            zero_fill("entries", "bigint").alias("timesheet_count"),
            zero_fill("hours", HOURS_SUM_TYPE).alias("total_hours"),
        )

    queues = {
        "employees": build_queue("employees", lit(None)),
        "projects": build_queue(
            "projects", when(col("issue") == "invalid_budget", col("budget"))
        ),
    }
    return union_with_label(queues, "source_table")


def review_issue_aging(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a registry of review issues across extracts, escalating those left open too long."""

    def build_issue_periods(source: str) -> DataFrame:
        extracts = read_input(spark, input_dir, EXTRACTS[source])
        key = DIMENSION_KEYS[source]
        occurrences = require_keys(extracts, key).select(
            col(key).alias("member_id"),
            explode(review_issues(source)).alias("issue"),
            "extract_date",
        )
        calendar = snapshot_calendar(extracts, "extract_date")
        return build_validity_periods(occurrences.distinct(), calendar, "extract_date")

    age_days = datediff(coalesce("valid_to", "latest_day"), "valid_from")
    status = (
        when(isnotnull("valid_to"), "closed")
        .when(age_days > ESCALATE_AFTER_DAYS, "error")
        .otherwise("warn")
    )
    issues = union_with_label(
        {source: build_issue_periods(source) for source in EXTRACTS}, "source_table"
    )
    registry = issues.select(
        "source_table",
        "member_id",
        "issue",
        col("valid_from").alias("opened_on"),
        col("valid_to").alias("closed_on"),
        age_days.alias("age_days"),
        status.alias("status"),
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table(AUDIT_LAYER, "issue_registry")
        .replace(registry)
    )


def _count_failures_per_extract(
    extracts: DataFrame, key: str, **row_checks: Column
) -> DataFrame:
    """Count each extract's rows, duplicate and null ids, and row check failures in one scan."""
    row_checks = {"null_id": isnull(key), **row_checks}
    counts_by_id = extracts.groupBy("extract_date", key).agg(
        count("*").alias("copies"),
        *(count_if(condition).alias(name) for name, condition in row_checks.items()),
    )
    return counts_by_id.groupBy("extract_date").agg(
        F.sum("copies").alias("row_count"),
        count_if(isnotnull(key) & (col("copies") > 1)).alias("unique_id"),
        *(F.sum(name).alias(name) for name in row_checks),
    )


def check_history_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the dimension checks on every archived extract and alert on failure rate spikes."""
    employees = read_input(spark, input_dir, "employee_extracts")
    invalid_role = when(~col("role").isin(*ACCEPTED_ROLES), col("role"))
    invalid_role_counts = employees.groupBy("extract_date").agg(
        count_distinct(invalid_role).alias("accepted_role")
    )
    counts = {
        "employees": _count_failures_per_extract(
            employees, "employee_id", null_name=isnull("name"), null_role=isnull("role")
        ).join(invalid_role_counts, "extract_date"),
        "projects": _count_failures_per_extract(
            read_input(spark, input_dir, "project_extracts"),
            "project_id",
            null_name=isnull("project_name"),
            invalid_budget=checks.valid_amount.fails("budget"),
        ),
    }
    history = union_with_label(
        {
            source: wide_df.unpivot(
                ["extract_date", "row_count"], None, "check_id", "failures"
            )
            for source, wide_df in counts.items()
        },
        "source_table",
    )

    window = Window.partitionBy("source_table", "check_id").orderBy("extract_date")
    previous_failures = lag("failures").over(window)
    # Compare the two failure rates by cross-multiplying, using decimals to avoid overflow.
    scaled_rate = col("failures").cast("decimal(18,0)") * lag("row_count").over(window)
    scaled_threshold = (previous_failures * ALERT_FACTOR).cast("decimal(18,0)") * col(
        "row_count"
    )
    return history.select(
        "source_table",
        "extract_date",
        "check_id",
        "row_count",
        "failures",
        previous_failures.alias("previous_failures"),
        coalesce(scaled_rate > scaled_threshold, lit(False)).alias("alert"),
    )


def audit_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a deterministic sample of accepted entries, stratified by project and quarter.

    Entry ids are hashes, so taking the lowest ones gives a reproducible pseudo-random sample.
    Each assignment's entries are counted and ranked within their staging partitions. They are
    accepted or rejected together, so only the top-ranked rows need to be passed downstream.
    """
    star = Star.read(spark, input_dir)
    quarter = trunc("date", "quarter")
    stratum = ["project_id", "quarter"]
    order_by = ["timesheet_id", "hours"]
    staged = star.stg_timesheets.withColumn("quarter", quarter)
    candidates = shortlist(
        staged, [*ASSIGNMENT_KEY, "quarter"], order_by, SAMPLE_SIZE, "weight"
    )
    accepted = materialize(star.accepted(candidates.drop("quarter")))
    entries = recompute_timesheet_id(accepted).withColumn("quarter", quarter)
    stratum_sizes = entries.groupBy(*stratum).agg(F.sum("weight").alias("stratum_rows"))
    return (
        first_per_group(entries, stratum, order_by, SAMPLE_SIZE, "pick")
        .join(stratum_sizes, stratum)
        .select(
            *stratum,
            "pick",
            "timesheet_id",
            "employee_id",
            "date",
            "hours",
            "stratum_rows",
        )
    )
