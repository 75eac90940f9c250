"""Row count and hours reconciliation from the sources through to the rollups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from cleanmart.functions.dates import month_start
from cleanmart.functions.numbers import share, zero_fill
from cleanmart.operators.cleanse import dedup_by_key, get_dropped_duplicates
from cleanmart.operators.rows import union_with_label
from cleanmart.plans.warehouse.build import publish_model
from cleanmart.plans.warehouse.catalog import DELIVERED_MARTS, QUARANTINE
from cleanmart.plans.warehouse.export import hours_column
from cleanmart.plans.warehouse.models import Star
from cleanmart.plans.warehouse.rules import (
    ACCEPTED,
    ASSIGNMENT_KEY,
    ENTRY_KEY,
    DIMENSION_KEYS,
    validate_entries,
    readings,
    review_issues,
    sum_hours,
    timesheet_id,
    select_accepted_entries,
)
from cleanmart.session import run_concurrently
from cleanmart.sources.scratch import materialize
from cleanmart.sources.store import Warehouse

_DROPPED_IN_STAGING = ("missing_employee", "bad_date", "bad_hours")
_OUTCOMES = ("invalid", "dangling", "review", "accepted")


def deduplicate_and_validate(star: Star) -> DataFrame:
    """Return one row per raw key, with its validation ``status`` and row count (``copies``)."""
    raw = star.timesheets
    deduped = dedup_by_key(
        raw, ENTRY_KEY, copies="copies", parse=readings, in_runs=True
    )
    options = {"spread_by": ASSIGNMENT_KEY, "keys_like": raw}
    return validate_entries(deduped, star.employees, star.projects, **options)


def quarantine_rejected_timesheets(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the accepted entries and quarantine all other raw rows with a rejection reason."""
    star = Star.read(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    raw = star.timesheets
    validated = materialize(deduplicate_and_validate(star))

    dropped = get_dropped_duplicates(raw, validated, ENTRY_KEY, "copies")
    duplicates = dropped.withColumn("reason", lit("duplicate"))
    rejected = validated.filter(col("status") != ACCEPTED).select(
        *raw.columns, "status"
    )
    star.use(
        "int_timesheets_validated",
        select_accepted_entries(validated).select(timesheet_id(), "*"),
    )
    quarantined, _ = run_concurrently(
        spark,
        [
            lambda: warehouse.table(QUARANTINE, "timesheets").replace(
                duplicates.union(rejected)
            ),
            lambda: publish_model(star, warehouse, "int_timesheets_validated"),
        ],
    )
    return quarantined


def _aggregate_by_outcome(
    deduped: DataFrame, fate: Column, judged_rows: Column
) -> DataFrame:
    """Count raw rows by outcome (``fate``). Copies beyond ``judged_rows`` count as duplicates."""
    row_counts = {
        "raw_rows": col("copies"),
        "duplicate_rows": col("copies") - judged_rows,
        **{
            f"{outcome}_rows": when(col("fate") == outcome, judged_rows)
            for outcome in _OUTCOMES
        },
    }
    return deduped.withColumn("fate", fate).agg(
        *(
            zero_fill(F.sum(expr), "bigint").alias(name)
            for name, expr in row_counts.items()
        )
    )


def source_row_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each source's raw rows by outcome: duplicate, invalid, dangling, review or accepted."""
    star = Star.read(spark, input_dir)
    counts = {}
    for source, key in DIMENSION_KEYS.items():
        is_null_key = isnull(key)
        in_review = size(review_issues(source)) > 0
        counts[source] = _aggregate_by_outcome(
            dedup_by_key(star[source], [key], copies="copies"),
            fate=when(is_null_key, "invalid")
            .when(in_review, "review")
            .otherwise("accepted"),
            judged_rows=when(is_null_key, col("copies")).otherwise(1),
        )
    status = col("status")
    outcome = (
        when(status.isin(*_DROPPED_IN_STAGING), "invalid")
        .when(status == ACCEPTED, "accepted")
        .otherwise("dangling")
    )
    counts["timesheets"] = _aggregate_by_outcome(
        deduplicate_and_validate(star), outcome, judged_rows=lit(1)
    )
    return union_with_label(counts, "source_table")


def project_quality_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report raw timesheet row counts and the reject rate per project and month."""
    raw_rows = col("raw_rows")
    return (
        deduplicate_and_validate(Star.read(spark, input_dir))
        .groupBy("project_id", month_start("work_date").alias("month"), "known_project")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(col("copies") - 1).alias("duplicate_rows"),
            count_if(col("status") == ACCEPTED).alias("accepted_rows"),
        )
        .withColumn("reject_rate", share(raw_rows - col("accepted_rows"), raw_rows))
    )


def _control_totals(model: DataFrame) -> DataFrame:
    hours = col(hours_column(model))
    if "hours" in model.columns:
        entry_count = count("*")
    elif "timesheet_count" in model.columns:
        entry_count = zero_fill(F.sum("timesheet_count"), "bigint")
    else:
        entry_count = lit(None).cast("bigint")
    return model.agg(
        count("*").alias("row_count"),
        entry_count.alias("entries"),
        sum_hours(hours).alias("total_hours"),
        count_distinct(when(hours > 0, col("project_id"))).alias("active_projects"),
    )


def reconcile_models(star: Star) -> DataFrame:
    """Compute each model's control totals independently and compare them with the fact table's."""
    names = ("int_timesheets_validated", *DELIVERED_MARTS)
    totals = union_with_label(
        {name: _control_totals(star[name]) for name in names}, "model"
    )
    # Collect one array element per model, so the totals are computed once and then compared.
    collected = totals.agg(collect_list(struct("*")).alias("models"))
    fact_totals = F.filter("models", lambda x: x["model"] == "fct_timesheets")[0]
    is_balanced = (
        (col("total_hours") == col("fact.total_hours"))
        & (col("active_projects") == col("fact.active_projects"))
        & (isnull("entries") | (col("entries") == col("fact.entries")))
    )
    comparison = collected.select(inline("models"), fact_totals.alias("fact"))
    return comparison.withColumn("balanced", is_balanced).drop("fact")


def mart_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile entry counts and hours across the accepted entries, fact table and rollups."""
    star = Star.read(spark, input_dir)
    star.share("int_timesheets_validated")
    return reconcile_models(star)
