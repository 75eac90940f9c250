"""Dimension maintenance from periodic extracts, each a full snapshot of employees or projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cleanmart.operators.cleanse import latest_by_key
from cleanmart.operators.contracts import (
    Contract,
    ContractViolation,
    Field,
    publish_if_valid,
)
from cleanmart.operators.history import snapshot_calendar, build_validity_periods
from cleanmart.operators.rows import union_by_name
from cleanmart.plans.incremental.progress import (
    Increment,
    get_applied_delivery_dates,
    get_pending_increments,
)
from cleanmart.plans.warehouse.catalog import EMPLOYEE_FIELDS, MARTS
from cleanmart.plans.warehouse.models import (
    Dimensions,
    deduplicate_by_id,
    build_project_dimension,
    stage_projects,
)
from cleanmart.sources.inputs import EXTRACTS, read_input
from cleanmart.sources.store import Table, Warehouse

EMPLOYEE_ROSTER = Contract(
    "Everyone who was ever on file, with the attributes of their latest listing.",
    (
        *EMPLOYEE_FIELDS,
        Field("first_seen", "date", "The earliest extract that lists the employee."),
        Field("last_seen", "date", "The latest extract that lists the employee."),
        Field("is_active", "boolean", "Whether the latest extract lists the employee."),
    ),
    key=("employee_id",),
)


def get_latest_dimensions(spark: SparkSession, input_dir: str) -> Dimensions:
    """Build the dimensions from the latest employee extract and the latest project extract."""

    def get_latest_extract(extracts: DataFrame) -> DataFrame:
        latest_date = extracts.select(F.max("extract_date")).scalar()
        return extracts.filter(col("extract_date") == latest_date).drop("extract_date")

    archives = {
        source: read_input(spark, input_dir, name) for source, name in EXTRACTS.items()
    }
    return Dimensions(
        {source: get_latest_extract(extracts) for source, extracts in archives.items()}
    )


def apply_employee_extracts(roster: Table, increment: Increment) -> None:
    """Upsert extracts into the roster, keeping the latest record regardless of load order.

    An extract is reprocessed when it has gained rows, so incoming records take precedence over
    those previously loaded from the same extract.
    """
    extract_date = col("extract_date")
    employees = deduplicate_by_id(increment.rows, "employee_id", "extract_date").select(
        "employee_id",
        "name",
        "role",
        extract_date.alias("first_seen"),
        extract_date.alias("last_seen"),
    )
    employees = employees.withColumn("is_fresh", lit(True))
    if roster.exists():
        employees = union_by_name([employees, roster.read().drop("is_active")])
    latest_date = max(
        get_applied_delivery_dates(roster).union(increment.days), default=None
    )
    merged = latest_by_key(
        employees,
        ["employee_id"],
        ["last_seen", "is_fresh"],
        first_seen=F.min("first_seen"),
    ).drop("is_fresh")
    merged = merged.withColumn("is_active", col("last_seen") == lit(latest_date))
    result = publish_if_valid(
        roster, merged, EMPLOYEE_ROSTER, **increment.progress(roster)
    )
    if not result.published:
        raise ContractViolation(
            f"the employee roster is not published: {result.violations}"
        )


def upsert_employee_dimension(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Apply new extracts to the employee dimension, soft-deleting employees who have left."""
    roster = Warehouse(spark, warehouse_dir).table(MARTS, "dim_employees_roster")
    extracts = read_input(spark, input_dir, "employee_extracts")
    for increment in get_pending_increments(
        roster, extracts, "extract_date", increments
    ):
        apply_employee_extracts(roster, increment)
    if not roster.exists():
        apply_employee_extracts(roster, Increment([], extracts))
    return roster.read()


def _build_scd2_versions(snapshots: DataFrame, extracts: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from cleaned snapshots, whose first column must be the ID."""
    key, *attributes = snapshots.drop("extract_date").columns
    periods = build_validity_periods(
        snapshots, snapshot_calendar(extracts, "extract_date"), "extract_date"
    )
    return periods.select(key, "valid_from", "valid_to", *attributes)


def project_history_snapshot(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of project names and budgets."""
    extracts = read_input(spark, input_dir, "project_extracts")
    history = _build_scd2_versions(
        build_project_dimension(stage_projects(extracts, "extract_date")), extracts
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table(MARTS, "dim_projects_history")
        .replace(history)
    )


def employee_history_snapshot(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of employee names and roles."""
    extracts = read_input(spark, input_dir, "employee_extracts")
    history = _build_scd2_versions(
        deduplicate_by_id(extracts, "employee_id", "extract_date"), extracts
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table(MARTS, "dim_employees_history")
        .replace(history)
    )
