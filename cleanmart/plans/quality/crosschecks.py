"""Reconciliation of the warehouse sources against dimension extracts and uploaded files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from cleanmart.operators.cleanse import with_parsed
from cleanmart.operators.joins import dim_preserving_join
from cleanmart.operators.rows import union_with_label
from cleanmart.plans.incremental.extracts import get_latest_dimensions
from cleanmart.plans.warehouse.models import Dimensions, Star
from cleanmart.plans.warehouse.rules import (
    ENTRY_KEY,
    validate_entries,
    readings,
    sum_hours,
    select_accepted_entries,
)
from cleanmart.plans.warehouse.uploads import read_records, with_file_status
from cleanmart.sources.inputs import read_input


def _diff_dimension(file_df: DataFrame, extract_df: DataFrame, key: str) -> DataFrame:
    """Diff two versions of a dimension, returning a row per missing member or changed attribute."""
    attributes = [name for name in file_df.columns if name != key]
    attribute_struct = struct(
        *(col(name).cast("string").alias(name) for name in attributes)
    )
    file, extract = col("file"), col("extract")
    changed = [when(~file[name].eqNullSafe(extract[name]), name) for name in attributes]
    differences = (
        when(file.isNull(), lit(["not_on_file"]))
        .when(extract.isNull(), lit(["not_in_extract"]))
        .otherwise(array_compact(array(*changed)))
    )

    def get_changed_value(side: Column) -> Column:
        return coalesce(
            *(when(col("difference") == name, side[name]) for name in attributes)
        )

    return (
        file_df.select(key, attribute_struct.alias("file"))
        .join(extract_df.select(key, attribute_struct.alias("extract")), key, "full")
        .withColumn("difference", explode(differences))
        .select(
            col(key).alias("member_id"),
            "difference",
            get_changed_value(file).alias("on_file"),
            get_changed_value(extract).alias("in_extract"),
        )
    )


def dimension_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the differences between the employee and project files and the latest extracts.

    All hours for a ``not_on_file`` member are rejected until the member is added to the file.
    """
    file_dims = Dimensions.read(spark, input_dir)
    extract_dims = get_latest_dimensions(spark, input_dir)
    differences = {
        "employees": _diff_dimension(
            file_dims.dim_employees, extract_dims.dim_employees, "employee_id"
        ),
        "projects": _diff_dimension(
            file_dims.dim_projects, extract_dims.dim_projects, "project_id"
        ),
    }
    return union_with_label(differences, "source_table")


def upload_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the valid entries of each uploaded timesheet file against the fact table.

    An entry is ``matching`` if a fact row for its employee, project and day has the same hours,
    ``differing`` if those rows have other hours, and otherwise ``missing``. Duplicates count once.
    A file with no valid entries has zero counts, and its ``status`` shows whether it was readable.
    """
    star = Star.read(spark, input_dir)
    files = read_input(spark, input_dir, "source_files").filter(
        "source_table = 'timesheets'"
    )
    records = read_records(files, "timesheets").distinct()
    validated = validate_entries(
        with_parsed(records, readings(records)), star.employees, star.projects
    )
    # Hours have two decimal places and are at most 24, so the collected sets stay small.
    fact_hours = star.int_timesheets_validated.groupBy(*ENTRY_KEY)
    fact_hours = fact_hours.agg(collect_set("hours").alias("logged"))
    hours = col("hours")
    is_missing = isnull("logged")
    totals = (
        select_accepted_entries(validated, "file_id")
        .distinct()
        .join(fact_hours, list(ENTRY_KEY), "left")
        .groupBy("file_id")
        .agg(
            count_if(array_contains("logged", hours)).alias("matching"),
            count_if(~array_contains("logged", hours)).alias("differing"),
            count_if(is_missing).alias("missing"),
            sum_hours(when(is_missing, hours)).alias("missing_hours"),
        )
    )
    statuses = with_file_status(files).select("file_id", "status")
    return dim_preserving_join(statuses, totals, "file_id")
