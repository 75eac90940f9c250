"""Examples of working with views, tables and files. Each returns the data as read back."""

from pyspark.sql import DataFrame, SparkSession

from cleanmart.operators.contracts import publish_if_valid
from cleanmart.operators.rows import table_counts
from cleanmart.plans.incremental.extracts import get_latest_dimensions
from cleanmart.plans.warehouse.audit import report_location, validation_report
from cleanmart.plans.warehouse.build import (
    register_view,
    get_model_table,
    publish_model,
)
from cleanmart.plans.warehouse.catalog import MODELS, RAW
from cleanmart.plans.warehouse.models import Star
from cleanmart.sources.csv import CRLF, read_export, write_csv
from cleanmart.sources.inputs import INPUT_SCHEMAS, read_input
from cleanmart.sources.scratch import new_scratch_folder
from cleanmart.sources.store import Warehouse


def input_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows of every input table in one job."""
    return table_counts(
        {name: read_input(spark, input_dir, name) for name in INPUT_SCHEMAS}
    )


def stored_raw_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write projects to the raw layer and read the table back by its logical name."""
    warehouse = Warehouse(spark)
    warehouse.table(RAW, "projects").replace(read_input(spark, input_dir, "projects"))
    return warehouse.read(RAW, "projects")


def headcount_by_role(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register a staging view and query it with Spark SQL."""
    register_view(Star.read(spark, input_dir), "stg_employees")
    return spark.sql(
        "SELECT role, count(*) AS employees FROM stg_employees GROUP BY role"
    )


def republished_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish projects from the latest extract, then overwrite them from the source file."""
    star = Star.read(spark, input_dir)
    warehouse = Warehouse(spark)
    table = get_model_table(warehouse, "dim_projects")
    latest_projects = get_latest_dimensions(spark, input_dir).dim_projects
    publish_if_valid(table, latest_projects, MODELS["dim_projects"].contract)
    publish_model(star, warehouse, "dim_projects")
    return table.read()


def exported_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the project dimension as CSV, and read the files back as text."""
    projects = Star.read(spark, input_dir).dim_projects
    location = write_csv(projects, new_scratch_folder(spark), "projects")
    return read_export(spark, location)


def exported_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the validation report to a single file, and read it back as text."""
    output_dir = new_scratch_folder(spark)
    validation_report(spark, input_dir, output_dir=output_dir)
    return read_export(spark, report_location(output_dir), CRLF)
