"""Timesheet warehouse input tables, each a Parquet file or directory under one input directory."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cleanmart.session import apply_job_defaults
from cleanmart.sources.csv import text_schema

# The warehouse's three source tables, with their columns in file order.
SOURCE_COLUMNS = {
    "employees": ("employee_id", "name", "role"),
    "projects": ("project_id", "project_name", "budget"),
    "timesheets": ("employee_id", "project_id", "date", "hours"),
}
ALL_SOURCE_COLUMNS = tuple(dict.fromkeys(chain.from_iterable(SOURCE_COLUMNS.values())))

# Maps a source to the table that stores its historical full snapshots.
EXTRACTS = {"employees": "employee_extracts", "projects": "project_extracts"}

INPUT_SCHEMAS = {
    **{name: text_schema(columns) for name, columns in SOURCE_COLUMNS.items()},
    "employee_extracts": "employee_id string, name string, role string, extract_date date",
    "project_extracts": "project_id string, project_name string, budget string, extract_date date",
    "timesheet_updates": (
        "update_id bigint, employee_id string, project_id string, date string, hours string,"
        " submitted_at timestamp, batch_date date"
    ),
    "source_files": "file_id bigint, source_table string, file_name string, content string",
}


def input_location(input_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{input_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    reader = apply_job_defaults(spark).read.schema(INPUT_SCHEMAS[table_name])
    return reader.parquet(input_location(input_dir, table_name))


def stream_input(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = apply_job_defaults(spark).readStream.schema(INPUT_SCHEMAS[table_name])
    # The file source rejects a plain path to a single file, but accepts a glob that matches one.
    glob_pattern = input_location(input_dir, "{" + table_name + "}")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        glob_pattern
    )
