"""Validate and parse uploaded CSV files. An invalid file is rejected in full."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, posexplode, size, when

from cleanmart.functions import csv_text
from cleanmart.operators.cleanse import with_parsed
from cleanmart.operators.rows import union_with_label
from cleanmart.plans.warehouse.catalog import QUARANTINE
from cleanmart.session import run_concurrently
from cleanmart.sources.inputs import ALL_SOURCE_COLUMNS, SOURCE_COLUMNS, read_input
from cleanmart.sources.store import Warehouse

UPLOADS_LAYER = "raw_uploads"
OK = "ok"


def _apply_per_source(check_fn: Callable[[Sequence[str]], Column]) -> Column:
    """Apply ``check_fn`` to each file, using the expected columns of its source table."""
    return coalesce(
        *(
            when(col("source_table") == source, check_fn(columns))
            for source, columns in SOURCE_COLUMNS.items()
        )
    )


def with_file_status(files: DataFrame) -> DataFrame:
    """Add each file's ``status``: ``unknown_source``, ``empty``, ``malformed`` or ``ok``."""
    is_valid = _apply_per_source(
        lambda columns: csv_text.is_well_formed_csv("content", len(columns))
    )
    status = (
        when(~col("source_table").isin(*SOURCE_COLUMNS), "unknown_source")
        .when(csv_text.is_empty_csv("content"), "empty")
        .when(is_valid, OK)
        .otherwise("malformed")
    )
    return with_parsed(files, {"status": status})


def read_records(files: DataFrame, source: str) -> DataFrame:
    """Parse one source's well-formed files by column position, keeping each row's ``file_id``."""
    columns = SOURCE_COLUMNS[source]
    fields = col("fields")
    return (
        files.filter(col("source_table") == source)
        .filter(csv_text.is_well_formed_csv("content", len(columns)))
        .select(
            "file_id",
            posexplode(csv_text.csv_records("content")).alias("line", "record"),
        )
        .filter(col("line") > 0)
        .select("file_id", csv_text.csv_fields("record").alias("fields"))
        .select(
            "file_id",
            *(
                csv_text.csv_value(fields[index]).alias(name)
                for index, name in enumerate(columns)
            ),
        )
    )


def validate_source_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each upload before loading; for valid files, count records and check the header."""
    is_ok = col("status") == OK
    record_count = size(csv_text.csv_records("content")) - 1
    header_matches = _apply_per_source(partial(csv_text.has_csv_header, "content"))
    return with_file_status(read_input(spark, input_dir, "source_files")).select(
        "file_id",
        "source_table",
        "status",
        when(is_ok, record_count).cast("bigint").alias("record_count"),
        when(is_ok, header_matches).alias("header_matches"),
    )


def scan_source_files(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load valid uploads into one raw table per source, and record rejected files in quarantine."""
    warehouse = Warehouse(spark, warehouse_dir)
    files = read_input(spark, input_dir, "source_files")

    def load_source(source: str) -> DataFrame:
        return warehouse.table(UPLOADS_LAYER, source).replace(
            read_records(files, source)
        )

    def quarantine_rejected_files() -> None:
        rejected_df = (
            with_file_status(files).filter(col("status") != OK).drop("content")
        )
        warehouse.table(QUARANTINE, "source_files").replace(rejected_df)

    load_tasks = [partial(load_source, source) for source in SOURCE_COLUMNS]
    *loaded_dfs, _ = run_concurrently(spark, [*load_tasks, quarantine_rejected_files])
    records = union_with_label(
        dict(zip(SOURCE_COLUMNS, loaded_dfs, strict=True)), "source_table"
    )
    return records.select("file_id", "source_table", *ALL_SOURCE_COLUMNS)
