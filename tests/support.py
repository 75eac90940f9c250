"""Test helpers for writing input tables and comparing results."""

import csv
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cleanmart.plain_sql import get_plain_sql
from cleanmart.sources.inputs import SOURCE_COLUMNS

COLUMNS = {
    **SOURCE_COLUMNS,
    "employee_extracts": (*SOURCE_COLUMNS["employees"], "extract_date"),
    "project_extracts": (*SOURCE_COLUMNS["projects"], "extract_date"),
    "timesheet_updates": (
        "update_id",
        *SOURCE_COLUMNS["timesheets"],
        "submitted_at",
        "batch_date",
    ),
    "source_files": ("file_id", "source_table", "file_name", "content"),
}

_NON_STRING_TYPES = {
    "extract_date": pa.date32(),
    "batch_date": pa.date32(),
    "submitted_at": pa.timestamp("us", "UTC"),
    "update_id": pa.int64(),
    "file_id": pa.int64(),
}


def append_input_file(
    input_dir: Path | str, table_name: str, rows: Sequence[tuple]
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (column, _NON_STRING_TYPES.get(column, pa.string()))
        for column in COLUMNS[table_name]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)


def write_inputs(input_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables. Omitted tables are written empty."""
    for name in COLUMNS:
        append_input_file(input_dir, name, tables.get(name, []))
    return str(input_dir)


def write_csv_sources(source_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the three CSV sources with CRLF line endings."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SOURCE_COLUMNS.items():
        with open(
            source_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([columns, *tables.get(name, [])])
    return str(source_dir)


def read_input_rows(input_dir: str, table_name: str) -> list[tuple]:
    """Read an input table without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()
    ]


def query(input_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run SQL over the input tables in DuckDB and return the cursor."""
    connection = duckdb.connect(config={"threads": 2})
    for name in COLUMNS:
        connection.register(name, pq.read_table(f"{input_dir}/{name}.parquet"))
    return connection.execute(statement)


def stated(input_dir: str, job_name: str) -> list[tuple]:
    """Return a job's expected rows by running its reference SQL."""
    return query(input_dir, get_plain_sql(job_name)).fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return a multiset for order-independent comparison, normalizing time zones and rounding floats."""
    is_dataframe = isinstance(rows, DataFrame)

    def normalize(value):
        if isinstance(value, datetime) and is_dataframe:
            return value.astimezone(UTC).replace(tzinfo=None)
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(
        tuple(map(normalize, row)) for row in (rows.collect() if is_dataframe else rows)
    )
