"""CSV import and export for the warehouse, preserving field values exactly."""

import csv
import io
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    left,
    lit,
    raise_error,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cleanmart.functions import csv_text
from cleanmart.operators.cleanse import with_parsed
from cleanmart.sources.csv_records import MalformedCsv, read_records
from cleanmart.sources.files import list_names, write_text

CRLF = "\r\n"
LF = "\n"

# Matches the entries that Spark's CSV writer creates, including checksum files.
_OUTPUT_FILE_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def _read_header(records_df: DataFrame) -> list[str]:
    header = records_df.filter("is_header").first()
    if header is None:
        raise MalformedCsv("MALFORMED CSV: there is no header to name the columns")
    return next(csv.reader([header.text]))


def read_raw_csv(
    spark: SparkSession, location: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a UTF-8 CSV file or directory, with headers, into string columns.

    Large files are read in parallel. ``columns`` are applied by position regardless of the header;
    if omitted, the header supplies the names. Records end with CRLF or LF, and blank lines are
    skipped. Empty fields become null; other values are preserved, including embedded line breaks.

    A missing source or an unclosed quote fails immediately. A header or record with the wrong
    number of fields fails the first job that reads it.
    """
    records_df = read_records(spark, location)
    columns = columns or _read_header(records_df)
    text, n_cols = col("text"), len(columns)
    is_unquoted = ~text.contains('"')
    fields = when(is_unquoted, split(text, ",")).when(
        csv_text.is_csv_record(text, n_cols), csv_text.csv_fields(text)
    )
    error_msg = format_string(
        f"MALFORMED CSV: not {n_cols} well-quoted fields in %s: %s",
        "file",
        left(text, lit(200)),
    )
    is_data = when(size("fields") == n_cols, ~col("is_header"))
    values = [csv_text.csv_value(get("fields", i)) for i in range(n_cols)]
    parsed_df = with_parsed(records_df, {"fields": fields})
    return (
        parsed_df.filter(is_data.otherwise(raise_error(error_msg)))
        .select(values)
        .toDF(*columns)
    )


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` as CSV files with headers to the subdirectory ``name`` and return its path.

    Records end with LF, and part file numbers follow row order. Overwrites a previous export of
    the same name, but raises ``FileExistsError`` if the directory contains unrelated files.
    """
    location = f"{output_dir}/{name}"
    for file_name in list_names(df.sparkSession, location):
        if not _OUTPUT_FILE_PATTERN.fullmatch(file_name):
            raise FileExistsError(
                f"{location} is not an earlier export: it holds {file_name}"
            )
    df.write.mode("overwrite").options(
        header=True,
        escape='"',
        lineSep=LF,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(location)
    return location


def read_export(spark: SparkSession, location: str, line_sep: str = LF) -> DataFrame:
    """Read ``write_csv`` output as string columns. Pass ``CRLF`` for ``write_csv_file`` output.

    These files are well-formed and each fits in one task, so Spark's built-in parser suffices.
    """
    # Unless overridden, the parser treats NUL as an escape character and drops it.
    options = {"escape": '"', "charToEscapeQuoteEscaping": '"', "multiLine": True}
    return spark.read.csv(
        location, header=True, lineSep=line_sep, mode="FAILFAST", **options
    )


def write_csv_file(df: DataFrame, location: str, max_rows: int) -> None:
    """Overwrite a single CSV file with ``df`` and a header. Raise if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{location} would hold over {max_rows} rows; use write_csv instead"
        )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=CRLF).writerows([df.columns, *rows])
    write_text(df.sparkSession, location, buffer.getvalue())
