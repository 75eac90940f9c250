"""Data profiling for string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, when

from cleanmart.operators.rows import literal_rows


def value_counts(rows: DataFrame) -> DataFrame:
    """Count each column's values in one scan, as ``column_name``, ``raw_value`` and ``n_rows``."""
    unpivoted = rows.unpivot([], rows.columns, "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(count("*").alias("n_rows"))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute row, null, padded and distinct counts, max length and mode per string column."""
    value = col("raw_value")
    n_rows = col("n_rows")
    counts = value_counts(rows)
    # Add a zero-count null per column so that an empty table still yields one row per column.
    placeholders = [(name, None, 0) for name in rows.columns]
    is_padded = value.startswith(" ") | value.endswith(" ")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-n_rows).alias("fewest"), value))
    )
    return (
        counts.union(literal_rows(rows.sparkSession, placeholders, counts.schema))
        .groupBy("column_name")
        .agg(
            F.sum(n_rows).alias("row_count"),
            F.sum(when(value.isNull(), n_rows).otherwise(0)).alias("null_count"),
            F.sum(when(is_padded, n_rows).otherwise(0)).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["raw_value"].alias("top_value"),
            (-most_frequent["fewest"]).alias("top_count"),
        )
    )
