"""Raw data profiles. Values are counted first, so each distinct string is evaluated only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, day, isnull, month, when

from cleanmart.functions.dates import (
    DAY_FIRST,
    date_format_name,
    month_start,
    parse_date,
)
from cleanmart.operators import checks
from cleanmart.operators.cleanse import with_parsed
from cleanmart.operators.profiling import profile_columns, value_counts
from cleanmart.operators.rows import union_with_label
from cleanmart.plans.warehouse.rules import (
    DIMENSION_KEYS,
    fails_date_check,
    fails_hours_check,
    nullify_out_of_range_hours,
    parse_hours,
)
from cleanmart.sources.inputs import SOURCE_COLUMNS, read_input

# A value is frequent if it accounts for at least this percentage of its column's failures.
FREQUENT_PERCENT = 2


def source_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every raw column for missing, padded and most frequent values."""
    sources = {name: read_input(spark, input_dir, name) for name in SOURCE_COLUMNS}
    profiles = {name: profile_columns(df) for name, df in sources.items()}
    return union_with_label(profiles, "source_table")


def date_format_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count raw dates by format and month, including how many have an ambiguous day/month order."""
    parsed_date = col("day")
    date_format = (
        when(isnull("date"), "missing")
        .when(parsed_date.isNull(), "unparseable")
        .otherwise(date_format_name("date"))
    )
    is_swappable = (day(parsed_date) <= 12) & (day(parsed_date) != month(parsed_date))
    is_ambiguous = (col("date_format") == DAY_FIRST.name) & is_swappable
    return (
        read_input(spark, input_dir, "timesheets")
        .groupBy("date")
        .count()
        .withColumn("day", parse_date("date"))
        .withColumn("date_format", date_format)
        .groupBy("date_format", month_start(parsed_date).alias("month"))
        .agg(
            F.sum("count").alias("row_count"),
            count("date").alias("distinct_texts"),
            F.sum(when(is_ambiguous, col("count")).otherwise(0)).alias(
                "ambiguous_rows"
            ),
        )
    )


def _profile_values(timesheets: DataFrame) -> DataFrame:
    """Count date and hours values, marking those ``flagged`` by a check or ``kept`` by staging."""
    is_date = col("column_name") == "date"
    value_col = "raw_value"
    is_flagged = when(is_date, fails_date_check(value_col)).otherwise(
        fails_hours_check(value_col)
    )
    has_valid_hours = nullify_out_of_range_hours(parse_hours(value_col)).isNotNull()
    passes_staging = when(is_date, parse_date(value_col).isNotNull()).otherwise(
        has_valid_hours
    )
    counts = value_counts(timesheets.select("date", "hours"))
    return with_parsed(counts, {"flagged": is_flagged, "kept": passes_staging})


def check_filter_disagreements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find raw values that a check flags but staging keeps, or that staging drops unflagged."""
    mismatch_type = when(col("kept"), "flagged_but_kept").otherwise("dropped_unflagged")
    return (
        _profile_values(read_input(spark, input_dir, "timesheets"))
        .filter(col("flagged") == col("kept"))
        .select("column_name", "raw_value", mismatch_type.alias("verdict"), "n_rows")
    )


def approx_frequent_offenders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the raw values that most often fail each timesheet check, to prioritize fixes.

    Frequencies come from a full count per distinct value, so ``approx_rows`` is exact.
    """
    timesheets = read_input(spark, input_dir, "timesheets")
    orphan_keys = {
        column: checks.find_orphan_keys(
            timesheets, column, read_input(spark, input_dir, parent)
        )
        for parent, column in DIMENSION_KEYS.items()
    }
    failing_values = (
        _profile_values(timesheets)
        .filter("flagged")
        .select("column_name", "raw_value", col("n_rows").alias("approx_rows"))
        .union(union_with_label(orphan_keys, "column_name"))
    )
    # One row per checked column, so this is small enough to broadcast.
    totals = failing_values.groupBy("column_name").agg(
        F.sum("approx_rows").alias("failing_rows")
    )
    is_frequent = col("approx_rows") * 100 >= col("failing_rows") * FREQUENT_PERCENT
    return failing_values.join(broadcast(totals), "column_name").filter(is_frequent)
