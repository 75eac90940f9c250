"""Exact aggregates with overflow-checked casts, and rollups by calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, trunc

from cleanmart.functions import ColumnOrName
from cleanmart.functions.numbers import strict_cast


def exact_count(column: ColumnOrName = "*") -> Column:
    """Count rows, or non-null values, as an ``int``. Overflow fails the job."""
    return strict_cast(count(column), "int")


def exact_distinct(column: ColumnOrName) -> Column:
    """Count distinct non-null values as an ``int``. Overflow fails the job."""
    return strict_cast(count_distinct(column), "int")


def exact_sum(column: ColumnOrName, data_type: str = "decimal(12,2)") -> Column:
    """Sum as ``data_type``, returning zero for empty or all-null input. Overflow fails the job."""
    return strict_cast(coalesce(F.sum(column), lit(0)), data_type)


def period_rollup(
    rows: DataFrame, keys: Sequence[str], day: str, period: str, *measures: Column
) -> DataFrame:
    """Aggregate by keys and ``day``, ``week``, ``month``, ``quarter`` or ``year``.

    The period's start date is in a column named after the period. Empty periods are omitted.
    """
    period_start = col(day) if period == "day" else trunc(day, period)
    return rows.groupBy(*keys, period_start.alias(period)).agg(*measures)
