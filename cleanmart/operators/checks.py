"""Data quality checks. Each check returns its violations and passes if the result is empty."""

from collections.abc import Callable, Collection, Sequence
from functools import update_wrapper

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from cleanmart.functions.dates import parse_date_lenient
from cleanmart.functions.numbers import in_range, try_decimal, try_double
from cleanmart.operators.rows import repeat_rows


class RowCheck:
    """Decorator that builds a check from a predicate that is true for invalid rows.

    The predicate is exposed as ``fails`` so that several checks can share one scan.
    """

    def __init__(self, fails: Callable[..., Column]):
        self.fails = fails
        update_wrapper(self, fails)

    def __call__(self, rows: DataFrame, *args, **kwargs) -> DataFrame:
        return rows.filter(self.fails(*args, **kwargs))


class TextCheck(RowCheck):
    """A ``RowCheck`` that reads only the string ``column``, so it can run per distinct value."""


@RowCheck
def not_null(column: str) -> Column:
    """Find rows where the column is null. Blank strings pass."""
    return isnull(column)


@TextCheck
def number_in_range(column: str, above: float, at_most: float) -> Column:
    """Find rows whose value is null, non-numeric, or out of range before rounding."""
    return ~coalesce(in_range(try_double(column), above, at_most), lit(False))


@TextCheck
def date_parseable(column: str) -> Column:
    """Find rows whose date is null or fails lenient parsing."""
    return parse_date_lenient(column).isNull()


@RowCheck
def valid_amount(column: str, precision: int = 12, scale: int = 2) -> Column:
    """Find rows whose amount is null, non-numeric, too large, or negative after rounding."""
    return coalesce(try_decimal(column, precision, scale) < 0, lit(True))


def _value_counts(rows: DataFrame, column: str, alias: str) -> DataFrame:
    non_null = rows.filter(isnotnull(column))
    return non_null.groupBy(col(column).alias(alias)).agg(count("*").alias("n_records"))


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values as ``unique_field`` and ``n_records``."""
    return _value_counts(rows, column, "unique_field").filter(col("n_records") > 1)


def accepted_values(rows: DataFrame, column: str, values: Collection[str]) -> DataFrame:
    """Return non-null values that are not in ``values``, as ``value_field`` and ``n_records``."""
    return _value_counts(rows.filter(~col(column).isin(*values)), column, "value_field")


def unique_natural_key(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns``, treating nulls as equal."""
    return rows.groupBy(*columns).count().filter(col("count") > 1).select(*columns)


def find_orphan_keys(
    rows: DataFrame, column: str, parent: DataFrame, field: str | None = None
) -> DataFrame:
    """Return non-null foreign keys missing from ``parent``, as ``from_field`` and ``n_records``.

    Both sides are reduced to their distinct keys first to avoid join skew.
    """
    parent_keys = parent.select(col(field or column).alias("from_field")).distinct()
    return _value_counts(rows, column, "from_field").join(
        parent_keys, "from_field", "left_anti"
    )


def relationships(
    rows: DataFrame, column: str, parent: DataFrame, field: str | None = None
) -> DataFrame:
    """Return one ``from_field`` per row whose non-null foreign key is missing from ``parent``."""
    return repeat_rows(find_orphan_keys(rows, column, parent, field), "n_records")
