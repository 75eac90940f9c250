"""Error-tolerant numeric parsing, and arithmetic that enforces declared types.

A valid number is ASCII digits with an optional sign, decimal point and exponent; surrounding spaces
are ignored. Casts are guarded by a regex because Spark also accepts ``NaN``, ``Infinity`` and
``6d``.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, try_divide, when

from cleanmart.functions import ColumnOrName, as_column

_DIGITS = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER = rf"\A *+{_DIGITS} *+\z"
_NUMBER = rf"\A *+{_DIGITS}(?:[eE][+-]?+\d++)?+ *+\z"


def try_double(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null if it is not numeric."""
    text = as_column(text)
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def try_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero. Returns null on invalid input or overflow."""
    text = as_column(text)
    decimal_type = f"decimal({precision},{scale})"
    value = text.try_cast(decimal_type)
    # For scientific notation, check the magnitude as a double first: rescaling 1e-999999999
    # exactly would never finish.
    magnitude = F.abs(try_double(text))
    return (
        when(text.rlike(_PLAIN_NUMBER), value)
        .when(magnitude < 10.0 ** -(scale + 1), lit(0).cast(decimal_type))
        .when(magnitude <= 10.0 ** (precision - scale), value)
    )


def strict_cast(value: ColumnOrName, data_type: str) -> Column:
    """Cast a measure to its declared type, raising on overflow regardless of ANSI mode."""
    value = as_column(value)
    cast_value = value.try_cast(data_type)
    error_message = concat(value.cast("string"), lit(f" overflows {data_type}"))
    overflows = cast_value.isNull() & value.isNotNull()
    return when(overflows, raise_error(error_message)).otherwise(cast_value)


def zero_fill(value: ColumnOrName, data_type: str) -> Column:
    """Replace nulls with zero and cast to the given type."""
    return coalesce(value, lit(0)).cast(data_type)


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Divide in double precision, returning null when ``total`` is zero or null."""
    return try_divide(as_column(part).cast("double"), as_column(total).cast("double"))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a ``decimal(18,4)``, or null when the denominator is zero or null.

    The quotient is computed in double precision before rounding, so 9.62 / 16 is 0.6012.
    """
    scaled_ratio = F.round(share(numerator, denominator) * 10_000).cast("bigint")
    return (scaled_ratio * lit(Decimal("0.0001"))).cast("decimal(18,4)")


def in_range(value: ColumnOrName, min_exclusive: float, max_inclusive: float) -> Column:
    """Check ``min_exclusive < value <= max_inclusive``. Returns null for a null value."""
    value = as_column(value)
    return (value > min_exclusive) & (value <= max_inclusive)
