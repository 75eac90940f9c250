"""Multi-format date parsing and calendar arithmetic."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat_ws,
    date_from_unix_date,
    datediff,
    least,
    lit,
    pmod,
    substring,
    substring_index,
    translate,
    trim,
    trunc,
    try_to_date,
    unix_micros,
    weekday,
    when,
)

from cleanmart.functions import ColumnOrName, as_column

_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]\d|2[0-3])"
_TIME = rf"[ T]{_HOUR}:[0-5]\d(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]{_HOUR}(?::?[0-5]\d)?)?"

# Two-digit years from 69 to 99 map to the 1900s.
_TWO_DIGIT_YEAR_PIVOT = 69
_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined by a regex and a parser for the strings that match it.

    The regex is checked first because the parser would otherwise throw an exception for every
    row in a different format.
    """

    name: str
    pattern: str
    read: Callable[[Column], Column]

    def matches(self, text: Column) -> Column:
        """Check whether the entire string matches this format; the date may still be invalid."""
        return text.rlike(rf"\A(?:{self.pattern})\z")


def _parse_day_first(text: Column) -> Column:
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    return concat_ws("-", year, month, day).try_cast("date")


def _parse_iso(text: Column) -> Column:
    return text.try_cast("date")


def _parse_month_name(text: Column) -> Column:
    is_1900s = substring(text, -2, 2).cast("int") >= _TWO_DIGIT_YEAR_PIVOT
    return add_months(try_to_date(text, "d-MMM-yy"), when(is_1900s, -1200).otherwise(0))


def _parse_year_first(text: Column) -> Column:
    return substring_index(translate(text, "/T", "- "), " ", 1).try_cast("date")


DAY_FIRST = DateFormat("day_first", rf"\d\d?/\d\d?/{_YEAR}", _parse_day_first)
ISO = DateFormat("iso", rf"{_YEAR}-\d\d?-\d\d?", _parse_iso)
MONTH_NAME = DateFormat("month_name", r"\d\d?-[A-Za-z]{3}-\d\d", _parse_month_name)
YEAR_FIRST_WITH_TIME = DateFormat(
    "year_first", rf"{_YEAR}([-/])\d\d?\1\d\d?(?:{_TIME})?", _parse_year_first
)

STRICT_FORMATS = (DAY_FIRST, ISO, MONTH_NAME)
LENIENT_FORMATS = (*STRICT_FORMATS, YEAR_FIRST_WITH_TIME)


def parse_date(
    text: ColumnOrName, formats: Sequence[DateFormat] = STRICT_FORMATS
) -> Column:
    """Parse a date using the first matching format, ignoring leading and trailing spaces.

    Returns null for unrecognised formats and invalid dates. The default formats are ``d/m/yyyy``,
    ``yyyy-m-d`` and ``d-Mon-yy``.
    """
    text = trim(text)
    first_format, *other_formats = formats
    parsed = when(first_format.matches(text), first_format.read(text))
    for date_format in other_formats:
        parsed = parsed.when(date_format.matches(text), date_format.read(text))
    return parsed


def parse_date_lenient(text: ColumnOrName) -> Column:
    """Like ``parse_date``, but also accept ``yyyy/m/d`` and a time after a year-first date."""
    return parse_date(text, LENIENT_FORMATS)


def date_format_name(
    text: ColumnOrName, formats: Sequence[DateFormat] = STRICT_FORMATS
) -> Column:
    """Return the name of the first matching format, or null if none matches."""
    text = trim(text)
    return coalesce(*(when(fmt.matches(text), fmt.name) for fmt in formats))


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date falls on a Saturday or Sunday."""
    return weekday(day) >= 5


def weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` (inclusive) to ``end`` (exclusive)."""
    start_weekday = weekday(start)
    end_weekday = weekday(end)
    whole_weeks = ((datediff(end, start) + start_weekday - end_weekday) / 7).cast("int")
    return whole_weeks * 5 + least(end_weekday, lit(5)) - least(start_weekday, lit(5))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    micros = unix_micros(as_column(timestamp))
    epoch_days = (micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))
