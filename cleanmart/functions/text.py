"""Surrogate keys, string formatting and text normalization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    lit,
    lower,
    md5,
    regexp_replace,
    translate,
    trim,
)

from cleanmart.functions import ColumnOrName, as_column


def _string_or_default(value: ColumnOrName, default: str) -> Column:
    return coalesce(as_column(value).cast("string"), lit(default))


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the hex MD5 of the ``|``-delimited values, treating nulls as empty strings."""
    return md5(concat_ws("|", *(_string_or_default(column, "") for column in columns)))


def format_sample(template: str, *values: ColumnOrName) -> Column:
    """Format values for a report using a ``%s`` template, rendering nulls as ``<null>``."""
    return format_string(
        template, *(_string_or_default(value, "<null>") for value in values)
    )


def plain_id(identifier: ColumnOrName) -> Column:
    """Normalize an ID: trim it, uppercase ASCII letters and strip zeros after the prefix letter."""
    upper = translate(trim(identifier), string.ascii_lowercase, string.ascii_uppercase)
    return regexp_replace(upper, r"(?s)\A(.)0++", "$1")


def plain_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name and collapse spaces, preserving accents and Unicode form."""
    return trim(regexp_replace(lower(name), " {2,}", " "))
