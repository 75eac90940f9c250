"""Test column functions on edge cases. The malformed inputs are synthetic."""

import hashlib
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from cleanmart.functions import dates, numbers, text
from cleanmart.operators.rows import literal_rows

FEB_3 = date(2023, 2, 3)


def applied(spark, function, texts):
    df = literal_rows(spark, [(value,) for value in texts], "text string")
    return dict(df.select("text", function("text")).collect())


def test_parse_date_supports_three_formats(spark):
    expected = {
        **dict.fromkeys(
            ["03/02/2023", " 3/2/2023 ", "2023-2-3", "3-Feb-23", "03-FEB-23"], FEB_3
        ),
        "05-Mar-68": date(2068, 3, 5),
        "05-mar-69": date(1969, 3, 5),
        "29-Feb-00": date(2000, 2, 29),
        "29-Feb-72": date(1972, 2, 29),
        "1/1/0001": date(1, 1, 1),
    }
    assert applied(spark, dates.parse_date, expected) == expected


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "31/02/2023",
        "29-Feb-23",
        "05-March-23",
        "5-Xyz-23",
        "3/2/23",
        "epoch",
    ]
    texts += [
        "2023",
        "2023-02",
        "2023/02/03",
        "2023-02-03 10:00",
        "2023-02-03\n",
        "\t3/2/2023",
    ]
    texts += ["0000-01-01", "２０２３-02-03"]
    assert applied(spark, dates.parse_date, texts) == dict.fromkeys(texts)


def test_parse_date_lenient_accepts_slashes_and_valid_times(spark):
    valid = [
        "2023/2/3",
        "2023-02-03 10:00",
        "2023/02/03T23:59:59.123Z",
        "2023-2-3 00:00:00+05:30",
    ]
    invalid = [
        "2023/02-03",
        "2023-02-03 24:00",
        "2023-02-03 10",
        "3/2/2023 10:00",
        "2023-02-30 10:00",
    ]
    expected = dict.fromkeys(valid, FEB_3) | dict.fromkeys(invalid)
    assert applied(spark, dates.parse_date_lenient, expected) == expected


def test_decimals_are_rounded_half_away_from_zero(spark):
    valid = {
        "1e1": "10",
        ".5": "0.5",
        "+6": "6",
        " 6. ": "6",
        "24.004": "24",
        "0.005": "0.01",
    }
    valid |= {"-0.005": "-0.01", "5e-3": "0.01", "0e99": "0", "1e-999999999": "0"}
    valid |= {"0" * 50 + "7": "7", "0.00" + "4" + "9" * 50: "0", "9.9999e2": "999.99"}
    invalid = [
        None,
        "",
        ".",
        "1000",
        "999.995",
        "1e999999999",
        "NaN",
        "6d",
        "1_0",
        "7,5",
        "8\n",
        "８",
    ]
    expected = {key: Decimal(value) for key, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert applied(spark, lambda c: numbers.try_decimal(c, 5, 2), expected) == expected


def test_try_double_accepts_only_decimal_and_scientific_notation(spark):
    expected = {"24.004": 24.004, " -1E2": -100.0}
    expected |= dict.fromkeys(["Infinity", "NaN", "6f", "0x1p3"])
    assert applied(spark, numbers.try_double, expected) == expected


def test_safe_ratio_rounds_double_precision_quotient(spark):
    cases = [("9.62", 16, "0.6012"), (120000, 191, "628.2723"), (0, 5, 0)]
    cases += [(5, 0, None), (None, 5, None)]
    df = literal_rows(
        spark, cases, "a decimal(12,2), b decimal(12,2), expected decimal(18,4)"
    )
    assert all(
        a == b for a, b in df.select(numbers.safe_ratio("a", "b"), "expected").collect()
    )


def test_overflow_fails_even_outside_ansi_mode(harsh_spark):
    with pytest.raises(PySparkException, match="overflows int"):
        harsh_spark.range(2**31, 2**31 + 1).select(
            numbers.strict_cast("id", "int")
        ).collect()


def test_surrogate_key_preserves_null_position(spark):
    key = text.surrogate_key(lit("é"), lit(None), lit(FEB_3))
    expected = hashlib.md5("é||2023-02-03".encode()).hexdigest()
    assert spark.range(1).select(key).first()[0] == expected


def test_normalizes_ids_and_names(spark):
    ids = {" e00120 ": "E120", "E100": "E100", "007": "07", "é01": "é1", "": ""}
    names = {"  Ann   LEE ": "ann lee", "ÜNAL\tX": "ünal\tx"}
    assert applied(spark, text.plain_id, ids) == ids
    assert applied(spark, text.plain_name, names) == names


def test_weekdays_between_matches_brute_force(spark):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(25)]
    cases = [
        (start, end, sum(start <= day < end and day.weekday() < 5 for day in days))
        for start in days
        for end in days
        if start <= end
    ]
    df = literal_rows(spark, cases, "start date, end date, expected int")
    assert df.filter(
        dates.weekdays_between("start", "end") != col("expected")
    ).isEmpty()


def test_utc_day_ignores_the_session_time_zone(harsh_spark):
    timestamps = [
        datetime(2025, 1, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    actual = (
        harsh_spark.range(1)
        .select([dates.utc_day(lit(ts)) for ts in timestamps])
        .first()
    )
    assert list(actual) == [ts.date() for ts in timestamps]
