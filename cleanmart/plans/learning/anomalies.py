"""Anomaly detection for entries that pass validation but deviate from the employee's baseline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log,
    percentile,
    size,
    sqrt,
    transform,
    when,
    year,
)

from cleanmart.functions import ColumnOrName
from cleanmart.functions.dates import is_weekend
from cleanmart.functions.numbers import share
from cleanmart.operators.cleanse import explode_arrays
from cleanmart.operators.joins import star_enrich
from cleanmart.plans.warehouse.models import Star
from cleanmart.plans.warehouse.rules import ENTRY_KEY, timesheet_id
from cleanmart.sources.scratch import materialize

# Weight of the employee and project prior, in entries. Smooths the baselines of short assignments.
PRIOR_ENTRIES = 3

# Lower bounds on the standard deviation of hours and the interquartile range of active months.
MIN_HOURS_SPREAD = 0.5
MIN_MONTHS_SPREAD = 6

_ASSIGNMENT_KEY = ("employee_id", "project_id")


def _month_number(day: ColumnOrName = "date") -> Column:
    return year(day) * 12 + F.month(day)


def _array_sum(values: Column, data_type: str) -> Column:
    zero = lit(0).cast(data_type)
    return aggregate(values, zero, lambda acc, x: (acc + x).cast(data_type))


def _monthly_sums(yearly_entries: DataFrame) -> DataFrame:
    """Aggregate each assignment by month, slicing its yearly arrays to avoid a shuffle."""
    months, month = col("months"), col("month")
    start = array_position(months, month).cast("int")
    length = size(months) - size(array_remove(months, month))
    days = F.slice("date", start, length)
    hours = F.slice("hours", start, length)
    squares = transform(hours, lambda x: x * x)
    return (
        yearly_entries.withColumn("months", transform("date", _month_number))
        .withColumn("month", explode(array_distinct(months)))
        .select(
            *_ASSIGNMENT_KEY,
            "month",
            length.cast("bigint").alias("entries"),
            size(F.filter(days, is_weekend)).alias("weekend_entries"),
            _array_sum(hours, "decimal(15,2)").alias("total"),
            _array_sum(squares, "decimal(17,4)").alias("squares"),
        )
    )


def compute_baselines(yearly_entries: DataFrame) -> DataFrame:
    """Compute baseline hours per assignment, plus the employee's weekend share and active months.

    ``yearly_entries`` must be in the format returned by ``Star.accepted_years``.
    """
    monthly = materialize(_monthly_sums(yearly_entries))
    count = F.sum("entries")
    mean = share(F.sum("total"), count)
    variance = share(F.sum("squares"), count) - mean * mean
    employee_stats = monthly.groupBy("employee_id").agg(
        mean.alias("employee_mean"),
        sqrt(greatest(variance, lit(MIN_HOURS_SPREAD**2))).alias("hours_spread"),
        share(F.sum("weekend_entries"), count).alias("weekend_share"),
        percentile("month", [0.25, 0.75], col("entries")).alias("core_months"),
    )
    project_stats = monthly.groupBy("project_id").agg(mean.alias("project_mean"))
    assignments = monthly.groupBy(*_ASSIGNMENT_KEY).agg(
        count.alias("entries"), F.sum("total").alias("total")
    )
    lookups = {"project_id": project_stats, "employee_id": employee_stats}
    return star_enrich(
        assignments, lookups, spread_by=_ASSIGNMENT_KEY, keys_like=yearly_entries
    )


def score_entries(yearly_entries: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each entry by its distance from the baseline, roughly in standard deviations.

    The ``score`` combines three signals, and ``main_signal`` names the strongest: ``hours`` far
    from the expected value, a ``weekend`` for someone who rarely works one, and a ``period`` far
    from the employee's other work, as with a mistyped year. Expected hours use a leave-one-out
    assignment mean, so that an outlier cannot mask itself.
    """
    prior = (col("employee_mean") + col("project_mean")) / 2
    other_hours = (col("total") - col("hours")).cast("double")
    expected_hours = (other_hours + PRIOR_ENTRIES * prior) / (
        col("entries") - 1 + PRIOR_ENTRIES
    )
    q1_month = col("core_months")[0]
    q3_month = col("core_months")[1]
    months_outside_iqr = greatest(
        q1_month - _month_number(), _month_number() - q3_month, lit(0.0)
    )
    signals = {
        "hours": F.abs(col("hours") - expected_hours) / col("hours_spread"),
        "weekend": when(is_weekend("date"), sqrt(-2 * log("weekend_share"))).otherwise(
            0.0
        ),
        "period": months_outside_iqr
        / greatest(q3_month - q1_month, lit(MIN_MONTHS_SPREAD)),
    }
    max_signal = greatest(*signals.values())
    main_signal = coalesce(
        *(when(signal == max_signal, name) for name, signal in signals.items())
    )
    # Each assignment has one row per year, so this join is not skewed.
    return explode_arrays(
        yearly_entries.join(baselines, list(_ASSIGNMENT_KEY)), "date", "hours"
    ).select(
        timesheet_id(),
        *ENTRY_KEY,
        "hours",
        expected_hours.alias("usual_hours"),
        sqrt(sum(signal * signal for signal in signals.values())).alias("score"),
        main_signal.alias("main_signal"),
    )


def unusual_timesheet_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every accepted entry against its employee and project baselines, for review."""
    yearly_entries = materialize(Star.read(spark, input_dir).accepted_years())
    return score_entries(yearly_entries, materialize(compute_baselines(yearly_entries)))
