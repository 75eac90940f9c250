"""Project budget estimation and hours forecasting from historical timesheets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    when,
)

from cleanmart.functions.dates import month_start, weekdays_between
from cleanmart.functions.numbers import share
from cleanmart.operators.learning import TRAIN, fit_linear, holdout_split
from cleanmart.plans.warehouse.models import Star, aggregate_project_totals
from cleanmart.plans.warehouse.rules import sum_hours
from cleanmart.sources.scratch import materialize

FORECAST_MONTH = date(2024, 12, 1)

# A project is active if it has an entry in this many months before the forecast.
LOOKBACK_MONTHS = 3

# Trailing windows, in weeks, for the run rates used as forecast features.
PACE_WEEKS = (1, 2, 4)

# The smallest and largest budgets that the project dimension can hold.
_BUDGET_RANGE = (0.01, 9_999_999_999.99)


def estimate_missing_budgets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each active project's budget from its hours, entry count and team size.

    The estimates are intended for ``unlabeled`` rows, whose budget is missing or zero. Budgets span
    orders of magnitude, so this fits a log-log regression. ``test`` rows are held out from the fit.
    """
    star = Star.read(spark, input_dir)
    split = holdout_split("project_id", labeled=col("budget") > 0)
    totals = star.with_project(aggregate_project_totals(star.effort()), "budget")
    projects = materialize(totals.withColumn("split", split))
    features = [
        log(name) for name in ("total_hours", "timesheet_count", "distinct_employees")
    ]
    estimate = exp(
        fit_linear(projects.filter(col("split") == TRAIN), features, log("budget"))
    )
    lower, upper = _BUDGET_RANGE
    clamped = (
        when(estimate < lower, lower).when(estimate > upper, upper).otherwise(estimate)
    )
    return projects.select(
        "project_id", "budget", "split", clamped.alias("estimated_budget")
    )


def _build_forecast_features(entries: DataFrame, month: date) -> DataFrame:
    """Build features and targets per active project, for ``month`` and every earlier month."""
    origin, day = col("origin"), col("date")
    # Each day contributes to its own month's target and to the features of the next few months.
    origins = array(
        *(add_months(month_start(day), n) for n in range(LOOKBACK_MONTHS + 1))
    )
    lag_days = datediff(origin, day)
    return (
        entries.groupBy("project_id", day)
        .agg(F.sum("hours").alias("hours"))
        .withColumn("origin", explode(origins))
        .filter(origin <= lit(month))
        .groupBy("project_id", origin)
        .agg(
            sum_hours(when(lag_days > 0, col("hours"))).alias("past_hours"),
            sum_hours(when(lag_days <= 0, col("hours"))).alias("actual_hours"),
            *(
                sum_hours(when(lag_days.between(1, 7 * weeks), col("hours"))).alias(
                    f"last_{weeks}"
                )
                for weeks in PACE_WEEKS
            ),
        )
        .filter(col("past_hours") > 0)
    )


def forecast_project_hours(
    spark: SparkSession, input_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast each active project's hours for a month, with a moving-average baseline and actuals.

    Recent run rates are extrapolated over the month's weekdays, and their weights are fitted on
    all earlier months. Nothing dated in or after the month affects the forecast.
    """
    month = month.replace(day=1)
    entries = Star.read(spark, input_dir).int_timesheets_validated
    samples = materialize(_build_forecast_features(entries, month))
    weekdays = weekdays_between("origin", add_months("origin", 1))
    run_rates = [
        share(f"last_{weeks}", lit(5 * weeks)) * weekdays for weeks in PACE_WEEKS
    ]
    train = samples.filter(col("origin") < lit(month))
    prediction = fit_linear(
        train, run_rates, col("actual_hours").cast("double"), intercept=False
    )
    return samples.filter(col("origin") == lit(month)).select(
        "project_id",
        share("past_hours", lit(LOOKBACK_MONTHS)).alias("baseline_hours"),
        "actual_hours",
        greatest(coalesce(prediction, run_rates[-1]), lit(0.0)).alias("forecast_hours"),
    )
