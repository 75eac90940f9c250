"""Employee segmentation and role prediction from timesheet patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, sqrt

from cleanmart.functions.dates import is_weekend
from cleanmart.functions.numbers import share
from cleanmart.operators.learning import TRAIN, classify, fit_segments, holdout_split
from cleanmart.plans.warehouse.models import Star
from cleanmart.plans.warehouse.rules import ACCEPTED_ROLES
from cleanmart.sources.scratch import materialize

NUM_SEGMENTS = 5

_WORK_PATTERN_FEATURES = ("hours_per_day", "entries_per_day", "weekend_share")


def compute_work_patterns(entries: DataFrame) -> DataFrame:
    """Compute each employee's mean hours and entries per day worked, and share of weekend days."""
    days_worked = count("*")
    return (
        entries.groupBy("employee_id", "date")
        .agg(F.sum("hours").alias("hours"), count("*").alias("entries"))
        .groupBy("employee_id")
        .agg(
            # Scale to whole numbers before dividing, so equal ratios produce identical doubles.
            share(F.sum("hours") * 100, days_worked * 100).alias("hours_per_day"),
            share(F.sum("entries"), days_worked).alias("entries_per_day"),
            share(count_if(is_weekend("date")), days_worked).alias("weekend_share"),
        )
    )


def work_pattern_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster employees into five segments by work pattern, for capacity planning."""
    patterns = materialize(
        compute_work_patterns(Star.read(spark, input_dir).int_timesheets_validated)
    )
    return patterns.withColumn(
        "segment", fit_segments(patterns, _WORK_PATTERN_FEATURES, NUM_SEGMENTS)
    )


def predict_missing_roles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict a role for each employee with entries, using a classifier trained on work patterns.

    The predictions are intended for ``unlabeled`` rows, whose role is missing or not an accepted
    value. The ``test`` rows are held out from training to measure accuracy.
    """
    star = Star.read(spark, input_dir)
    split = holdout_split("employee_id", labeled=col("role").isin(*ACCEPTED_ROLES))
    patterns = star.with_employee(
        compute_work_patterns(star.int_timesheets_validated), "role"
    )
    employees = materialize(patterns.withColumn("split", split))
    # Transform the two skewed rates, because the classifier assumes normally distributed features.
    features = ["hours_per_day", log("entries_per_day"), sqrt("weekend_share")]
    train = employees.filter(col("split") == TRAIN)
    return classify(employees, train, features, "role", "predicted_role").drop(
        *_WORK_PATTERN_FEATURES
    )
