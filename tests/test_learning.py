"""ML jobs beat naive baselines on holdout data, avoid data leakage and are deterministic."""

import hashlib
import math
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest

from cleanmart.operators.learning import fit_segments
from cleanmart.operators.rows import literal_rows
from cleanmart.plain_sql import inline_dependencies
from cleanmart.plans.learning.anomalies import unusual_timesheet_scores
from cleanmart.plans.learning.employees import (
    predict_missing_roles,
    work_pattern_segments,
)
from cleanmart.plans.learning.planning import (
    estimate_missing_budgets,
    forecast_project_hours,
)
from cleanmart.plans.warehouse.rules import ACCEPTED_ROLES, DIMENSION_KEYS
from cleanmart.sources.inputs import SOURCE_COLUMNS
from tests.made_up import TINY_TABLES
from tests.support import to_multiset, read_input_rows, query, stated, write_inputs

JOBS = [
    predict_missing_roles,
    estimate_missing_budgets,
    forecast_project_hours,
    work_pattern_segments,
    unusual_timesheet_scores,
]


@pytest.fixture
def sources(medium_inputs):
    return {name: read_input_rows(medium_inputs, name) for name in SOURCE_COLUMNS}


def predictions(rows):
    return {row[0]: row[-1] for row in rows}


def is_held_out(key):
    return key is not None and hashlib.md5(key.encode()).hexdigest()[0] in "0123"


def test_role_predictions_beat_majority_baseline_without_leakage(
    spark, medium_inputs, sources, tmp_path
):
    rows = predict_missing_roles(spark, medium_inputs).collect()
    for row in rows:
        labeled_split = "test" if is_held_out(row.employee_id) else "train"
        assert row.split == (
            labeled_split if row.role in ACCEPTED_ROLES else "unlabeled"
        )
    [(majority_role, _)] = Counter(
        row.role for row in rows if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = mean(row.predicted_role == row.role for row in test_rows)
    assert accuracy >= mean(row.role == majority_role for row in test_rows) + 0.25

    sources["employees"] = [
        (employee_id, name, ACCEPTED_ROLES[0] if is_held_out(employee_id) else role)
        for employee_id, name, role in sources["employees"]
    ]
    rerun_df = predict_missing_roles(spark, write_inputs(tmp_path, **sources))
    assert predictions(rerun_df.collect()) == predictions(rows)


def test_budget_estimates_beat_median_baseline_without_leakage(
    spark, medium_inputs, sources, tmp_path
):
    rows = estimate_missing_budgets(spark, medium_inputs).collect()
    median_budget = median(row.budget for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    log_error = mean(
        abs(math.log(row.estimated_budget / float(row.budget))) for row in test_rows
    )
    assert log_error <= 0.6 * mean(
        abs(math.log(median_budget / row.budget)) for row in test_rows
    )
    assert all((row.split == "unlabeled") == (not row.budget) for row in rows)

    sources["projects"] = [
        (project_id, name, "77" if is_held_out(project_id) else budget)
        for project_id, name, budget in sources["projects"]
    ]
    rerun_df = estimate_missing_budgets(spark, write_inputs(tmp_path, **sources))
    assert predictions(rerun_df.collect()) == predictions(rows)


def test_forecast_beats_average_baseline_without_leakage(
    spark, medium_inputs, sources, tmp_path
):
    rows = forecast_project_hours(spark, medium_inputs).collect()
    total_error = sum(abs(row.forecast_hours - float(row.actual_hours)) for row in rows)
    assert total_error <= 0.7 * sum(
        abs(row.baseline_hours - float(row.actual_hours)) for row in rows
    )

    sources["timesheets"] += [
        (*row[:2], "1/12/2024", "20") for row in sources["timesheets"][::50]
    ]
    rerun_df = forecast_project_hours(spark, write_inputs(tmp_path, **sources))
    assert predictions(rerun_df.collect()) == predictions(rows)


def test_forecast_trains_on_full_history(spark, tmp_path):
    recent_entries = [
        ("W1", "K1", f"25/{month}/2024", str(month)) for month in range(8, 12)
    ]
    old_entries = [
        ("W1", "K2", f"25/{month}/2020", str(2**month)) for month in range(1, 5)
    ]
    forecasts = []
    for subdir, entries in (
        ("recent", recent_entries),
        ("all", old_entries + recent_entries),
    ):
        input_dir = write_inputs(
            tmp_path / subdir, **TINY_TABLES | {"timesheets": entries}
        )
        forecasts.append(
            predictions(forecast_project_hours(spark, input_dir).collect())
        )
    assert forecasts[0].keys() == forecasts[1].keys() and forecasts[0] != forecasts[1]


def test_every_employee_with_entries_gets_a_role_seen_in_training(setting):
    spark, input_dir = setting
    rows = predict_missing_roles(spark, input_dir).collect()
    facts = stated(input_dir, "fct_timesheets")
    training_roles = {row.role for row in rows if row.split == "train"}
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        {(fact[1], fact[3]) for fact in facts}
    )
    assert {row.predicted_role for row in rows} <= (training_roles or {None})


def test_every_project_with_entries_gets_a_positive_budget(setting):
    spark, input_dir = setting
    rows = estimate_missing_budgets(spark, input_dir).collect()
    facts = stated(input_dir, "fct_timesheets")
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        {(fact[4], fact[6]) for fact in facts}
    )
    assert all(0 < row.estimated_budget < math.inf for row in rows)


def test_predictions_are_null_without_training_labels(spark, tmp_path):
    unlabeled_dimensions = {
        name: [(*row[:2], None) for row in TINY_TABLES[name]] for name in DIMENSION_KEYS
    }
    input_dir = write_inputs(tmp_path, **TINY_TABLES | unlabeled_dimensions)
    for job in (predict_missing_roles, estimate_missing_budgets):
        assert set(predictions(job(spark, input_dir).collect()).values()) == {None}


def test_every_valid_entry_gets_a_finite_anomaly_score(setting):
    spark, input_dir = setting
    rows = unusual_timesheet_scores(spark, input_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        stated(input_dir, "int_timesheets_validated")
    )
    assert all(0 <= row.score < math.inf and row.main_signal for row in rows)


def test_forecast_baseline_and_actuals_match_reference_sql(setting):
    spark, input_dir = setting
    reference_sql = """
        SELECT
            project_id,
            sum(total_hours) FILTER (month BETWEEN '2024-09-01' AND '2024-11-01') / 3 AS baseline,
            coalesce(sum(total_hours) FILTER (month = '2024-12-01'), 0)
        FROM agg_hours_per_project_monthly GROUP BY project_id HAVING baseline > 0
    """
    rows = forecast_project_hours(spark, input_dir).collect()
    expected = query(input_dir, inline_dependencies(reference_sql)).fetchall()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(0 <= row.forecast_hours < math.inf for row in rows)


def test_segment_features_match_reference_sql(setting):
    spark, input_dir = setting
    reference_sql = """
        SELECT
            employee_id,
            sum(hours) / count(DISTINCT date),
            count(*) / count(DISTINCT date),
            count(DISTINCT date) FILTER (isodow(date) > 5) / count(DISTINCT date)
        FROM fct_timesheets GROUP BY employee_id
    """
    expected = query(input_dir, inline_dependencies(reference_sql)).fetchall()
    assert to_multiset(
        work_pattern_segments(spark, input_dir).drop("segment")
    ) == to_multiset(expected)


def test_segments_are_compact_and_independent_of_partitioning(
    spark, harsh_spark, medium_inputs
):
    rows = work_pattern_segments(spark, medium_inputs).collect()
    features, segments = np.array([row[1:4] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    features /= features.std(axis=0)

    def sum_squared_errors(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) == set(range(5))
    assert sum(
        sum_squared_errors(features[segments == segment]) for segment in range(5)
    ) <= 0.4 * sum_squared_errors(features)
    assert to_multiset(
        work_pattern_segments(harsh_spark, medium_inputs)
    ) == to_multiset(rows)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_segment_count_matches_distinct_points_up_to_k(spark, distinct):
    points = [(0.1, 7.0)] * 500 + [
        (0.1 + 1e-9 * step**9, 7.0) for step in range(1, distinct)
    ]
    df = literal_rows(spark, points, "x double, constant double")
    assignments = df.select("x", fit_segments(df, df.columns, 5)).distinct().collect()
    assert len(assignments) == len({segment for _, segment in assignments}) == distinct


def test_injected_anomalies_score_above_99th_percentile(
    spark, medium_inputs, sources, tmp_path
):
    entries = stated(medium_inputs, "int_timesheets_validated")
    top_pairs = [
        pair for pair, _ in Counter(row[1:3] for row in entries).most_common(20)
    ]
    # Synthetic typos that pass validation: 22 hours instead of 2, and the year 2042 instead of 2024.
    anomalies = {"hours": ("2025-01-02", "22"), "period": ("2042-03-04", "6")}
    sources["timesheets"] += [
        (*pair, *anomaly) for pair in top_pairs for anomaly in anomalies.values()
    ]

    rows = unusual_timesheet_scores(spark, write_inputs(tmp_path, **sources)).collect()

    assert len(rows) == len(entries) + 40
    p99_score = np.quantile([row.score for row in rows], 0.99)
    for signal, (entry_date, _) in anomalies.items():
        injected_rows = [row for row in rows if str(row.date) == entry_date]
        assert len(injected_rows) == 20
        assert all(
            row.score > p99_score and row.main_signal == signal for row in injected_rows
        )


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("entries", [0, 1, 5])
def test_jobs_handle_empty_and_tiny_inputs(spark, tmp_path, job, entries):
    recent_entries = [
        (*row[:2], f"{day + 1}/11/2024", "8")
        for day, row in enumerate(TINY_TABLES["timesheets"])
    ]
    rows = job(
        spark,
        write_inputs(
            tmp_path, **TINY_TABLES | {"timesheets": recent_entries[:entries]}
        ),
    ).collect()
    assert bool(rows) == bool(entries)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
