"""Test that approximate aggregations stay within their error bounds."""

import math
from collections import Counter, defaultdict

from cleanmart.plans.analytics.people import QUANTILES, approx_daily_hours_quantiles
from cleanmart.plans.analytics.projects import approx_distinct_staff
from tests.support import stated, write_inputs


def assert_staff_estimates_hold(spark, input_dir):
    employees_by_group = defaultdict(list)
    for _, employee, project, day, _ in stated(input_dir, "int_timesheets_validated"):
        periods = {
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
            "all": None,
        }
        for period in periods.items():
            employees_by_group[project, *period].append(employee)

    rows = approx_distinct_staff(spark, input_dir).collect()

    assert Counter(row[:3] for row in rows) == Counter(employees_by_group.keys())
    for row in rows:
        exact_count = len(set(employees_by_group[row[:3]]))
        assert row.timesheet_count == len(employees_by_group[row[:3]])
        assert row.approx_employees >= 1
        assert abs(row.approx_employees - exact_count) <= max(0.05 * exact_count, 1)


def assert_quantiles_hold(spark, input_dir):
    daily_hours = Counter()
    hours_by_group = defaultdict(list)
    for _, employee, _, role, *_, day, hours in stated(input_dir, "fct_timesheets"):
        daily_hours[role, employee, day] += hours
    for (role, _, day), hours in daily_hours.items():
        hours_by_group[role, day.replace(day=1)].append(hours)

    rows = approx_daily_hours_quantiles(spark, input_dir).collect()

    assert Counter(row[:2] for row in rows) == Counter(hours_by_group.keys())
    for row in rows:
        values = sorted(hours_by_group[row[:2]])
        assert row.working_days == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            assert (
                row[name]
                in values[min_rank - 1 : math.ceil((quantile + 0.005) * len(values))]
            )


def test_distinct_staff(setting):
    assert_staff_estimates_hold(*setting)


def test_daily_hours_quantiles(setting):
    assert_quantiles_hold(*setting)


def test_estimates_stay_within_bounds_for_high_cardinality_groups(spark, tmp_path):
    employees = [(f"E{i}", None, None) for i in range(90_000)]
    timesheets = [
        (f"E{i}", "P", f"1/{month}/2024", str((i * 7 % 2400 + 1) / 100))
        for month, start in ((1, 0), (2, 30_000))
        for i in range(start, start + 60_000)
    ]
    projects = [("P", None, None)]
    input_dir = write_inputs(
        tmp_path, employees=employees, projects=projects, timesheets=timesheets
    )
    assert_staff_estimates_hold(spark, input_dir)
    assert_quantiles_hold(spark, input_dir)
