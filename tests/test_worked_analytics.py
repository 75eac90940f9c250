"""Boundary tests for the timesheet analytics jobs, with hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta
from hashlib import md5

import pytest

from cleanmart.jobs import all_jobs
from tests.support import to_multiset, write_inputs

STAFF = [("A", "Ada", "Dev"), ("B", "Bo", None), ("C", None, "Dev"), ("D", "Di", "Dev")]
PROJECTS = [("P", "Atlas", "100"), ("Q", "Bay", None)]
NOON = datetime(2024, 2, 1, 12, tzinfo=UTC)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(day_number)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, entries, **extra_tables):
        timesheets = [
            (employee_id, project_id, str(day(n)), str(hours))
            for employee_id, project_id, n, hours in entries
        ]
        tables = {
            "employees": STAFF,
            "projects": PROJECTS,
            "timesheets": timesheets,
            **extra_tables,
        }
        return to_multiset(
            all_jobs()[job_name](spark, write_inputs(tmp_path, **tables))
        )

    return run_job


def test_assignment_spell_splits_when_gap_exceeds_14_days(run):
    entries = [
        ("A", "P", 1, 1),
        ("A", "P", 15, 2),
        ("A", "P", 30, 4),
        ("A", "Q", 20, 8),
    ]
    assert run("assignment_spells", entries) == to_multiset(
        [
            ("A", "P", day(1), day(15), 2, 3),
            ("A", "P", day(30), day(30), 1, 4),
            ("A", "Q", day(20), day(20), 1, 8),
        ]
    )


def test_rolling_window_includes_exactly_27_preceding_days(run):
    entries = [
        ("A", "P", 1, 1),
        ("B", "P", 28, 2),
        ("B", "P", 29, 4),
        ("A", "Q", 29, 8),
    ]
    assert run("rolling_project_tempo", entries) == to_multiset(
        [
            ("P", day(1), 1, 1, 1),
            ("P", day(28), 2, 3, 2),
            ("P", day(29), 4, 6, 1),
            ("Q", day(29), 8, 8, 1),
        ]
    )


def test_timesheet_gaps_exclude_weekends(run):
    entries = [("A", "P", 5, 1), ("A", "Q", 8, 1), ("A", "P", 10, 1), ("A", "P", 21, 1)]
    expected = [("A", day(8), day(10), 1), ("A", day(10), day(21), 7)]
    assert run("timesheet_gaps", entries) == to_multiset(expected)


def test_weekly_load_spans_year_boundary_and_counts_overtime_above_40_hours(run):
    entries = [("A", "P", 365, 24), ("A", "Q", 365, 14), ("A", "P", 371, 2.5)]
    entries += [("B", "P", 1, 20), ("B", "P", 5, 20)]
    assert run("employee_weekly_load", entries) == to_multiset(
        [
            ("A", day(365), "Dev", 2, 2, 40.5, 2.5, 0.5),
            ("B", day(1), None, 2, 1, 40, 0, 0),
        ]
    )


def test_burn_down_fills_missing_months(run):
    entries = [("A", "P", 31, 4), ("A", "P", 61, 6), ("A", "Q", 1, 2)]
    assert run("project_burn_down", entries) == to_multiset(
        [
            ("P", day(1), 4, 4, 25.0),
            ("P", day(32), 0, 4, 25.0),
            ("P", day(61), 6, 10, 10.0),
            ("Q", day(1), 2, 2, None),
        ]
    )


def test_top_contributors_break_ties_by_id_and_use_project_total_for_shares(run):
    entries = [
        ("D", "P", 1, 2),
        ("D", "P", 2, 2),
        *((employee_id, "P", 1, 2) for employee_id in "CBA"),
    ]
    assert run("top_contributors_per_project", entries) == to_multiset(
        [
            ("P", 1, "D", "Di", 4, 0.4),
            ("P", 2, "A", "Ada", 2, 0.2),
            ("P", 3, "B", "Bo", 2, 0.2),
        ]
    )


def test_null_role_is_distinct_from_subtotal(run):
    totals = (3, 7, 2)
    ada_totals = (2, 3, 1)
    bo_totals = (1, 4, 1)
    assert run(
        "hours_subtotals", [("A", "P", 1, 1), ("A", "P", 91, 2), ("B", "P", 1, 4)]
    ) == to_multiset(
        [
            ("total", None, None, None, *totals),
            ("project", "P", None, None, *totals),
            ("quarter", None, None, day(1), *totals),
            ("project+quarter", "P", None, day(1), *totals),
            ("role", None, "Dev", None, *ada_totals),
            ("role", None, None, None, *bo_totals),
            ("project+role", "P", "Dev", None, *ada_totals),
            ("project+role", "P", None, None, *bo_totals),
            ("role+quarter", None, "Dev", day(1), *ada_totals),
            ("role+quarter", None, None, day(1), *bo_totals),
            ("project+role+quarter", "P", "Dev", day(1), *ada_totals),
            ("project+role+quarter", "P", None, day(1), *bo_totals),
        ]
    )


def test_hour_limits_are_inclusive(run):
    entries = [
        ("A", "P", 1, 20),
        ("A", "Q", 1, 4),
        ("B", "P", 1, 20),
        ("B", "Q", 1, 4.25),
    ]
    entries += [(employee_id, "P", n, 22) for employee_id in "AB" for n in range(2, 10)]
    assert run("custom_check_hour_limits", entries) == to_multiset(
        [
            ("daily_hours", "error", "B", day(1), 24.25),
            ("monthly_hours", "warn", "B", day(1), 200.25),
        ]
    )


def test_audit_sample_selects_up_to_three_entries_per_quarter(run):
    timesheet_ids = {
        n: md5(f"A|P|{day(n)}".encode()).hexdigest() for n in (1, 2, 3, 91, 92)
    }
    ranked_days = enumerate(sorted((1, 2, 3, 91), key=timesheet_ids.get)[:3], start=1)
    expected = [
        ("P", day(1), rank, timesheet_ids[n], "A", day(n), 8, 4)
        for rank, n in ranked_days
    ]
    expected.append(("P", day(92), 1, timesheet_ids[92], "A", day(92), 8, 1))
    assert run(
        "audit_sample", [("A", "P", n, 8) for n in timesheet_ids]
    ) == to_multiset(expected)


def test_version_diff_excludes_projects_with_net_zero_corrections(run):
    entries = [("A", "P", 1, 8), ("A", "Q", 1, 5), ("A", "Q", 2, 5)]
    changes = [("A", "P", 1, 3), ("B", "P", 1, 1), ("A", "Q", 1, 4), ("A", "Q", 2, 6)]
    updates = [
        (update_id, employee_id, project_id, f"{n}/1/2024", str(hours), NOON, day(40))
        for update_id, (employee_id, project_id, n, hours) in enumerate(changes)
    ]
    diff = run("economics_version_diff", entries, timesheet_updates=updates)
    assert diff == to_multiset([("P", 8, 4, -4, 1, 2, 12.5, 25)])


def test_change_log_ignores_no_op_and_stale_updates(run):
    versions = [("8.0", 1, 40), ("5", 2, 47), ("6", 3, 47), ("7", 2, 54), ("25", 4, 54)]
    updates = [
        (
            update_id,
            "A",
            "P",
            "1/1/2024",
            hours,
            NOON + timedelta(submit_offset_days),
            day(batch_day),
        )
        for update_id, (hours, submit_offset_days, batch_day) in enumerate(versions)
    ]
    updates += [(9, "B", "P", "1/1/2024", "2", NOON, day(54))] * 2
    assert run(
        "timesheet_change_log", [("A", "P", 1, 8)], timesheet_updates=updates
    ) == to_multiset(
        [
            (day(47), "A", "P", day(1), "corrected", 8, 6, 2),
            (day(54), "B", "P", day(1), "inserted", None, 2, 9),
        ]
    )


def test_update_is_delayed_when_lag_exceeds_7_days(run):
    on_time = (1, "A", "P", "31/1/2024", "8", NOON, day(39))
    delayed = (2, "A", "P", "5/1/2024", "8", NOON - timedelta(1), day(39))
    unparseable = (3, "A", "P", "soon", "8", NOON, day(39))
    metrics = run(
        "feed_freshness", [], timesheet_updates=[on_time, on_time, delayed, unparseable]
    )
    assert metrics == to_multiset(
        [(day(39), 4, 3, NOON.replace(tzinfo=None), 1, 1, 1, day(5))]
    )
