"""Tests for data quality and history jobs, using synthetic bad rows and hand-computed results."""

from datetime import date

import pytest

from cleanmart.jobs import all_jobs
from tests.made_up import ALT_DATE_FORMAT_ENTRY, TINY_TABLES
from tests.support import to_multiset, write_inputs

JAN, FEB, MAR, APR = (date(2023, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, write_inputs(tmp_path, **TINY_TABLES | tables)
    )


def entries(*date_hours_pairs):
    """Build timesheet rows for one known employee and project from (date, hours) pairs."""
    return [("W1", "K1", *pair) for pair in date_hours_pairs]


def test_reconciliation_accounts_for_every_source_row(run):
    assert to_multiset(run("source_row_reconciliation")) == to_multiset(
        [
            ("employees", 6, 1, 1, 0, 2, 2),
            ("projects", 6, 1, 1, 0, 2, 2),
            ("timesheets", 13, 1, 5, 3, 0, 4),
        ]
    )


def test_scorecard_includes_unknown_projects_and_unparseable_dates(run):
    assert to_multiset(run("project_quality_scorecard")) == to_multiset(
        [
            ("K1", FEB, True, 3, 1, 2, 1 / 3),
            ("K1", MAR, True, 6, 0, 1, 5 / 6),
            ("K1", None, True, 1, 0, 0, 1.0),
            ("K2", MAR, True, 1, 0, 1, 0.0),
            ("K9", MAR, False, 1, 0, 0, 1.0),
            (None, MAR, False, 1, 0, 0, 1.0),
        ]
    )


def test_review_queue_reports_affected_hours(run):
    assert to_multiset(run("review_queue")) == to_multiset(
        [
            ("employees", "W2", "missing_name", None, 1, 24),
            ("employees", "W3", "missing_role", None, 0, 0),
            ("projects", "K2", "missing_name", None, 1, 4),
            ("projects", "K2", "invalid_budget", "10-20", 1, 4),
            ("projects", "K3", "invalid_budget", "-1", 0, 0),
        ]
    )


def test_dedup_after_parsing_keeps_minimum_valid_hours(run):
    rows = [
        *entries(("3/2/2023", "0"), ("3/2/2023", "10"), ("3/2/2023", "10")),
        ALT_DATE_FORMAT_ENTRY,
    ]
    result_df = run("dedup_after_parsing", timesheets=rows).drop("timesheet_id")
    assert to_multiset(result_df) == to_multiset(
        [("W1", "K1", date(2023, 2, 3), 2, 3, 2)]
    )


def test_conflicting_duplicates_compare_raw_strings(run):
    rows = entries(("a", "8"), ("a", "8"), ("b", "8"), ("b", "8.0"))
    rows += entries((None, "0"), (None, "9"), (None, "10"), (None, None))
    assert to_multiset(run("conflicting_duplicates", timesheets=rows)) == to_multiset(
        [
            ("W1", "K1", "b", 2, 2, "8", 8, 8, False),
            ("W1", "K1", None, 4, 4, "0", 9, 10, True),
        ]
    )


def test_profile_counts_code_points_and_breaks_ties_lexicographically(run):
    employees = [("b", " é😀", None), ("a", "x ", None), (None, "x ", None)]
    profile_df = run("source_column_profile", employees=employees).filter(
        "source_table = 'employees'"
    )
    assert to_multiset(profile_df.drop("source_table")) == to_multiset(
        [
            ("employee_id", 3, 1, 0, 2, 1, "a", 1),
            ("name", 3, 0, 3, 2, 3, "x ", 2),
            ("role", 3, 3, 0, 0, None, None, None),
        ]
    )


def test_date_is_ambiguous_when_day_is_at_most_12_and_differs_from_month(run):
    dates = [
        "2/2/2023",
        "12/2/2023",
        "13/2/2023",
        "2023-2-3",
        "1-JAN-69",
        "30/2/2023",
        None,
    ]
    assert to_multiset(
        run("date_format_profile", timesheets=entries(*((d, "8") for d in dates)))
    ) == to_multiset(
        [
            ("day_first", FEB, 3, 3, 1),
            ("iso", FEB, 1, 1, 0),
            ("month_name", date(1969, 1, 1), 1, 1, 0),
            ("unparseable", None, 1, 1, 0),
            ("missing", None, 1, 0, 0),
        ]
    )


def test_checks_and_staging_disagree_only_on_rounding_and_lenient_parsing(run):
    rows = entries(("2023/2/3", "24.004"), (None, "24.004"), ("x", "24.005"))
    rows += entries(("3/2/2023", "0.004"), ("3/2/2023", "0.005"))
    assert to_multiset(
        run("check_filter_disagreements", timesheets=rows)
    ) == to_multiset(
        [
            ("date", "2023/2/3", "dropped_unflagged", 1),
            ("hours", "24.004", "flagged_but_kept", 2),
            ("hours", "0.004", "dropped_unflagged", 1),
        ]
    )


def test_invalid_value_is_frequent_at_two_percent_threshold(run):
    hours = [None] * 195 + ["x"] * 4 + ["y", "8"]
    result_df = run(
        "approx_frequent_offenders",
        timesheets=entries(*(("3/2/2023", h) for h in hours)),
    )
    assert to_multiset(result_df) == to_multiset(
        [("hours", None, 195, 200), ("hours", "x", 4, 200)]
    )


def test_dangling_key_suggestion_requires_unique_match(run):
    employees = [(key, None, None) for key in ("W1", "W2", "W02")]
    rows = [
        (key, "K1", None, None) for key in (" w001", " w001", "w2", "W10", "W1", None)
    ]
    result_df = run(
        "dangling_key_suggestions", employees=employees, timesheets=rows
    ).drop("column_name")
    assert to_multiset(result_df) == to_multiset(
        [(" w001", 2, 1, "W1"), ("w2", 1, 2, None), ("W10", 1, 0, None)]
    )


def test_repair_proposals_skip_ambiguous_values_and_flag_duplicates(run):
    rows = entries(("1/1/2023", "1,000"), ("1/2/2023", "8h"), ("1.2.2023", "6"))
    rows += entries(("1/3/2023", "8"), ("2023/3/1", "7,5"), ("1/4/2023", "7:15"))
    proposals_df = run("repair_proposals", timesheets=rows)
    assert to_multiset(proposals_df.select(proposals_df.columns[-4:])) == to_multiset(
        [
            (FEB, 8, False, True),
            (FEB, 6, False, True),
            (MAR, 7.5, True, False),
            (APR, 7.25, False, False),
        ]
    )


def test_dimension_drift_compares_only_latest_extract(run):
    extract_rows = [
        ("W1", "Old", None, JAN),
        ("W1", "Ada", None, FEB),
        ("W5", "Eve", None, FEB),
    ]
    drift_df = run(
        "dimension_drift",
        employees=TINY_TABLES["employees"][:3],
        projects=TINY_TABLES["projects"][:1],
        employee_extracts=extract_rows,
        project_extracts=[("K1", "Atlas", "1e3", JAN)],
    )
    assert to_multiset(drift_df) == to_multiset(
        [
            ("employees", "W1", "role", "Data Engineer", None),
            ("employees", "W2", "not_in_extract", None, None),
            ("employees", "W5", "not_on_file", None, None),
        ]
    )


def test_issue_escalates_when_age_exceeds_60_days(run):
    extract_dates = first, second, last = JAN, date(2023, 1, 2), date(2023, 3, 3)
    roles = {"W1": [None, None, None], "W2": ["x", None, None], "W3": [None, "x", None]}
    extract_rows = [
        (key, "Ada", *pair)
        for key in roles
        for pair in zip(roles[key], extract_dates, strict=True)
    ]
    issues_df = run("review_issue_aging", employee_extracts=extract_rows).drop(
        "source_table", "issue"
    )
    assert to_multiset(issues_df) == to_multiset(
        [
            ("W1", first, None, 61, "error"),
            ("W2", second, None, 60, "warn"),
            ("W3", first, second, 1, "closed"),
            ("W3", last, None, 0, "warn"),
        ]
    )


def test_alert_requires_failure_rate_to_more_than_double(run):
    names_by_date = {
        JAN: [None, *"abcde"],
        FEB: [None, *"ab"],
        MAR: [None, None, None, "a"],
    }
    extract_rows = [
        (f"K{n}", name, "1", day)
        for day in names_by_date
        for n, name in enumerate(names_by_date[day])
    ]
    alerts_df = run("check_history_alerts", project_extracts=extract_rows).filter(
        "check_id = 'null_name'"
    )
    assert to_multiset(alerts_df.drop("source_table", "check_id")) == to_multiset(
        [(JAN, 6, 1, None, False), (FEB, 3, 1, 1, False), (MAR, 4, 3, 1, True)]
    )


def test_reappearing_project_starts_new_scd2_version(run):
    extract_rows = [("K1", "Atlas", "500", JAN), ("K1", "Atlas", "500.00", FEB)]
    extract_rows += [
        ("K1", "Atlas", "500", APR),
        ("K2", None, "-1", MAR),
        ("K2", None, "x", APR),
    ]
    assert to_multiset(
        run("project_history_snapshot", project_extracts=extract_rows)
    ) == to_multiset(
        [
            ("K1", JAN, MAR, "Atlas", 500),
            ("K1", APR, None, "Atlas", 500),
            ("K2", MAR, None, None, None),
        ]
    )


def test_reverted_role_starts_new_scd2_version(run):
    role_by_date = {JAN: "Dev", FEB: None, MAR: "Dev", APR: "Dev"}
    extract_rows = [("W1", "Ada", role, day) for day, role in role_by_date.items()]
    assert to_multiset(
        run("employee_history_snapshot", employee_extracts=extract_rows)
    ) == to_multiset(
        [
            ("W1", JAN, FEB, "Ada", "Dev"),
            ("W1", FEB, MAR, "Ada", None),
            ("W1", MAR, None, "Ada", "Dev"),
        ]
    )
