"""The warehouse's nineteen data quality checks: sixteen on the sources and three on the marts."""

from cleanmart.operators import checks
from cleanmart.operators.suite import Check
from cleanmart.plans.warehouse.rules import ACCEPTED_ROLES, ENTRY_KEY, MAX_HOURS

_REVIEW_OPTIONS = {"severity": "warn", "handling": "kept in dim, flagged warn"}


def _column_check(
    name: str, table: str, column: str, check_fn, arguments=None, **options
) -> Check:
    options.setdefault("sample", ("%s", column))
    return Check(
        name,
        table,
        column,
        check_fn,
        {"column": column, **(arguments or {})},
        **options,
    )


def _unique_id_check(table: str, column: str) -> Check:
    handling = f"dropped in stg_{table} (one row per id is kept)"
    sample = ("%s", "unique_field")
    return _column_check(
        "unique", table, column, checks.unique, sample=sample, handling=handling
    )


def _required_value_check(table: str, column: str, dropped_in: str) -> Check:
    handling = f"dropped in {dropped_in} (no {column})"
    return _column_check("not_null", table, column, checks.not_null, handling=handling)


def _expected_value_check(table: str, column: str, id_column: str) -> Check:
    sample = ("%s", id_column)
    return _column_check(
        "not_null", table, column, checks.not_null, sample=sample, **_REVIEW_OPTIONS
    )


def _foreign_key_check(
    table: str, column: str, parent: str, handling: str = ""
) -> Check:
    return _column_check(
        "relationships",
        table,
        column,
        checks.relationships,
        related={"parent": parent},
        sample=("%s", "from_field"),
        handling=handling,
    )


_UNKNOWN_ID_HANDLING = "dropped in int_timesheets_validated (the id is not on file)"

SOURCE_CHECKS = (
    _unique_id_check("projects", "project_id"),
    _required_value_check("projects", "project_id", dropped_in="stg_projects"),
    _expected_value_check("projects", "project_name", id_column="project_id"),
    _column_check(
        "invalid_budget",
        "projects",
        "budget",
        checks.valid_amount,
        sample=("%s(%s)", "project_id", "budget"),
        **_REVIEW_OPTIONS,
    ),
    _unique_id_check("employees", "employee_id"),
    _required_value_check("employees", "employee_id", dropped_in="stg_employees"),
    _expected_value_check("employees", "name", id_column="employee_id"),
    _expected_value_check("employees", "role", id_column="employee_id"),
    _column_check(
        "accepted_values",
        "employees",
        "role",
        checks.accepted_values,
        {"values": ACCEPTED_ROLES},
        sample=("%s", "value_field"),
        handling="kept in dim, with the role as given",
    ),
    Check(
        "unique_natural_key",
        "timesheets",
        "+".join(ENTRY_KEY),
        checks.unique_natural_key,
        {"columns": ENTRY_KEY},
        sample=("%s/%s/%s", *ENTRY_KEY),
        handling="dropped in stg_timesheets (one row per key is kept)",
    ),
    _required_value_check("timesheets", "employee_id", dropped_in="stg_timesheets"),
    _foreign_key_check("timesheets", "employee_id", "employees", _UNKNOWN_ID_HANDLING),
    _required_value_check(
        "timesheets", "project_id", dropped_in="int_timesheets_validated"
    ),
    _foreign_key_check("timesheets", "project_id", "projects", _UNKNOWN_ID_HANDLING),
    _column_check(
        "date_parseable",
        "timesheets",
        "date",
        checks.date_parseable,
        handling="dropped in stg_timesheets (unreadable date)",
    ),
    _column_check(
        "hours_in_range",
        "timesheets",
        "hours",
        checks.number_in_range,
        {"above": 0, "at_most": MAX_HOURS},
        handling="dropped in stg_timesheets (unusable hours)",
    ),
)

MART_CHECKS = (
    _foreign_key_check("fct_timesheets", "employee_id", "dim_employees"),
    _foreign_key_check("fct_timesheets", "project_id", "dim_projects"),
    _foreign_key_check("agg_hours_per_project_monthly", "project_id", "dim_projects"),
)

ALL_CHECKS = SOURCE_CHECKS + MART_CHECKS
