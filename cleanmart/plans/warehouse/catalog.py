"""Model definitions: each model's layer, upstream dependencies and contract."""

from dataclasses import dataclass

from cleanmart.operators.contracts import Contract, Field

RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Model:
    """A warehouse table or view.

    ``order`` lists the output sort columns; a leading minus sign means descending.
    """

    layer: str
    upstream: tuple[str, ...]
    contract: Contract
    order: tuple[str, ...] = ()

    @property
    def is_view(self) -> bool:
        """Return whether the model is a view rather than a materialized table."""
        return self.layer == STAGING

    @property
    def columns(self) -> list[str]:
        """List the declared column names in order."""
        return [field.name for field in self.contract.fields]


_EMPLOYEE_ID = Field(
    "employee_id", "string", "Employee id, exactly as in the staff file."
)
_PROJECT_ID = Field(
    "project_id", "string", "Project id, exactly as in the project file."
)
_NAME = Field("name", "string", "Full name; null while under review.")
_ROLE = Field("role", "string", "Job title as given; null while under review.")
_PROJECT_NAME = Field(
    "project_name", "string", "Project title; null while under review."
)
_BUDGET = Field(
    "budget", "decimal(12,2)", "Labor budget; null if missing, invalid or negative."
)
_TIMESHEET_ID = Field("timesheet_id", "string", "MD5 of employee, project and day.")
_DATE = Field("date", "date", "The day worked.")
_HOURS = Field("hours", "decimal(5,2)", "Hours worked: over 0 and at most 24.")
_COUNT = Field("timesheet_count", "int", "Number of accepted entries.")
_TOTAL_HOURS = Field(
    "total_hours", "decimal(12,2)", "Sum of the accepted entries' hours."
)
_STAFF = Field(
    "distinct_employees", "int", "Number of different employees with an entry."
)

EMPLOYEE_FIELDS = (_EMPLOYEE_ID, _NAME, _ROLE)
_ENTRY_FIELDS = (_TIMESHEET_ID, _EMPLOYEE_ID, _PROJECT_ID, _DATE, _HOURS)

# In topological order: every model follows its upstream dependencies.
MODELS = {
    "stg_projects": Model(
        STAGING,
        ("projects",),
        Contract(
            "One typed row per project id.",
            (
                _PROJECT_ID,
                _PROJECT_NAME,
                _BUDGET._replace(description="Null if unreadable."),
            ),
        ),
    ),
    "stg_employees": Model(
        STAGING, ("employees",), Contract("One row per employee id.", EMPLOYEE_FIELDS)
    ),
    "stg_timesheets": Model(
        STAGING,
        ("timesheets",),
        Contract(
            "Typed entries without repeats; their ids are not verified yet.",
            _ENTRY_FIELDS,
        ),
    ),
    "int_timesheets_validated": Model(
        INTERMEDIATE,
        ("stg_timesheets", "stg_employees", "stg_projects"),
        Contract(
            "The accepted entries: those whose employee and project exist.",
            _ENTRY_FIELDS,
        ),
    ),
    "dim_projects": Model(
        MARTS,
        ("stg_projects",),
        Contract(
            "Every project, including those with a doubtful name or budget.",
            (_PROJECT_ID, _PROJECT_NAME, _BUDGET),
            key=("project_id",),
        ),
    ),
    "dim_employees": Model(
        MARTS,
        ("stg_employees",),
        Contract(
            "Every employee, including those with a doubtful name or role.",
            EMPLOYEE_FIELDS,
            key=("employee_id",),
        ),
    ),
    "fct_timesheets": Model(
        MARTS,
        ("int_timesheets_validated", "dim_employees", "dim_projects"),
        Contract(
            "One accepted entry per employee, project and day, with the attributes of both.",
            (
                _TIMESHEET_ID,
                _EMPLOYEE_ID,
                _NAME._replace(name="employee_name"),
                _ROLE._replace(name="employee_role"),
                _PROJECT_ID,
                _PROJECT_NAME,
                _BUDGET._replace(name="project_budget"),
                _DATE,
                _HOURS,
            ),
            key=("timesheet_id",),
        ),
    ),
    "agg_hours_per_project": Model(
        MARTS,
        ("fct_timesheets", "dim_projects"),
        Contract(
            "Entries, hours and staff of each project that has any.",
            (_PROJECT_ID, _PROJECT_NAME, _COUNT, _TOTAL_HOURS, _STAFF),
            key=("project_id",),
            not_null=("total_hours",),
        ),
        order=("-total_hours", "project_id"),
    ),
    "agg_hours_per_project_monthly": Model(
        MARTS,
        ("fct_timesheets", "dim_projects"),
        Contract(
            "Entries, hours and staff of each project in each month that has any.",
            (
                _PROJECT_ID,
                _PROJECT_NAME,
                Field("month", "date", "First day of the calendar month."),
                _COUNT,
                _TOTAL_HOURS,
                _STAFF,
            ),
            key=("project_id", "month"),
        ),
        order=("project_id", "month"),
    ),
    "rpt_project_economics": Model(
        MARTS,
        ("agg_hours_per_project", "dim_projects"),
        Contract(
            "Budget against logged hours for every project, started or not.",
            (
                _PROJECT_ID,
                _PROJECT_NAME,
                _BUDGET,
                _TOTAL_HOURS,
                _STAFF,
                Field(
                    "budget_per_hour",
                    "decimal(18,4)",
                    "Null without a budget or hours.",
                ),
            ),
            key=("project_id",),
        ),
        order=("project_id",),
    ),
}

# Marts exported as files for downstream consumers.
DELIVERED_MARTS = (
    "fct_timesheets",
    "agg_hours_per_project",
    "agg_hours_per_project_monthly",
    "rpt_project_economics",
)
