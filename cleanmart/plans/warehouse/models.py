"""Transform raw employees, projects and timesheets into a star schema with three rollups."""

from collections.abc import Callable, Mapping
from functools import cached_property, partial
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from cleanmart.functions import ColumnOrName
from cleanmart.functions.dates import month_start
from cleanmart.functions.numbers import safe_ratio
from cleanmart.operators.cleanse import (
    collect_to_arrays,
    dedup_by_key,
    apply_per_key_group,
    nullify_invalid,
    range_filter,
    require_keys,
)
from cleanmart.operators.joins import (
    dim_preserving_join,
    fits_broadcast,
    fk_filter,
    lookup_join,
    star_enrich,
)
from cleanmart.operators.rollups import exact_count, exact_distinct, exact_sum
from cleanmart.plans.warehouse.catalog import MODELS
from cleanmart.plans.warehouse.rules import (
    ASSIGNMENT_KEY,
    ENTRY_KEY,
    MAX_HOURS,
    parse_budget,
    timesheet_id,
    typed_values,
)
from cleanmart.sources.inputs import SOURCE_COLUMNS, read_input
from cleanmart.sources.scratch import materialize


def deduplicate_by_id(raw: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null key and keep the minimum row per key, comparing raw strings."""
    return dedup_by_key(require_keys(raw, *keys), keys)


def stage_projects(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate projects by id and any ``extra_keys``, and parse the budget."""
    return deduplicate_by_id(raw, "project_id", *extra_keys).withColumn(
        "budget", parse_budget("budget")
    )


def stage_timesheets(raw: DataFrame) -> DataFrame:
    """Deduplicate on the raw key, parse values, drop invalid rows and add a surrogate key.

    Deduplication runs before parsing. The same date in two formats therefore yields two rows
    with the same id, and the load then fails the fact table's unique key check.
    """
    return (
        raw.transform(require_keys, "employee_id")
        .transform(dedup_by_key, ENTRY_KEY, parse=typed_values, in_runs=True)
        .transform(require_keys, "date")
        .transform(range_filter, "hours", 0, MAX_HOURS)
        .select(timesheet_id(), *ENTRY_KEY, "hours")
    )


def recompute_timesheet_id(entries: DataFrame) -> DataFrame:
    """Recompute ``timesheet_id`` so that Spark can prune it from upstream shuffles.

    The id does not compress and is several times larger than the rest of the row.
    """
    return entries.withColumn("timesheet_id", timesheet_id())


def build_project_dimension(staged_df: DataFrame) -> DataFrame:
    """Set negative budgets to null, keeping the project for review."""
    return nullify_invalid(staged_df, "budget", col("budget") < 0)


def deduplicate_daily_entries(entries: DataFrame) -> DataFrame:
    """Keep the minimum hours per employee, project and day."""
    return entries.groupBy(*ENTRY_KEY).agg(F.min("hours").alias("hours"))


def join_per_assignment(
    entries: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``join_fn`` to one row per employee, project and year instead of to every entry.

    Drops ``timesheet_id``. See ``recompute_timesheet_id``.
    """
    return apply_per_key_group(
        entries.drop("timesheet_id"), ASSIGNMENT_KEY, year("date"), join_fn
    )


def join_dimensions(
    entries: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    keys_like: DataFrame | None = None,
    count: Observation | None = None,
    bundled: bool = False,
) -> DataFrame:
    """Join entries to both dimensions, dropping entries with an unmatched foreign key.

    ``count`` observes the number of ``entries`` before filtering. It runs after the joins, in the
    result stage, where Spark counts each task's metrics only once even if the task is retried.
    If ``bundled`` is set, the joins use ``join_per_assignment``.
    """
    renames = {
        "name": "employee_name",
        "role": "employee_role",
        "budget": "project_budget",
    }
    dimensions = {
        key: dim_df.withColumnsRenamed(renames).withColumn(f"known_{key}", lit(True))
        for key, dim_df in (("employee_id", employees), ("project_id", projects))
    }
    enrich = partial(
        star_enrich,
        dimensions=dimensions,
        spread_by=ASSIGNMENT_KEY,
        keys_like=keys_like,
    )
    enriched_df = join_per_assignment(entries, enrich) if bundled else enrich(entries)
    if count:
        enriched_df = enriched_df.observe(count, F.count("*").alias("entries"))
    matched_df = enriched_df.filter("known_employee_id AND known_project_id")
    return matched_df.drop("known_employee_id", "known_project_id")


def aggregate_effort(entries: DataFrame, *period_cols: ColumnOrName) -> DataFrame:
    """Count entries and sum their hours by employee, project and any ``period_cols``."""
    return entries.groupBy("employee_id", "project_id", *period_cols).agg(
        F.count("*").alias("timesheet_count"), F.sum("hours").alias("hours")
    )


def entry_totals() -> list[Column]:
    """Return aggregate expressions for entry count, total hours and distinct employees."""
    return [
        exact_count().alias("timesheet_count"),
        exact_sum("hours").alias("total_hours"),
        exact_distinct("employee_id").alias("distinct_employees"),
    ]


def aggregate_project_totals(effort_df: DataFrame, *period_cols: str) -> DataFrame:
    """Roll up effort from one row per employee, project and period to project totals."""
    return effort_df.groupBy("project_id", *period_cols).agg(
        exact_sum("timesheet_count", "int").alias("timesheet_count"),
        exact_sum("hours").alias("total_hours"),
        exact_count().alias("distinct_employees"),
    )


class Dimensions:
    """The employee and project models, as lazy DataFrames over their raw tables."""

    sources = ("employees", "projects")

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.employees = raw["employees"]
        self.projects = raw["projects"]

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> Self:
        """Create an instance from the raw tables in ``input_dir``."""
        return cls({name: read_input(spark, input_dir, name) for name in cls.sources})

    @cached_property
    def stg_employees(self) -> DataFrame:
        return deduplicate_by_id(self.employees, "employee_id")

    @cached_property
    def stg_projects(self) -> DataFrame:
        return stage_projects(self.projects)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return self.stg_employees

    @cached_property
    def dim_projects(self) -> DataFrame:
        return build_project_dimension(self.stg_projects)

    def with_known_ids(self, rows: DataFrame, **options) -> DataFrame:
        """Filter to rows whose employee and project ids both exist in the raw tables."""
        parents = {"employee_id": self.employees, "project_id": self.projects}
        return fk_filter(rows, parents, **options)

    def with_employee(self, rows: DataFrame, *attributes: str, **options) -> DataFrame:
        """Add attributes from the employee dimension. See ``lookup_join``."""
        employees = self.dim_employees.select("employee_id", *attributes)
        return lookup_join(rows, employees, "employee_id", **options)

    def with_project(self, rows: DataFrame, *attributes: str, **options) -> DataFrame:
        """Add attributes from the project dimension. See ``lookup_join``."""
        projects = self.dim_projects.select("project_id", *attributes)
        return lookup_join(rows, projects, "project_id", **options)

    def enrich(self, entries: DataFrame, **options) -> DataFrame:
        """Join entries to both dimensions to produce fact rows. See ``join_dimensions``."""
        return join_dimensions(
            entries, self.dim_employees, self.dim_projects, **options
        )


class Star(Dimensions):
    """All ten warehouse models, as lazy DataFrames over the three raw tables.

    Each model is an attribute, and ``star[name]`` returns a model or raw table by name. Once
    ``use`` has supplied a materialized model, models derived afterwards read the stored data.
    ``counted`` holds the view row counts observed during a build.
    """

    sources = tuple(SOURCE_COLUMNS)

    def __init__(self, raw: Mapping[str, DataFrame]):
        super().__init__(raw)
        self.timesheets = raw["timesheets"]
        self.counted: dict[str, int] = {}
        self._stored: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS and name not in self.sources:
            raise KeyError(name)
        return getattr(self, name)

    def use(self, name: str, stored_df: DataFrame) -> None:
        """Replace a model with its materialized DataFrame for subsequent reads."""
        self._stored.add(name)
        setattr(self, name, stored_df)

    def is_stored(self, name: str) -> bool:
        """Return whether ``use`` has supplied a materialized DataFrame for the model."""
        return name in self._stored

    def share(
        self, name: Literal["int_timesheets_validated", "fct_timesheets"]
    ) -> None:
        """Materialize entries once for reuse by consumers that need no dimension attributes."""
        entries = materialize(self[name].select(*ENTRY_KEY, "hours"))
        self.use(name, entries.select(timesheet_id(), "*"))

    @property
    def logged_ids(self) -> DataFrame:
        """Return the raw join keys, a cheap approximation of the staged key distribution."""
        return require_keys(self.timesheets, "employee_id").select(*ASSIGNMENT_KEY)

    def _is_worth_bundling(self, projects: DataFrame) -> bool:
        """Return whether entries are staged by employee and reshuffled to join ``projects``."""
        return not fits_broadcast(self.timesheets) and not fits_broadcast(projects)

    @cached_property
    def stg_timesheets(self) -> DataFrame:
        return stage_timesheets(self.timesheets)

    @cached_property
    def int_timesheets_validated(self) -> DataFrame:
        return self.accepted(self.stg_timesheets).select(
            timesheet_id(), *ENTRY_KEY, "hours"
        )

    def accepted(self, staged_df: DataFrame) -> DataFrame:
        """Filter to staged entries whose employee and project both exist."""
        bundled = self._is_worth_bundling(self.projects.select("project_id"))
        entries = staged_df.drop("timesheet_id")
        return (
            join_per_assignment(entries, self._known)
            if bundled
            else self._known(entries)
        )

    def accepted_years(self) -> DataFrame:
        """Group accepted entries by assignment and year into arrays of ``date`` and ``hours``."""
        entries = self.stg_timesheets.select(*ENTRY_KEY, "hours")
        return self._known(collect_to_arrays(entries, ASSIGNMENT_KEY, year("date")))

    def _known(self, staged_df: DataFrame) -> DataFrame:
        return self.with_known_ids(
            staged_df, spread_by=ASSIGNMENT_KEY, keys_like=self.logged_ids
        )

    @cached_property
    def fct_timesheets(self) -> DataFrame:
        return self.fact()

    def fact(self, observation: Observation | None = None) -> DataFrame:
        """Build the fact DataFrame. ``observation`` records the number of input entries."""
        # Enrichment also drops unmatched ids, so only use validated entries if already stored.
        is_validated = self.is_stored("int_timesheets_validated")
        entries = self.int_timesheets_validated if is_validated else self.stg_timesheets
        bundled = not is_validated and self._is_worth_bundling(self.dim_projects)
        facts = self.enrich(
            entries, keys_like=self.logged_ids, count=observation, bundled=bundled
        )
        return recompute_timesheet_id(facts).select(*MODELS["fct_timesheets"].columns)

    def _named(self, totals: DataFrame) -> DataFrame:
        """Add ``project_name`` to a rollup, whose key distribution resembles the dimension's."""
        return self.with_project(totals, "project_name", keys_like=self.dim_projects)

    @cached_property
    def agg_hours_per_project(self) -> DataFrame:
        totals = self._named(aggregate_project_totals(self.effort()))
        return totals.select(*MODELS["agg_hours_per_project"].columns)

    @cached_property
    def agg_hours_per_project_monthly(self) -> DataFrame:
        totals = self._named(aggregate_project_totals(self.monthly_effort, "month"))
        return totals.select(*MODELS["agg_hours_per_project_monthly"].columns)

    @cached_property
    def rpt_project_economics(self) -> DataFrame:
        is_rolled_up = self.is_stored("agg_hours_per_project")
        totals = (
            self.agg_hours_per_project
            if is_rolled_up
            else aggregate_project_totals(self.effort())
        )
        measures = totals.select("project_id", "total_hours", "distinct_employees")
        projects = dim_preserving_join(self.dim_projects, measures, "project_id")
        return projects.withColumn(
            "budget_per_hour", safe_ratio("budget", "total_hours")
        )

    @cached_property
    def monthly_effort(self) -> DataFrame:
        return self.effort(month_start("date").alias("month"))

    def effort(self, *period_cols: ColumnOrName) -> DataFrame:
        """Return the facts' ``timesheet_count`` and ``hours`` per employee, project and period."""
        for name in ("fct_timesheets", "int_timesheets_validated"):
            if self.is_stored(name):
                return aggregate_effort(self[name], *period_cols)
        # Filter out unmatched ids after aggregating, when there are far fewer rows to join.
        return self.with_known_ids(aggregate_effort(self.stg_timesheets, *period_cols))
