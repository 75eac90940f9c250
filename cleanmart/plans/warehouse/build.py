"""Write and publish the warehouse models, either in a full build or individually."""

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from cleanmart.operators.contracts import (
    Candidate,
    ContractViolation,
    PublishResult,
    conform,
    publish_if_valid,
)
from cleanmart.operators.rows import literal_rows, sort_rows, table_counts
from cleanmart.plans.warehouse.catalog import MODELS
from cleanmart.plans.warehouse.landing import raw_tables, raw_versions
from cleanmart.plans.warehouse.models import Star
from cleanmart.session import job_pool
from cleanmart.sources.store import Table, Warehouse

logger = logging.getLogger(__name__)

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"

VIEWS = tuple(name for name, model in MODELS.items() if model.is_view)
TABLES = tuple(name for name, model in MODELS.items() if not model.is_view)

_DIMENSIONS = ("dim_projects", "dim_employees")
_ACCEPTED = "int_timesheets_validated"
_FACT = "fct_timesheets"


def get_model_table(warehouse: Warehouse, name: str) -> Table:
    """Return the warehouse table that stores a model."""
    return warehouse.table(MODELS[name].layer, name)


def load_published_star(warehouse: Warehouse, rebuilding: Collection[str] = ()) -> Star:
    """Load the published models, recomputing any that are unpublished or in ``rebuilding``."""
    star = Star(raw_tables(warehouse))
    for name in TABLES:
        if (
            name not in rebuilding
            and (table := get_model_table(warehouse, name)).exists()
        ):
            star.use(name, table.read())
    return star


def load_current_star(warehouse: Warehouse) -> Star:
    """Load the published models, recomputing any not built from the current raw table versions."""
    current_versions = raw_versions(warehouse)
    stale = [
        name
        for name in TABLES
        if _get_raw_versions(warehouse, name) != current_versions
    ]
    return load_published_star(warehouse, rebuilding=stale)


def _get_raw_versions(warehouse: Warehouse, name: str) -> list[int] | None:
    return get_model_table(warehouse, name).properties().get("raw_versions")


def register_view(star: Star, name: str) -> DataFrame:
    """Conform a model to its contract and register it as a temporary view."""
    df = conform(star[name], MODELS[name].contract)
    df.createOrReplaceTempView(name)
    return df


def _start_staging(
    submit: Callable[..., Future],
    star: Star,
    warehouse: Warehouse,
    names: Collection[str],
) -> dict[str, Future[Candidate]]:
    """Submit one write job per table, each waiting for its dependencies to be written.

    The fact build deduplicates the entries once and joins each dimension once. The same pass
    counts the staged entries, and the validated entries are a projection of its output. Both
    rollups then read the stored fact, where an assignment's entries are co-located and can be
    aggregated locally.
    """
    futures: dict[str, Future] = {}

    def schedule(
        name: str, dependencies: Collection[str], task: Callable[[], object]
    ) -> None:
        upstream_futures = [futures[dep] for dep in dependencies if dep in futures]

        def run_when_ready():
            for future in upstream_futures:
                future.result()
            return task()

        futures[name] = submit(run_when_ready)

    def stage(name: str, df: DataFrame | None = None) -> Candidate:
        table = get_model_table(warehouse, name)
        contract = MODELS[name].contract
        candidate = Candidate.stage(table, df or star[name], contract)
        star.use(name, candidate.rows)
        return candidate

    def stage_fact() -> Candidate:
        observation = Observation()
        candidate = stage(_FACT, star.fact(observation))
        star.counted["stg_timesheets"] = observation.get["entries"]
        return candidate

    def stage_accepted() -> Candidate:
        return stage(_ACCEPTED, star[_FACT].select(*MODELS[_ACCEPTED].columns))

    single_pass = (
        _FACT in names and not star.is_stored(_FACT) and not star.is_stored(_ACCEPTED)
    )
    steps = {
        **{name: ((), partial(stage, name)) for name in _DIMENSIONS},
        _FACT: (_DIMENSIONS, stage_fact if single_pass else partial(stage, _FACT)),
        _ACCEPTED: (
            ((_FACT,), stage_accepted)
            if single_pass
            else ((), partial(stage, _ACCEPTED))
        ),
    }
    for name, (dependencies, task) in steps.items():
        if name in names:
            schedule(name, dependencies, task)
    for name in TABLES:
        if name in names and name not in steps:
            schedule(name, MODELS[name].upstream, partial(stage, name))
    return {name: futures[name] for name in TABLES if name in names}


def stage_models(
    star: Star, warehouse: Warehouse, names: Collection[str] = TABLES
) -> None:
    """Write models without publishing them, and update ``star`` to read the written data."""
    with job_pool(warehouse.spark) as submit:
        for future in _start_staging(submit, star, warehouse, names).values():
            future.result()


def build_models(
    star: Star, warehouse: Warehouse, names: Collection[str] = TABLES
) -> dict[str, str]:
    """Build the staging views and the named tables, and return each model's status.

    Nothing is published until every table has been written and validated, so a build that stops
    before then changes nothing. A table that violates its contract is marked ``failed``, its
    downstream tables are ``skipped``, and readers still see the previous version of all of them.
    """
    versions = raw_versions(warehouse)
    # Models built from a stale table are also stale.
    if any(
        star.is_stored(name) and _get_raw_versions(warehouse, name) != versions
        for name in TABLES
    ):
        versions = None
    with job_pool(warehouse.spark) as submit:
        staged = _start_staging(submit, star, warehouse, names)
        validations = [
            submit(lambda job: job.result().violations(), job)
            for job in staged.values()
        ]
    table_violations = [future.result() for future in validations]

    for name in VIEWS:
        register_view(star, name)
    statuses = dict.fromkeys(VIEWS, BUILT)
    for (name, future), violations in zip(
        staged.items(), table_violations, strict=True
    ):
        if any(
            statuses.get(parent, BUILT) != BUILT for parent in MODELS[name].upstream
        ):
            statuses[name] = SKIPPED
        elif violations:
            logger.warning(
                "%s breaks its contract and is not published: %s", name, violations
            )
            statuses[name] = FAILED
        else:
            future.result().publish(raw_versions=versions)
            register_view(star, name)
            statuses[name] = BUILT
    return statuses


def read_built_models(
    star: Star, warehouse: Warehouse, statuses: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Return the successfully built models, reading tables from their published versions."""
    return {
        name: star[name] if name in VIEWS else get_model_table(warehouse, name).read()
        for name, status in statuses.items()
        if status == BUILT
    }


def build_summary(
    star: Star, warehouse: Warehouse, statuses: Mapping[str, str]
) -> DataFrame:
    """Report each model's layer, materialization, status and, if it was built, row count."""
    metadata_df = literal_rows(
        warehouse.spark,
        [
            (name, MODELS[name].layer, "view" if name in VIEWS else "table", status)
            for name, status in statuses.items()
        ],
        "model string, layer string, materialized string, status string",
    )
    counts_df = table_counts(
        read_built_models(star, warehouse, statuses) | star.counted, "model"
    )
    return metadata_df.join(counts_df, "model", "left")


def publish_model(star: Star, warehouse: Warehouse, name: str) -> PublishResult:
    """Overwrite a model's table if the new rows satisfy its contract."""
    return publish_if_valid(
        get_model_table(warehouse, name), star[name], MODELS[name].contract
    )


def _replace(name: str, star: Star, warehouse: Warehouse) -> DataFrame:
    result = publish_model(star, warehouse, name)
    if not result.published:
        raise ContractViolation(f"{name} is not published: {result.violations}")
    return sort_rows(result.rows, *MODELS[name].order)


def build_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all ten models, enforcing their contracts, and return the build summary."""
    star = Star.read(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return build_summary(star, warehouse, build_models(star, warehouse))


def stg_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the employee staging view: one row per id."""
    return register_view(Star.read(spark, input_dir), "stg_employees")


def stg_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the project staging view: one row per id, with a typed budget."""
    return register_view(Star.read(spark, input_dir), "stg_projects")


def stg_timesheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the timesheet staging view: deduplicated, typed entries with valid values."""
    return register_view(Star.read(spark, input_dir), "stg_timesheets")


def int_timesheets_validated(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the accepted entries: staged entries whose employee and project exist."""
    star = Star.read(spark, input_dir)
    return _replace("int_timesheets_validated", star, Warehouse(spark, warehouse_dir))


def dim_employees(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage employees and publish their dimension, keeping rows whose name or role needs review."""
    star = Star.read(spark, input_dir)
    register_view(star, "stg_employees")
    return _replace("dim_employees", star, Warehouse(spark, warehouse_dir))


def dim_projects(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the project dimension, with invalid and negative budgets set to null."""
    return _replace(
        "dim_projects", Star.read(spark, input_dir), Warehouse(spark, warehouse_dir)
    )


def fct_timesheets(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the fact table: accepted entries enriched with employee and project attributes.

    If there are duplicate ids, the previous version stays published. The new rows are returned
    either way, so that the duplicates can be investigated.
    """
    star = Star.read(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    result = publish_model(star, warehouse, "fct_timesheets")
    if not result.published:
        logger.warning("fct_timesheets is not published: %s", result.violations)
    return result.rows


def agg_hours_per_project(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish entry count, hours and headcount per project, returned by descending hours."""
    star = Star.read(spark, input_dir)
    return _replace("agg_hours_per_project", star, Warehouse(spark, warehouse_dir))


def agg_hours_per_project_monthly(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish entry count, hours and headcount per project and month."""
    star = Star.read(spark, input_dir)
    return _replace(
        "agg_hours_per_project_monthly", star, Warehouse(spark, warehouse_dir)
    )


def rpt_project_economics(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every project's budget, hours, headcount and budget per hour."""
    star = Star.read(spark, input_dir)
    return _replace("rpt_project_economics", star, Warehouse(spark, warehouse_dir))
