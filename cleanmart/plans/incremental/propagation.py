"""Propagation of employee and project dimension changes to a fact table, without a full rebuild."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from cleanmart.functions.dates import month_start
from cleanmart.operators.cleanse import require_keys
from cleanmart.operators.contracts import (
    Candidate,
    Contract,
    ContractViolation,
    count_violations,
)
from cleanmart.operators.joins import flag_known
from cleanmart.operators.upsert import UpsertTable, get_tier_tables
from cleanmart.plans.incremental.extracts import get_latest_dimensions
from cleanmart.plans.warehouse.catalog import MODELS
from cleanmart.plans.warehouse.models import (
    Dimensions,
    Star,
    deduplicate_daily_entries,
    join_dimensions,
)
from cleanmart.plans.warehouse.rules import ASSIGNMENT_KEY, ENTRY_KEY, timesheet_id
from cleanmart.session import run_concurrently
from cleanmart.sources.scratch import materialize
from cleanmart.sources.store import Warehouse

_LAYER = "listed"
_DIMENSION_KEYS = {"dim_employees": "employee_id", "dim_projects": "project_id"}
_ATTRIBUTES = ("employee_name", "employee_role", "project_name", "project_budget")
_FACT = MODELS["fct_timesheets"]


def _enforce_contract(df: DataFrame, contract: Contract) -> None:
    if violations := count_violations(df, contract):
        raise ContractViolation(
            f"nothing is published, as {contract.key} has {violations}"
        )


def _flag_dimension_matches(
    entries: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a boolean column named after each dimension, true where the entry's key has a match."""
    options = {"spread_by": ASSIGNMENT_KEY, "keys_like": entries}
    for name, key in _DIMENSION_KEYS.items():
        entries = flag_known(entries, key, dimensions[name], name, **options)
    return entries


def _get_unmatched_entries(
    entries: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    flagged = _flag_dimension_matches(entries, dimensions)
    return flagged.filter("NOT (dim_employees AND dim_projects)").select(
        *entries.columns
    )


def _build_facts(
    entries: DataFrame, dimensions: Mapping[str, DataFrame], action: str
) -> DataFrame:
    derived = {"timesheet_id": timesheet_id(), "month": month_start("date")}
    enriched = join_dimensions(
        entries, dimensions["dim_employees"], dimensions["dim_projects"]
    )
    return enriched.withColumns({**derived, "action": lit(action)})


class IncrementalStar:
    """Two dimension tables, a denormalized fact table, and entries awaiting a dimension match."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.dimensions = {
            name: warehouse.table(_LAYER, name) for name in _DIMENSION_KEYS
        }
        tiers = get_tier_tables(warehouse, _LAYER, "fct_timesheets")
        layout = {
            "together": ASSIGNMENT_KEY,
            "derived": {"timesheet_id": timesheet_id()},
        }
        self.fact = UpsertTable(*tiers, ENTRY_KEY, ["revision"], "month", **layout)
        self.waiting = warehouse.table(_LAYER, "entries_with_unknown_ids")

    def _stage_dimensions(
        self, dimensions: Mapping[str, DataFrame]
    ) -> dict[str, Candidate]:
        def stage(name: str) -> Candidate:
            candidate = Candidate.stage(
                self.dimensions[name], dimensions[name], MODELS[name].contract
            )
            _enforce_contract(candidate.rows, candidate.contract)
            return candidate

        staged = run_concurrently(
            self.spark, (partial(stage, name) for name in dimensions)
        )
        return dict(zip(dimensions, staged, strict=True))

    def start(self, star: Star) -> None:
        """Load the initial dimension and fact tables, unless they are already loaded."""
        if self.fact.settled.exists():
            return
        staged = self._stage_dimensions({name: star[name] for name in self.dimensions})
        dimensions = {name: candidate.rows for name, candidate in staged.items()}
        entries = materialize(
            deduplicate_daily_entries(require_keys(star.stg_timesheets, "project_id"))
        )
        self.waiting.replace(_get_unmatched_entries(entries, dimensions))
        fact = self.fact.load(
            _build_facts(entries, dimensions, "kept").withColumn("revision", lit(0))
        )
        _enforce_contract(fact.read(), _FACT.contract)
        for draft in (*staged.values(), fact):
            draft.publish()

    def apply(self, snapshot: Dimensions) -> None:
        """Upsert the snapshot's dimension rows, and upsert only the fact entries they change.

        The dimensions are published last, so retrying an interrupted run detects the same changes
        again. A run that detects no changes writes nothing.
        """
        stored = {name: table.read() for name, table in self.dimensions.items()}
        incoming = {name: getattr(snapshot, name) for name in stored}
        changed = {
            name: materialize(incoming[name].subtract(stored[name])) for name in stored
        }
        if all(df.isEmpty() for df in changed.values()):
            return
        staged = self._stage_dimensions(
            {
                name: stored[name]
                .join(changed[name], key, "left_anti")
                .unionByName(changed[name])
                for name, key in _DIMENSION_KEYS.items()
            }
        )
        dimensions = {name: candidate.rows for name, candidate in staged.items()}

        affected = _flag_dimension_matches(self.fact.read(), changed).filter(
            "dim_employees OR dim_projects"
        )
        affected = affected.select(
            *ENTRY_KEY, "hours", struct(*_ATTRIBUTES).alias("before")
        )
        restated = _build_facts(affected, dimensions, "restated")
        restated = restated.filter(struct(*_ATTRIBUTES) != col("before")).drop("before")
        unmatched = self.waiting.read()
        changes = restated.unionByName(_build_facts(unmatched, dimensions, "admitted"))
        revision = self.fact.recent.manifest().version + 1
        fact = self.fact.upsert(changes.withColumn("revision", lit(revision)))
        _enforce_contract(fact.read(), _FACT.contract)
        for draft in (
            fact,
            self.waiting.stage(_get_unmatched_entries(unmatched, dimensions)),
            *staged.values(),
        ):
            draft.publish()


def propagate_dimension_changes(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the latest extracts to the dimension and fact tables, and return the fact table.

    The ``action`` column shows the last effect of an extract on each entry: kept, restated or
    admitted.
    """
    incremental_star = IncrementalStar(Warehouse(spark, warehouse_dir))
    incremental_star.start(Star.read(spark, input_dir))
    incremental_star.apply(get_latest_dimensions(spark, input_dir))
    return incremental_star.fact.read().select(*_FACT.columns, "action")
