"""Entry versioning: each update is a version, and the latest valid version takes precedence.

Each entry is stored with its version columns, so upserts are idempotent and the result does not
depend on the order or batching of updates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cleanmart.functions import ColumnOrName
from cleanmart.functions.dates import month_start
from cleanmart.operators.cleanse import (
    aggregate_in_bounded_partitions,
    latest_by_key,
    with_parsed,
)
from cleanmart.operators.upsert import UpsertTable, get_tier_tables
from cleanmart.plans.warehouse.models import Dimensions
from cleanmart.plans.warehouse.rules import (
    ASSIGNMENT_KEY,
    ENTRY_KEY,
    validate_entries,
    readings,
    select_accepted_entries,
)
from cleanmart.sources.store import Warehouse

VERSION_COLUMNS = ("submitted_at", "update_id")


def validate_updates(updates: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Deduplicate and validate updates. Rows that share an ``update_id`` are exact duplicates."""
    # With employee_id first, deduplication and the employee lookup share a single shuffle.
    dedup_columns = ["employee_id", *updates.drop("employee_id").columns]
    deduplicated = aggregate_in_bounded_partitions(
        updates, dedup_columns, count("*")
    ).select(*updates.columns)
    parsed = with_parsed(deduplicated, readings(deduplicated))
    return validate_entries(
        parsed, dimensions.employees, dimensions.projects, keys_like=updates
    )


def get_valid_versions(validated: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return the accepted updates as entry versions, with a ``month`` column."""
    return select_accepted_entries(
        validated, *VERSION_COLUMNS, *extra_columns
    ).withColumn("month", month_start("date"))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Keep each entry's version with the latest ``submitted_at``, then highest ``update_id``."""
    return latest_by_key(versions, ENTRY_KEY, VERSION_COLUMNS)


def get_entry_table(
    warehouse: Warehouse, layer: str, name: str, highest: Sequence[str] = ()
) -> UpsertTable:
    """Return a handle to an upsert table that stores the latest version of each entry."""
    tiers = get_tier_tables(warehouse, layer, name)
    return UpsertTable(
        *tiers, ENTRY_KEY, VERSION_COLUMNS, "month", highest, together=ASSIGNMENT_KEY
    )
