"""Upsert into stored tables by key without rewriting unchanged data.

Writes are staged as a ``Draft`` and become visible to readers atomically when it is published.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cleanmart.operators.cleanse import latest_by_key
from cleanmart.operators.joins import fits_broadcast, lookup_join
from cleanmart.sources.metastore import quote_identifier
from cleanmart.sources.store import Draft, Partition, Table, Warehouse

# Compaction rewrites base rows, so defer it until there is one delta row per this many base rows.
BASE_TO_DELTA_ROW_RATIO = 8


def distinct_partitions(df: DataFrame, column: str) -> list[Partition]:
    """Collect sorted distinct partition values. These are days or months, so cardinality is low."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _is_in_partitions(
    df: DataFrame, column: str, values: Sequence[Partition]
) -> Column:
    # Casting from a string accepts mistyped years before 1000, which date literals do not.
    data_type = df.schema[column].dataType.simpleString()
    literals = ", ".join(f"CAST('{value}' AS {data_type})" for value in values)
    return expr(f"{quote_identifier(column)} IN ({literals})") if values else lit(False)


def filter_partitions(
    df: DataFrame, column: str, values: Sequence[Partition]
) -> DataFrame:
    """Filter to a small set of partition values with a predicate that allows partition pruning."""
    return df.filter(_is_in_partitions(df, column, values))


def replace_partitions(
    table: Table, df: DataFrame, partition_by: str, partitions: Sequence[Partition] = ()
) -> Draft:
    """Stage a partition overwrite, rebalancing for even file sizes regardless of partition size."""
    return table.stage_partitions(
        df.hint("rebalance", partition_by), partition_by, partitions
    )


@dataclass(frozen=True)
class Scope:
    """The groups affected by a set of changes, used to recompute a derived table incrementally."""

    groups: DataFrame
    partition_by: str
    partitions: Sequence[Partition]

    @classmethod
    def of(cls, changes: DataFrame, keys: Sequence[str], partition_by: str) -> "Scope":
        """Build a scope from the distinct key and partition combinations in ``changes``."""
        groups = changes.select(*keys, partition_by).distinct()
        return cls(groups, partition_by, distinct_partitions(changes, partition_by))

    def select(
        self, df: DataFrame, spread_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Filter to the affected groups, reading only their partitions. See ``lookup_join``."""
        df = filter_partitions(df, self.partition_by, self.partitions)
        return lookup_join(df, self.groups, self.groups.columns, "left_semi", spread_by)

    def restate(self, table: Table, df: DataFrame) -> Draft:
        """Replace the affected groups in a table with one row per group.

        Affected groups that have no row in ``df`` are deleted.
        """
        if table.exists():
            unchanged_df = table.read(self.partitions).join(
                self.groups, self.groups.columns, "left_anti"
            )
            df = df.unionByName(unchanged_df)
        return replace_partitions(table, df, self.partition_by, self.partitions)


def get_tier_tables(warehouse: Warehouse, layer: str, name: str) -> list[Table]:
    """Return the base (``settled``) and delta (``recent``) tables of an ``UpsertTable``."""
    return [warehouse.table(layer, f"{name}/{tier}") for tier in ("settled", "recent")]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each key.

    Changes tend to include a few late-arriving rows for nearly every partition, so merging them
    directly would rewrite the whole table each time. Instead, they are upserted into a small delta
    tier (``recent``) and periodically compacted into the base tier (``settled``). Reads return the
    latest version across both tiers. Upserts are idempotent and order-independent.

    Attributes:
        keys: Key columns. They must be non-null and determine the ``partition_by`` column.
        highest: Columns that keep their maximum value across all versions of a key.
        max_recent_rows: The delta row count that triggers compaction before the next upsert.
            Large tables defer it further to keep its cost proportional to the change volume.
        together: A high-cardinality subset of the keys, used to co-locate rows in a shuffle.
        derived: Columns computed from the keys. They are stored, but never shuffled.
    """

    settled: Table
    recent: Table
    keys: Sequence[str]
    version: Sequence[str]
    partition_by: str
    highest: Sequence[str] = ()
    max_recent_rows: int = 1_000_000
    together: Sequence[str] = ()
    derived: Mapping[str, Column] = field(default_factory=dict, compare=False)

    def load(self, df: DataFrame) -> Draft:
        """Stage a bulk load into the base tier. ``df`` must have one row per key."""
        rebalanced_df = df.hint("rebalance", self.partition_by).withColumns(
            dict(self.derived)
        )
        return self.settled.stage_partitions(rebalanced_df, self.partition_by)

    def upsert(self, changes: DataFrame) -> Draft:
        """Stage an upsert into the delta tier, at a cost independent of the base tier's size."""
        if self.recent.exists():
            if self._is_due():
                self.compact()
            changes = changes.unionByName(self.recent.read())
        return self.recent.stage(self._winners(changes))

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Read the latest version of each row, optionally restricted to a scope.

        Partitions with no delta rows are scanned without a shuffle. The same applies to unchanged
        rows in the other partitions if the changed keys are small enough to broadcast.
        """
        tiers = [tier for tier in (self.settled, self.recent) if tier.exists()] or [
            self.settled
        ]
        tier_dfs = [tier.read() for tier in tiers]
        if scope is not None:
            tier_dfs = [scope.select(df, self.together or self.keys) for df in tier_dfs]
        if len(tier_dfs) == 1:
            return tier_dfs[0]
        base_df, delta_df = tier_dfs
        changes = self.recent.read()
        affected_partitions = distinct_partitions(changes, self.partition_by)
        is_affected = _is_in_partitions(base_df, self.partition_by, affected_partitions)
        merged_df = self._overlay(base_df.filter(is_affected), delta_df, changes)
        return base_df.filter(~is_affected).unionByName(merged_df)

    def compact(self) -> None:
        """Merge the delta tier into the base tier. Readers see the same rows throughout."""
        if not self.recent.exists():
            return
        merged_df = delta_df = self.recent.read()
        if self.settled.exists():
            affected_df = self.settled.read(
                distinct_partitions(delta_df, self.partition_by)
            )
            merged_df = self._overlay(affected_df, delta_df, delta_df)
        self.load(merged_df).publish()
        self.recent.clear()

    def _is_due(self) -> bool:
        delta_count = self.recent.read().count()
        if delta_count < self.max_recent_rows:
            return False
        base_count = self.settled.read().count() if self.settled.exists() else 0
        return delta_count * BASE_TO_DELTA_ROW_RATIO >= base_count

    def _winners(self, df: DataFrame, shuffle_keys: Sequence[str] = ()) -> DataFrame:
        max_aggs = {name: F.max(name) for name in self.highest}
        pruned_df = df.drop(*self.derived)
        latest_df = latest_by_key(
            pruned_df, self.keys, self.version, shuffle_keys, **max_aggs
        )
        return latest_df.withColumns(dict(self.derived)).select(*df.columns)

    def _overlay(
        self, base_df: DataFrame, delta_df: DataFrame, changes: DataFrame
    ) -> DataFrame:
        # The keys are read directly from files, so Spark can tell whether they fit in a broadcast.
        join_keys = list(self.keys)
        changed_keys = changes.select(*self.keys)
        if not fits_broadcast(changed_keys):
            # A join would shuffle all base rows anyway, so union and deduplicate in one shuffle.
            return self._winners(base_df.unionByName(delta_df), self.together)
        changed_df = base_df.join(changed_keys, join_keys, "left_semi").unionByName(
            delta_df
        )
        unchanged_df = base_df.join(changed_keys, join_keys, "left_anti")
        return unchanged_df.unionByName(self._winners(changed_df)).select(
            *base_df.columns
        )
