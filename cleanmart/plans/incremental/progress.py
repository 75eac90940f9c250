"""Checkpoints that track which deliveries have been applied to a table.

A delivery is all rows for one date, and may arrive as multiple files over several runs. A table
commits a digest of each applied delivery atomically with its rows. An interrupted job therefore
resumes after its last complete increment, and a delivery that has gained rows is reprocessed.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64

from cleanmart.sources.store import Table

_APPLIED = "applied"


def _get_applied_digests(table: Table) -> dict[str, str | None]:
    applied = table.properties().get(_APPLIED, {})
    return applied if isinstance(applied, dict) else dict.fromkeys(applied)


def get_applied_delivery_dates(table: Table) -> set[date]:
    """Return the dates of the deliveries already applied to a table."""
    return set(map(date.fromisoformat, _get_applied_digests(table)))


def compute_delivery_digests(feed: DataFrame, date_column: str) -> dict[date, str]:
    """Compute an order-independent digest per date from the row count and sum of row hashes."""
    # xxhash64 skips nulls, so include null flags to capture which columns are null.
    row_hash = xxhash64(*feed.columns, *map(isnull, feed.columns)).cast("decimal(38,0)")
    return dict(
        feed.groupBy(date_column)
        .agg(concat_ws(":", count("*"), F.sum(row_hash)))
        .collect()
    )


@dataclass(frozen=True)
class Increment:
    """The feed rows for a set of delivery dates, with the ``digests`` of those deliveries."""

    days: list[date]
    rows: DataFrame
    digests: Mapping[date, str] = field(default_factory=dict)

    def progress(self, table: Table) -> dict[str, dict]:
        """Return the table properties that mark this increment as applied."""
        new_digests = {str(day): self.digests.get(day) for day in self.days}
        return {_APPLIED: _get_applied_digests(table) | new_digests}


def get_pending_increments(
    table: Table, feed: DataFrame, date_column: str, max_increments: int
) -> list[Increment]:
    """Split new and changed deliveries into at most ``max_increments`` increments, oldest first.

    Each increment rewrites the partitions it affects, so fewer increments cost less overall,
    while more increments lose less work when a job is interrupted.
    """
    digests = compute_delivery_digests(feed, date_column)
    applied = _get_applied_digests(table)
    pending = sorted(day for day in digests if digests[day] != applied.get(str(day)))
    chunk_size = max(math.ceil(len(pending) / max_increments), 1)
    chunks = [
        pending[start : start + chunk_size]
        for start in range(0, len(pending), chunk_size)
    ]
    return [
        Increment(days, feed.filter(col(date_column).isin(days)), digests)
        for days in chunks
    ]
