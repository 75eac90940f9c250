"""Run data quality checks on tables, store the failing rows and summarize the results."""

import logging
import operator
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    isnull,
    octet_length,
    sort_array,
    when,
)

from cleanmart.functions.text import format_sample
from cleanmart.operators.checks import RowCheck, TextCheck
from cleanmart.operators.joins import fits_broadcast
from cleanmart.operators.ranking import first_per_group
from cleanmart.operators.rows import literal_rows, union_with_label, table_counts
from cleanmart.session import job_pool
from cleanmart.sources.scratch import materialize
from cleanmart.sources.store import Table, Warehouse

logger = logging.getLogger(__name__)

AUDIT_LAYER = "audit"

# Count and size limits for frequent strings validated once per value rather than once per row.
COMMON_TEXTS, COMMON_TEXT_BYTES = 20_000, 64


@dataclass(frozen=True, eq=False)
class Check:
    """A check function bound to a table.

    Attributes:
        name, table, column: Labels used in reports. Together they uniquely identify the check.
        find: A function that takes the table and ``arguments`` and returns the failing rows.
        related: Additional DataFrame arguments, as a mapping of argument name to table name.
        severity: ``error`` fails the check run; ``warn`` only flags the failures for review.
        sample: A ``%s`` template for report samples, followed by the columns that fill it.
        handling: A description of how failing rows are handled, shown in the report.
    """

    name: str
    table: str
    column: str
    find: Callable[..., DataFrame]
    arguments: Mapping[str, Any] = field(default_factory=dict)
    related: Mapping[str, str] = field(default_factory=dict)
    severity: Literal["error", "warn"] = "error"
    sample: Sequence[str] = ()
    handling: str = ""

    def __post_init__(self):
        if self.severity not in ("error", "warn"):
            raise ValueError(f"severity must be error or warn, not {self.severity!r}")

    @property
    def id(self) -> str:
        """Return the check's identifier, which is also its audit table name."""
        return re.sub(r"\W", "_", f"{self.table}__{self.column}__{self.name}")

    def audit_table(self, warehouse: Warehouse) -> Table:
        """Return the audit table that stores the check's failing rows."""
        return warehouse.table(AUDIT_LAYER, self.id)

    def offenders(self, rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the check's failures in ``rows``, resolving related tables from ``tables``."""
        related_dfs = {
            argument: tables[name] for argument, name in self.related.items()
        }
        return self.find(rows, **self.arguments, **related_dfs)


Audits = Mapping[Check, DataFrame]


@dataclass(frozen=True)
class CheckRun:
    """The audit tables of completed checks and the exceptions raised by the others."""

    audits: Audits
    errors: Mapping[Check, Exception]

    def complete(self) -> Audits:
        """Return all audit tables, or re-raise the first exception if any check raised."""
        for error in self.errors.values():
            raise error
        return self.audits


def _frequent_valid_values(check: Check, rows: DataFrame) -> DataFrame:
    """Return the frequent short strings that pass a ``TextCheck``."""
    column = check.arguments["column"]
    grouped = rows.filter(octet_length(column) <= COMMON_TEXT_BYTES).groupBy(column)
    frequent_df = (
        grouped.agg(count("*").alias("_rows"))
        .orderBy(desc("_rows"))
        .limit(COMMON_TEXTS)
    )
    return frequent_df.filter(~check.find.fails(**check.arguments)).drop("_rows")


def _filter_failing_rows(checks: Sequence[Check], rows: DataFrame) -> DataFrame:
    """Return rows that fail any row check. In large tables, frequent strings are parsed once."""
    string_cols = (
        []
        if fits_broadcast(rows)
        else [name for name, dtype in rows.dtypes if dtype == "string"]
    )
    joined, conditions = rows, []
    for index, check in enumerate(checks):
        is_invalid = check.find.fails(**check.arguments)
        column = check.arguments.get("column")
        if isinstance(check.find, TextCheck) and column in string_cols:
            valid_col = f"_sound_{index}"
            valid_values = broadcast(
                _frequent_valid_values(check, rows).toDF(valid_col)
            )
            joined = joined.join(valid_values, col(column) == col(valid_col), "left")
            is_invalid = when(isnull(valid_col), is_invalid)
        conditions.append(is_invalid)
    return joined.filter(reduce(operator.or_, conditions)).drop(
        *joined.columns[len(rows.columns) :]
    )


def _shared_scan(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Materialize the rows that fail any of a table's row checks so the checks share one scan.

    If a check raises, fall back to a full table scan per check so that only that check fails.
    """
    df = tables[checks[0].table]
    try:
        return materialize(_filter_failing_rows(checks, df))
    except Exception:
        logger.warning("The row checks of %s could not share a scan.", checks[0].table)
        return df


def run_checks(
    warehouse: Warehouse, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> CheckRun:
    """Run the checks concurrently and overwrite their audit tables.

    A check that raises does not stop the others. Its previous audit table is marked as stale.
    """
    if len({check.id for check in checks}) < len(checks):
        raise ValueError("two checks share a name, table and column")
    scans: dict[Check, Future[DataFrame]] = {}

    def run_check(check: Check) -> DataFrame:
        df = scans[check].result() if check in scans else tables[check.table]
        return check.audit_table(warehouse).replace(
            check.offenders(df, tables), stale=False
        )

    with job_pool(warehouse.spark) as submit:
        for name in {check.table for check in checks}:
            row_checks = [
                c for c in checks if c.table == name and isinstance(c.find, RowCheck)
            ]
            if len(row_checks) > 1:
                scans |= dict.fromkeys(
                    row_checks, submit(_shared_scan, row_checks, tables)
                )
        # Submit checks that wait on a shared scan last so they do not block others from starting.
        jobs = {
            check: submit(run_check, check)
            for check in sorted(checks, key=scans.__contains__)
        }

    errors = {check: error for check in checks if (error := jobs[check].exception())}
    for check in errors:
        if (table := check.audit_table(warehouse)).exists():
            table.annotate(stale=True)
    return CheckRun({c: jobs[c].result() for c in checks if c not in errors}, errors)


def store_failures(
    warehouse: Warehouse, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> Audits:
    """Run all checks, then return their audit tables or re-raise the first exception."""
    return run_checks(warehouse, checks, tables).complete()


def read_failures(warehouse: Warehouse, checks: Sequence[Check]) -> Audits:
    """Read the audit tables from the latest check run, skipping stale ones."""
    audits = {}
    for check in checks:
        table = check.audit_table(warehouse)
        if table.properties().get("stale"):
            logger.warning("%s raised in the last run, and is left out.", check.id)
        else:
            audits[check] = table.read()
    return audits


def _build_check_metadata(audits: Audits) -> DataFrame:
    return literal_rows(
        next(iter(audits.values())).sparkSession,
        [(c.id, c.name, c.table, c.column, c.severity, c.handling) for c in audits],
        "check_id string, check_name string, source_table string, column_name string,"
        " severity string, how_handled string",
    )


def check_outcomes(audits: Audits) -> DataFrame:
    """Return each check's number of ``failures`` and its ``outcome``: pass, warn or error."""
    counts = table_counts({check.id: df for check, df in audits.items()}, "check_id")
    failure_count = col("row_count")
    return counts.join(_build_check_metadata(audits), "check_id").select(
        "check_name",
        "source_table",
        "column_name",
        "severity",
        failure_count.alias("failures"),
        when(failure_count == 0, "pass").otherwise(col("severity")).alias("outcome"),
    )


def failure_samples(audits: Audits, limit: int = 10) -> DataFrame:
    """Return each failing check's ``failures`` and its first distinct ``samples`` in sort order."""

    def format_failures(check: Check, df: DataFrame) -> DataFrame:
        default_format = ("/".join(["%s"] * len(df.columns)), *df.columns)
        return df.select(
            format_sample(*(check.sample or default_format)).alias("sample")
        )

    failures = union_with_label(
        {c.id: format_failures(c, df) for c, df in audits.items()}, "check_id"
    )
    totals = failures.groupBy("check_id").agg(count("*").alias("failures"))
    samples = (
        first_per_group(failures.distinct(), ["check_id"], ["sample"], limit)
        .groupBy("check_id")
        .agg(array_join(sort_array(collect_list("sample")), ", ").alias("samples"))
    )
    return totals.join(samples, "check_id").join(
        _build_check_metadata(audits), "check_id"
    )
