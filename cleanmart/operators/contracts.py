"""Data contracts: schemas and constraints that are validated before a table is published.

Parquet tables cannot enforce primary key or check constraints, so these run as Spark jobs on the
staged data while readers still see the previous version.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from cleanmart.operators.joins import fits_broadcast
from cleanmart.sources.scratch import materialize
from cleanmart.sources.store import Draft, Table

# Target bucket size for key comparison, small enough that 32-bit fingerprints rarely collide.
KEYS_PER_BUCKET = 65_536
# Maximum number of duplicate fingerprints to broadcast.
MAX_REPEATED_FINGERPRINTS = 1_000_000


class ContractViolation(ValueError):
    """Raised when a table does not match its declared schema."""


class Field(NamedTuple):
    """A declared column. ``type`` is written as Spark prints it, such as ``decimal(5,2)``."""

    name: str
    type: str
    description: str = ""


@dataclass(frozen=True)
class Contract:
    """A table's declared schema, primary key and not-null constraints."""

    description: str
    fields: Sequence[Field]
    key: Sequence[str] = ()
    not_null: Sequence[str] = ()


class ColumnComparison(NamedTuple):
    """The result of comparing one column with the declared schema."""

    column_name: str
    declared_type: str | None
    actual_type: str | None
    verdict: str


def compare_schema(rows: DataFrame, contract: Contract) -> list[ColumnComparison]:
    """Classify each column as ``ok``, ``missing``, ``extra`` or ``type_mismatch``.

    Column order and nullability are ignored.
    """
    declared = {field.name: field.type for field in contract.fields}
    actual = dict(rows.dtypes)

    def classify_column(name: str) -> str:
        if name not in actual:
            return "missing"
        if name not in declared:
            return "extra"
        return "ok" if declared[name] == actual[name] else "type_mismatch"

    return [
        ColumnComparison(
            name, declared.get(name), actual.get(name), classify_column(name)
        )
        for name in declared | actual
    ]


def conform(rows: DataFrame, contract: Contract) -> DataFrame:
    """Apply the declared column order and comments. Raise on a schema mismatch; never cast."""
    mismatches = [
        result for result in compare_schema(rows, contract) if result.verdict != "ok"
    ]
    if mismatches:
        raise ContractViolation(f"columns differ from their declaration: {mismatches}")
    commented_columns = [
        col(field.name).alias(field.name, metadata={"comment": field.description})
        for field in contract.fields
    ]
    return rows.select(commented_columns)


def any_null(columns: Sequence[str]) -> Column:
    """Test whether any of the columns is null."""
    return reduce(operator.or_, map(isnull, columns), lit(False))


def key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``n_rows`` and ``violation`` type."""
    violation = when(any_null(key), "null_key").when(col("n_rows") > 1, "duplicate_key")
    key_counts = rows.groupBy(*key).agg(count("*").alias("n_rows"))
    return key_counts.withColumn("violation", violation).filter(isnotnull("violation"))


def null_violations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows where any of the columns is null."""
    return rows.filter(any_null(columns))


def _filter_fingerprint_collisions(keys: DataFrame) -> DataFrame:
    """Drop fully non-null keys with a unique fingerprint, unless there are too many collisions.

    Fingerprints are shuffled as one array per bucket, and the bucket count scales with the table.
    """
    num_buckets = ceil(keys.count() / KEYS_PER_BUCKET)
    if num_buckets < 2:
        return keys
    key_hash = xxhash64(*keys.columns)
    hash_cols = {
        "_bucket": pmod(key_hash, lit(num_buckets)),
        "_fingerprint": shiftright(key_hash, 32).cast("int"),
    }
    hashed = keys.withColumns(hash_cols)
    fingerprints = col("_ordered")
    collisions = F.filter(fingerprints, lambda x, i: x == get(fingerprints, i + 1))
    # A hot key would make its bucket's array too large, so skewed buckets are left unfiltered.
    bucket_sizes = hashed.groupBy("_bucket").count()
    hot_buckets = bucket_sizes.filter(col("count") > 2 * KEYS_PER_BUCKET).collect()
    is_hot = col("_bucket").isin([bucket for bucket, _ in hot_buckets])
    dups = materialize(
        hashed.filter(~is_hot)
        .groupBy("_bucket")
        .agg(sort_array(collect_list("_fingerprint")).alias("_ordered"))
        .select("_bucket", explode(array_distinct(collisions)).alias("_fingerprint"))
    )
    if dups.count() > MAX_REPEATED_FINGERPRINTS:
        return keys
    flagged = hashed.join(
        broadcast(dups.withColumn("_again", lit(True))), [*hash_cols], "left"
    )
    return flagged.filter(col("_again") | is_hot | any_null(keys.columns)).select(
        keys.columns
    )


def find_candidate_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter a large table's keys, retaining all that are duplicated or contain a null.

    A key with a unique hash is unique, so most are ruled out by shuffling four bytes per row.
    The remaining keys are then compared by a 64-bit hash.
    """
    keys = rows.select(*key)
    key_hash = xxhash64(*key).alias("_key_hash")
    if fits_broadcast(keys):
        return keys
    keys = _filter_fingerprint_collisions(keys)
    weight = F.sum(1 + any_null(key).cast("int")).alias("weight")
    candidates = materialize(
        keys.groupBy(key_hash).agg(weight).filter("weight > 1").drop("weight")
    )
    if candidates.isEmpty():
        return keys.limit(0)
    if not fits_broadcast(candidates):
        return keys
    hashed = keys.select("*", key_hash)
    return hashed.join(broadcast(candidates), "_key_hash", "left_semi").select(*key)


def count_violations(rows: DataFrame, contract: Contract) -> dict[str, int]:
    """Count ``duplicate_key``, ``null_key`` and ``null_value`` violations. Empty if valid."""
    violations = []
    if contract.key:
        candidates = find_candidate_key_violations(rows, contract.key)
        violations.append(key_violations(candidates, contract.key).select("violation"))
    if contract.not_null:
        null_rows = null_violations(rows, contract.not_null)
        violations.append(null_rows.select(lit("null_value").alias("violation")))
    if not violations:
        return {}
    return dict(
        reduce(DataFrame.union, violations).groupBy("violation").count().collect()
    )


def count_rule_violations(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that violate each rule in one pass, as ``rule`` and ``violations``.

    As with SQL ``CHECK``, a rule that evaluates to null passes.
    """
    counts = rows.agg(
        *(count_if(~predicate).alias(rule) for rule, predicate in rules.items())
    )
    return counts.unpivot([], list(rules), "rule", "violations")


@dataclass(frozen=True)
class Candidate:
    """A staged table version that has not been published yet."""

    draft: Draft
    contract: Contract
    rows: DataFrame

    @classmethod
    def stage(cls, table: Table, rows: DataFrame, contract: Contract) -> "Candidate":
        """Validate the schema, then write the rows without making them visible to readers."""
        draft = table.stage(conform(rows, contract))
        return cls(draft, contract, draft.read())

    def violations(self) -> dict[str, int]:
        """Count constraint violations in the staged rows."""
        return count_violations(self.rows, self.contract)

    def publish(self, **properties) -> None:
        """Publish the staged rows with the table's description."""
        self.draft.publish(description=self.contract.description, **properties)


class PublishResult(NamedTuple):
    """The result of a publish attempt: the staged rows and any violations that blocked it."""

    rows: DataFrame
    violations: dict[str, int]

    @property
    def published(self) -> bool:
        """Return whether the rows were published."""
        return not self.violations


def publish_if_valid(
    table: Table, rows: DataFrame, contract: Contract, **properties
) -> PublishResult:
    """Replace the table with ``rows`` only if they satisfy the contract."""
    candidate = Candidate.stage(table, rows, contract)
    violations = candidate.violations()
    if not violations:
        candidate.publish(**properties)
    return PublishResult(candidate.rows, violations)
