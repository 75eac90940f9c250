"""Skew-aware joins between large tables and lookup tables."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cleanmart.functions.numbers import zero_fill
from cleanmart.operators.rows import literal_rows
from cleanmart.session import get_shuffle_partitions

# Minimum rows per salt, and the target number of salts per partition across all hot keys.
ROWS_PER_SALT, SALTS_PER_PARTITION = 256, 8
# Maximum number of salted keys. Any key past this limit holds under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
# Hash buckets per partition used to count keys, regardless of key cardinality.
BUCKETS_PER_PARTITION = 128


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Tell whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def _hot_keys(counts: DataFrame, keys: list[str], count: str) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts it needs.

    The result is empty unless a key exceeds half a partition, as salting loses key partitioning.
    """
    frequent = counts.filter(col(count) > ROWS_PER_SALT).select(xxhash64(*keys), count)
    top_keys = frequent.orderBy(desc(count)).limit(MAX_HOT_KEYS)
    sizes = dict(top_keys.union(counts.agg(lit(None), F.sum(count))).collect())
    total_rows = sizes.pop(None) or 0
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    if max(sizes.values(), default=0) <= total_rows / num_partitions / 2:
        return {}
    max_salts = SALTS_PER_PARTITION * num_partitions
    target_size = max(sum(sizes.values()) / max_salts, ROWS_PER_SALT)
    return {
        key: ceil(size / target_size)
        for key, size in sizes.items()
        if size > target_size
    }


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
    hot_keys: Mapping[int, int],
    bucket_exprs: Sequence[Column] = (),
) -> DataFrame:
    if not hot_keys:
        return rows.join(lookup, keys, how)
    salts = broadcast(
        literal_rows(rows.sparkSession, hot_keys.items(), "_hot long, _salts long")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_hot", xxhash64(*(bucket_exprs or keys)))
        joined = hashed.join(salts, "_hot", "left")
        return (
            joined.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    salted_rows = with_salt(rows, pmod(xxhash64(*spread_by), "_salts"))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), col("_salts") - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: str | Sequence[str],
    count: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to their per-group ``summary``, whose ``count`` column holds each group's size.

    The summary is broadcast if it is small enough. Otherwise large groups are salted with a hash
    of ``spread_by``, and only their summary rows are replicated. The join keys must have the same
    types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(summary):
        return rows.join(broadcast(summary), keys, how)
    return _salted_join(
        rows, summary, keys, how, spread_by, _hot_keys(summary, keys, count)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a smaller ``lookup``, broadcasting or salting to avoid skew.

    The lookup is broadcast if it is small enough. Otherwise the join keys of ``rows`` are counted
    by hash bucket. Rows in hot buckets are salted with a hash of ``spread_by`` (all columns by
    default), which is deterministic across task retries, and only the lookup rows in those buckets
    are replicated. Adaptive query execution handles any remaining skew, such as identical rows.

    Pass ``keys_like`` to count its keys instead when ``rows`` is expensive to compute twice.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        lookup = lookup.select(*keys)
    if fits_broadcast(lookup):
        joined = rows.join(broadcast(lookup), keys, how)
    else:
        lookup = lookup.distinct() if is_semi_or_anti else lookup
        num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        bucket = pmod(xxhash64(*keys), lit(num_buckets))
        counts = (keys_like or rows).groupBy(bucket.alias("bucket")).count()
        salts = _hot_keys(counts, ["bucket"], "count")
        joined = _salted_join(
            rows, lookup, keys, how, spread_by or rows.columns, salts, [bucket]
        )
    return joined.select(
        *rows.columns, *(name for name in lookup.columns if name not in keys)
    )


def fk_filter(
    rows: DataFrame,
    parents: Mapping[str, DataFrame],
    spread_by: Sequence[str] | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose foreign keys all exist in their parents. Duplicate parents do not fan out."""
    keys_like = keys_like or rows
    for key, parent in parents.items():
        rows = lookup_join(rows, parent, key, "left_semi", spread_by, keys_like)
    return rows


def flag_known(
    rows: DataFrame, key: str, parent: DataFrame, flag: str, **options
) -> DataFrame:
    """Add a ``flag`` column that is true where ``key`` is in ``parent``. See ``lookup_join``."""
    parent_keys = parent.select(key).distinct().withColumn(flag, lit(True))
    return lookup_join(rows, parent_keys, key, **options).withColumn(
        flag, isnotnull(flag)
    )


def star_enrich(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Enrich the facts with each dimension's attributes, joining on the dimension key."""
    keys_like = keys_like or facts
    for key, dimension in dimensions.items():
        facts = lookup_join(facts, dimension, key, how, spread_by, keys_like)
    return facts


def dim_preserving_join(dimension: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Left join a dimension to its totals, filling in zeros for members with no activity.

    Both sides have one row per key, so no skew handling is needed.
    """
    zeros = {
        name: zero_fill(name, data_type)
        for name, data_type in totals.dtypes
        if name != key
    }
    return dimension.join(totals, key, "left").withColumns(zeros)


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    value: str,
    **options
) -> DataFrame:
    """Add the ``value`` of each row's latest version with ``since <= at``, or null if none exists.

    ``versions`` must have one row per key and date. Unchanged versions are dropped, and the rest
    are collected into one array per key, with at most one element per calendar day. The join is
    therefore a plain ``lookup_join`` with no fan-out, and ``options`` are passed through to it.
    """
    previous = lag(value).over(Window.partitionBy(key).orderBy(since))
    newest_first = sort_array(collect_list(struct(since, value)), asc=False)
    histories = (
        versions.withColumn("_unchanged", col(value).eqNullSafe(previous))
        .filter(~col("_unchanged"))
        .groupBy(key)
        .agg(newest_first.alias("_history"))
    )
    effective_version = get(
        F.filter("_history", lambda version: version[since] <= col(at)), 0
    )
    joined = lookup_join(rows, histories, key, **options)
    return joined.withColumn(value, effective_version[value]).drop("_history")
