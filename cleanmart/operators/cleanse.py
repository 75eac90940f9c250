"""Single-table deduplication, type parsing and filtering."""

from collections.abc import Callable, Collection, Mapping, Sequence
from math import ceil
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cleanmart.functions.numbers import in_range
from cleanmart.operators.joins import fits_broadcast
from cleanmart.operators.rows import repeat_rows
from cleanmart.session import get_shuffle_partitions
from cleanmart.sources.scratch import materialize

# Skew detection: the number of hash buckets, and how many rows above the median one may hold.
CROWD_BUCKETS, MAX_ROWS_TOGETHER = 1024, 1_000_000
# Target rows per aggregation task. Tables that would exceed it get more shuffle partitions.
ROWS_PER_TASK = 1_000_000


def aggregate_in_bounded_partitions(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, runs: Sequence[str] = ()
) -> DataFrame:
    """Like ``aggregate_by_key``, but partition size stays bounded as the table grows.

    Rows are partitioned by the first key, so a later join on it needs no shuffle. Skewed keys and
    small tables are instead partially aggregated before the shuffle and partitioned by the
    full key.
    """
    if len(keys) < 2 or fits_broadcast(rows):
        return aggregate_by_key(rows, keys, *aggregates)
    bucket = pmod(xxhash64(keys[0]), lit(CROWD_BUCKETS))
    sizes = dict(rows.groupBy(bucket).count().collect())
    median_size = median(sizes.get(i, 0) for i in range(CROWD_BUCKETS))
    hot_buckets = [
        i for i, size in sizes.items() if size > median_size + MAX_ROWS_TOGETHER
    ]
    tasks = ceil(sum(sizes[i] for i in sizes.keys() - hot_buckets) / ROWS_PER_TASK)
    layout = (
        (tasks, keys[0])
        if tasks > get_shuffle_partitions(rows.sparkSession)
        else keys[:1]
    )

    def repartition_and_aggregate(df: DataFrame) -> DataFrame:
        if runs:
            # The sort only improves shuffle compression, so the optimizer would otherwise drop it.
            df = _with_pushdown_barrier(
                df.sortWithinPartitions(F.hash(*runs)), keys[-1:]
            )
        return aggregate_by_key(df.repartition(*layout), keys, *aggregates, runs=runs)

    if not hot_buckets:
        return repartition_and_aggregate(rows)
    hot_aggregates = aggregate_by_key(
        rows.filter(bucket.isin(hot_buckets)), keys, *aggregates
    )
    return repartition_and_aggregate(rows.filter(~bucket.isin(hot_buckets))).union(
        hot_aggregates
    )


def aggregate_in_runs(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like ``aggregate_in_bounded_partitions``, but clusters rows by all keys except the last.

    Clustered rows compress better in this shuffle and in downstream shuffles and files.
    """
    return aggregate_in_bounded_partitions(rows, keys, *aggregates, runs=keys[:-1])


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, runs: Sequence[str] = ()
) -> DataFrame:
    """Like ``groupBy(keys).agg(...)``, but faster for string or struct aggregates.

    Spark uses sort-based aggregation for these, which is slow when IDs share a common prefix.
    Grouping by a hash of the key first lets the sort compare integers instead.
    Within each partition, the output is clustered by the keys in ``runs``.
    """
    grouped = rows.groupBy(F.hash(*(runs or keys)).alias("_key_hash"), *keys)
    return grouped.agg(*aggregates).drop("_key_hash")


def collect_to_arrays(
    rows: DataFrame, keys: Sequence[str], subgroup: Column
) -> DataFrame:
    """Group by ``keys`` and ``subgroup``, collecting each remaining column into an array.

    The arrays are aligned by index and sorted by the first of them.
    """
    values = [name for name in rows.columns if name not in keys]
    records = sort_array(collect_list(struct(*values)))
    arrays = [records[name].alias(name) for name in values]
    tagged = rows.withColumn("_bundle", subgroup)
    return aggregate_by_key(tagged, [*keys, "_bundle"], *arrays, runs=keys).drop(
        "_bundle"
    )


def explode_arrays(rows: DataFrame, *values: str) -> DataFrame:
    """Explode the aligned array columns in ``values``, reversing ``collect_to_arrays``."""
    return rows.select(*rows.drop(*values).columns, inline(arrays_zip(*values)))


def apply_per_key_group(
    rows: DataFrame,
    keys: Sequence[str],
    subgroup: Column,
    func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a join or filter that reads only ``keys`` once per group instead of once per row.

    The other columns are carried as arrays, which take far less space in a shuffle or sort.
    ``subgroup`` splits the rows of each key and must keep the groups small.
    """
    values = [name for name in rows.columns if name not in keys]
    return explode_arrays(func(collect_to_arrays(rows, keys, subgroup)), *values)


def dedup_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    copies: str | None = None,
    parse: Callable[[Mapping[str, Column]], Mapping[str, Column]] | None = None,
    in_runs: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first row ordered by ``order_by``, then the other columns.

    Nulls sort last and null keys compare equal, so the result is deterministic. This is an
    aggregation, so duplicates of a hot key are combined before the shuffle.

    Args:
        copies: Name of an optional output column with the input row count for each key.
        parse: Takes the retained row's columns by name and returns columns to add or replace.
            Equivalent to calling ``with_parsed`` afterwards, but runs inside the aggregation,
            which keeps the generated code of the next step small.
        in_runs: Whether to cluster the output by key prefix. See ``aggregate_in_runs``.
    """
    values = [
        *order_by,
        *(name for name in rows.columns if name not in {*keys, *order_by}),
    ]
    retained = {name: col(name) for name in rows.columns}
    if len(values) == 1:
        retained[values[0]] = F.min(values[0])
    elif values:
        min_row = F.min(
            struct(*(expr for name in values for expr in (isnull(name), name)))
        )
        retained |= {name: min_row[name] for name in values}
    parsed = parse(retained) if parse else {}
    outputs = {**retained, **({copies: count("*")} if copies else {}), **parsed}
    aggregates = {
        f"_{name}": column.alias(f"_{name}") for name, column in outputs.items()
    }
    aggregate = aggregate_in_runs if in_runs else aggregate_by_key
    deduped = aggregate(rows, keys, *aggregates.values())
    return _with_pushdown_barrier(deduped.select(*aggregates).toDF(*outputs), parsed)


def get_dropped_duplicates(
    rows: DataFrame, deduped: DataFrame, keys: Sequence[str], copies: str
) -> DataFrame:
    """Return the rows dropped by ``dedup_by_key``, given its output with the ``copies`` column.

    Equivalent to ``rows.exceptAll(deduped)``, but spreads heavily duplicated rows across tasks.
    If few keys have duplicates, the other keys are filtered out before the shuffle.
    """
    retained = deduped.filter(col(copies) > 1).select(*rows.columns)
    dup_keys = materialize(retained.select(xxhash64(*keys).alias("_key_hash")))
    if fits_broadcast(dup_keys):
        # Hash collisions are harmless: a unique key appears once on each side and cancels out.
        candidates, retained = (
            df.join(
                broadcast(dup_keys), xxhash64(*keys) == col("_key_hash"), "left_semi"
            )
            for df in (rows, deduped.select(*rows.columns))
        )
    else:
        dup_keys = retained.select(struct(*keys).alias("_key"))
        candidates = rows.join(dup_keys, struct(*keys) == col("_key"), "left_semi")
    deltas = candidates.withColumn("_surplus", lit(1)).union(
        retained.select("*", lit(-1))
    )
    dropped_counts = deltas.groupBy(*rows.columns).agg(
        F.sum("_surplus").alias("_surplus")
    )
    return repeat_rows(dropped_counts, "_surplus")


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    together: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest ``version`` per key, treating null versions as oldest.

    Columns named in ``aggregates`` are instead aggregated over all rows of the key. Rows are
    partitioned and clustered by the keys in ``together``, so each such group must be small.
    """
    payload = [
        name for name in rows.columns if name not in {*keys, *version, *aggregates}
    ]
    latest = F.max(struct(*version, *payload)).alias("_latest")
    extra_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    partitioned = rows.repartition(*together) if together else rows
    latest_rows = aggregate_by_key(
        partitioned, keys, latest, *extra_aggregates, runs=together
    )
    return latest_rows.select(*keys, "_latest.*", *aggregates).select(*rows.columns)


def _with_pushdown_barrier(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Prevent predicate pushdown from inlining these columns' expressions into every filter.

    A filter cannot be pushed below the generator of its input, so a one-row generator is enough.
    """
    if not columns:
        return rows
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, inline(array(struct(*columns)))).select(
        *rows.columns
    )


def with_parsed(rows: DataFrame, parsed: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but avoids re-evaluating expensive expressions in later filters."""
    return _with_pushdown_barrier(rows.withColumns(dict(parsed)), parsed)


def require_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any key column. Keys are never trimmed or case-folded."""
    for key in keys:
        rows = rows.filter(col(key).isNotNull())
    return rows


def drop_unparsed(rows: DataFrame, parsed: Mapping[str, Column]) -> DataFrame:
    """Replace string columns with leniently parsed values and drop rows where any is null."""
    return require_keys(with_parsed(rows, parsed), *parsed)


def range_filter(
    rows: DataFrame, column: str, above: float, at_most: float
) -> DataFrame:
    """Keep rows with ``above < column <= at_most``."""
    return rows.filter(in_range(column, above, at_most))


def nullify_invalid(rows: DataFrame, column: str, is_invalid: Column) -> DataFrame:
    """Set ``column`` to null where ``is_invalid`` is true, keeping the row."""
    return rows.withColumn(column, when(is_invalid, None).otherwise(col(column)))
