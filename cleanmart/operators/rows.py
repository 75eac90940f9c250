"""DataFrame helpers for projecting, sorting, unioning, counting and replicating rows."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
)
from pyspark.sql.types import ArrayType, StructType

# Maximum number of copies of a row that a task generates in a single explode.
COPIES_PER_CHUNK = 100_000


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal values without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(records), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def project_rename(rows: DataFrame, **columns: str) -> DataFrame:
    """Select, order and rename columns, each given as ``new_name="old_name"``."""
    return rows.select([col(old).alias(new) for new, old in columns.items()])


def sort_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort rows for output, with nulls last. Prefix a column with ``-`` to sort descending."""
    sort_exprs = [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in columns
    ]
    return rows.orderBy(sort_exprs) if sort_exprs else rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each one's name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def table_counts(
    tables: Mapping[str, DataFrame | int], label_col: str = "name"
) -> DataFrame:
    """Count the rows of several tables in one job, returning ``label_col`` and ``row_count``.

    Empty tables get a count of zero. A known row count may be passed in place of a table, as long
    as at least one entry is a DataFrame.
    """
    dfs = {
        name: table for name, table in tables.items() if isinstance(table, DataFrame)
    }
    spark = next(iter(dfs.values())).sparkSession
    seed_counts = [
        (name, 0 if name in dfs else table) for name, table in tables.items()
    ]
    seed_df = literal_rows(spark, seed_counts, f"{label_col} string, weight bigint")
    weight_dfs = [
        df.select(lit(name).alias(label_col), lit(1).alias("weight"))
        for name, df in dfs.items()
    ]
    return (
        union_by_name([seed_df, *weight_dfs])
        .groupBy(label_col)
        .agg(F.sum("weight").alias("row_count"))
    )


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition to the default parallelism before a high fan-out step such as an explode.

    The partition count is explicit because adaptive query execution (AQE) would otherwise
    coalesce the partitions based on their size before the fan-out.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)


def repeat_rows(
    rows: DataFrame, count: str, chunk: int = COPIES_PER_CHUNK, numbered: bool = False
) -> DataFrame:
    """Replicate each row the number of times given by its ``count`` column.

    Large counts are split into chunks and repartitioned before being exploded, so a row with
    billions of copies does not skew a single task. If ``numbered`` is set, the ``count`` column
    is retained and holds the zero-based index of each copy.
    """
    data_cols = [name for name in rows.columns if name != count]
    offsets = sequence(lit(0), col(count) - 1, lit(chunk))
    chunk_end = least(count, col("_offset") + chunk) - 1
    return (
        rows.filter(col(count) > 0)
        .withColumn("_offset", explode(offsets))
        .transform(spread, "_offset", *data_cols)
        .withColumn(count, explode(sequence("_offset", chunk_end)))
        .select(rows.columns if numbered else data_cols)
    )
