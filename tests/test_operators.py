"""Tests for the cleansing, join and row operators, covering broadcast and salted strategies."""

from datetime import date

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from cleanmart.operators import cleanse, joins
from cleanmart.operators.rows import literal_rows, repeat_rows, sort_rows, table_counts
from cleanmart.operators.similarity import generate_owner_pairs
from cleanmart.session import apply_job_defaults
from tests.support import to_multiset


def rows_per_task(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_dedup_keeps_same_whole_row_regardless_of_input_order(spark):
    records = [
        ("a", None, "1"),
        ("a", "y", "2"),
        ("a", "x", None),
        ("a", "x", "9"),
        (None,) * 3,
    ]
    for ordered_records in (records, records[::-1]):
        df = literal_rows(
            spark, ordered_records, "key string, first string, second string"
        )
        assert to_multiset(
            cleanse.dedup_by_key(df, ["key"], copies="n")
        ) == to_multiset([("a", "x", "9", 4), (None, None, None, 1)])


def test_dedup_respects_order_by(spark):
    records = [(1, "a", "z"), (1, "b", "y")]
    df = literal_rows(spark, records, "key int, first string, second string")
    assert to_multiset(
        cleanse.dedup_by_key(df, ["key"], order_by=["second"])
    ) == to_multiset([(1, "b", "y")])
    assert to_multiset(cleanse.dedup_by_key(df.select("key"), ["key"])) == to_multiset(
        [(1,)]
    )


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_deduplicated_and_dropped_rows_add_up_to_input(request, session):
    records = [(None, None)] * 3 + [
        (None, "x"),
        ("a", "1"),
        ("a", "1"),
        ("a", "2"),
        ("b", None),
    ]
    df = literal_rows(
        request.getfixturevalue(session), records, "key string, value string"
    )
    deduped_df = cleanse.dedup_by_key(df, ["key"], copies="n")
    dropped_df = cleanse.get_dropped_duplicates(df, deduped_df, ["key"], copies="n")
    assert to_multiset(deduped_df.drop("n")) + to_multiset(dropped_df) == to_multiset(
        records
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_lookup_join_matches_standard_join(request, session, how):
    spark = request.getfixturevalue(session)
    keys = ["hot"] * 40 + ["cold", "stray", None]
    df = literal_rows(
        spark, [(key, n) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_records = [("hot", 1), ("hot", 2), ("cold", 3), ("idle", 4), (None, 5)]
    lookup_df = literal_rows(spark, lookup_records, "key string, value int")
    assert to_multiset(joins.lookup_join(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_the_threshold(spark, harsh_spark):
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(10**9))
    assert not joins.fits_broadcast(harsh_spark.range(10))


def test_hot_key_is_spread_across_partitions(harsh_spark):
    skewed_df = harsh_spark.range(9000).withColumn("key", least("id", lit(1)))
    joined_df = joins.lookup_join(
        skewed_df, harsh_spark.range(50).toDF("key"), "key", "inner"
    )
    assert max(rows_per_task(joined_df)) < 9000 * 0.6


def test_only_hot_keys_are_salted(harsh_spark, capsys):
    uniform_df = harsh_spark.range(9000).withColumn("key", col("id") % 1000)
    joins.lookup_join(uniform_df, harsh_spark.range(50).toDF("key"), "key").explain()
    assert "_salt" not in capsys.readouterr().out

    skewed_df = uniform_df.withColumn("key", least("id", lit(100)))
    joined_df = joins.join_group_summary(
        skewed_df, skewed_df.groupBy("key").count(), "key", "count", ["id"]
    )
    assert to_multiset(joined_df.select("count")) == {(1,): 100, (8900,): 8900}
    assert max(rows_per_task(joined_df)) < 9000 * 0.6


def test_pairs_for_high_degree_member_are_spread_across_partitions(spark):
    memberships_df = spark.range(2000).selectExpr(
        "id AS owner", "'busy' AS member", "2000 AS degree"
    )
    pairs_df = generate_owner_pairs(memberships_df)
    partition_sizes = rows_per_task(pairs_df)
    assert (
        sum(partition_sizes)
        == pairs_df.filter("a.owner < b.owner").distinct().count()
        == 1_999_000
    )
    assert max(partition_sizes) < sum(partition_sizes) * 1.6 / min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_aqe_splits_skewed_partition_of_identical_rows(spark):
    session = apply_job_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(90_000, numPartitions=6).select(
        least("id", lit(1)).alias("key")
    )
    matched_df = joins.fk_filter(skewed_df, {"key": session.range(50).toDF("key")})
    assert max(rows_per_task(matched_df)) <= 90_000 / 3


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts_df = literal_rows(
        spark, [("hot", 1005), (None, 10), ("gone", 0)], "key string, n bigint"
    )
    repeated_df = repeat_rows(counts_df, "n", chunk=10)
    assert to_multiset(repeated_df) == {("hot",): 1005, (None,): 10}
    assert len(rows_per_task(repeated_df)) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_as_of_join_selects_version_effective_at_event_date(spark):
    dates = [date(2024, 1, day) for day in range(1, 8)]
    history = [
        ("a", dates[1], "x"),
        ("a", dates[2], "x"),
        ("a", dates[3], None),
        ("a", dates[5], "x"),
    ]
    versions_df = literal_rows(spark, history, "key string, since date, value string")
    events = [*(("a", event_date) for event_date in dates), ("b", dates[6])]
    events_df = literal_rows(spark, events, "key string, at date")
    joined_df = joins.as_of_join(
        events_df, versions_df, "key", "at", "since", "value"
    ).orderBy("key", "at")
    assert [row.value for row in joined_df.collect()] == [
        None,
        "x",
        "x",
        None,
        None,
        "x",
        "x",
        None,
    ]


def test_sorting_puts_nulls_last_in_both_directions(spark):
    df = literal_rows(spark, [(1,), (None,), (2,)], "n int")
    assert [row.n for row in sort_rows(df, "n").collect()] == [1, 2, None]
    assert [row.n for row in sort_rows(df, "-n").collect()] == [2, 1, None]


def test_empty_table_counts_as_zero(spark):
    counts_df = table_counts({"some": spark.range(3), "none": spark.range(0)})
    assert to_multiset(counts_df) == to_multiset([("some", 3), ("none", 0)])
