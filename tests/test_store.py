"""Tests for atomic table writes and shared scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from cleanmart.operators.rows import literal_rows
from cleanmart.operators.upsert import Scope, UpsertTable, replace_partitions
from cleanmart.session import apply_job_defaults, run_concurrently
from cleanmart.sources.scratch import materialize, get_shared_folder
from cleanmart.sources.store import Table, TableNotPublished
from tests.support import to_multiset


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def versions(spark, *rows):
    return literal_rows(spark, rows, "key string, version int, part int")


def test_draft_is_invisible_until_published(spark, table):
    draft = table.stage(spark.range(3))
    with pytest.raises(TableNotPublished):
        table.read()
    draft.publish(note="first")
    assert table.read().count() == 3
    assert table.properties() == {"note": "first"}


def test_failed_write_preserves_previous_version_and_needs_no_cleanup(spark, table):
    table.replace(spark.range(3))
    failing_col = when(col("id") == 70, raise_error("stop")).otherwise(col("id"))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100, numPartitions=1).select(failing_col.alias("id")))
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5


def test_truncated_manifest_falls_back_to_previous_version(spark, table):
    table.replace(spark.range(3))
    table.replace(spark.range(5))
    manifest_path = Path(table.manifest_location(2))
    manifest_path.write_text(manifest_path.read_text()[:20])
    assert table.read().count() == 3


def test_repeated_replace_does_not_accumulate_files(spark, table):
    def count_files():
        return len(list(Path(table.location).rglob("*")))

    for _ in range(2):
        table.replace(spark.range(3, numPartitions=1))
    baseline_file_count = count_files()
    for _ in range(3):
        table.replace(table.read())
    assert count_files() == baseline_file_count
    assert table.read().count() == 3


def make_upsert_table(table, **options):
    recent_table = Table(table.spark, f"{table.location}_recent")
    return UpsertTable(table, recent_table, ["key"], ["version"], "part", **options)


def test_upsert_keeps_base_files_and_compaction_rewrites_only_affected_partitions(
    spark, table, capsys
):
    upsert_table = make_upsert_table(table)
    upsert_table.load(versions(spark, ("a", 5, 1), ("b", 5, 1), ("c", 5, 2))).publish()
    base_files = set(table.read().inputFiles())
    unaffected_files = table.read([2]).inputFiles()
    expected = to_multiset([("a", 5, 1), ("b", 6, 1), ("c", 5, 2), ("d", 1, 3)])

    for _ in range(2):
        upsert_table.upsert(
            versions(spark, ("a", 4, 1), ("b", 6, 1), ("d", 1, 3))
        ).publish()
        assert to_multiset(upsert_table.read()) == expected
    assert set(table.read().inputFiles()) == base_files

    upsert_table.compact()
    assert to_multiset(upsert_table.read()) == to_multiset(table.read()) == expected
    assert table.read([2]).inputFiles() == unaffected_files
    upsert_table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merge_on_read_shuffles_only_upserted_keys(spark, table, capsys):
    upsert_table = make_upsert_table(table)
    upsert_table.load(versions(spark, ("a", 5, 1), ("b", 5, 1), ("c", 5, 2))).publish()
    upsert_table.upsert(versions(spark, ("b", 6, 1))).publish()
    upsert_table.read().explain()
    _, unaffected_partitions_plan, unchanged_keys_plan, upserted_keys_plan = re.split(
        r"\n   [:+]- ", capsys.readouterr().out
    )
    assert (
        "Exchange" not in unaffected_partitions_plan
        and "Join" not in unaffected_partitions_plan
    )
    assert "hashpartitioning" not in unchanged_keys_plan
    assert upserted_keys_plan.index("hashpartitioning") < upserted_keys_plan.index(
        "LeftSemi"
    )


def test_auto_compaction_keeps_recent_tier_within_row_limit(spark, table):
    upsert_table = make_upsert_table(table, max_recent_rows=3)
    rows = [(f"key{i}", 1, i % 2) for i in range(6)]
    for row in rows:
        upsert_table.upsert(versions(spark, row, ("key0", 0, 0))).publish()
        assert upsert_table.recent.read().count() <= 3
    assert to_multiset(upsert_table.read()) == to_multiset(rows)


def test_emptied_partition_does_not_revert_to_previous_version(spark, table):
    for version in (1, 2):
        replace_partitions(
            table, versions(spark, ("a", version, 1), ("b", 1, 2)), "part"
        ).publish()
    affected_scope = Scope.of(versions(spark, ("a", 3, 1)), ["key"], "part")
    affected_scope.restate(table, versions(spark)).publish()
    assert to_multiset(table.read()) == to_multiset([("b", 1, 2)])


def test_null_partition_value_is_rejected(spark, table):
    with pytest.raises(PySparkException, match="part is null"):
        replace_partitions(table, versions(spark, ("a", 1, None)), "part")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_job_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    apply_job_defaults(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "8m"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_concurrent_jobs_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
