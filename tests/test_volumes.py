"""Tests that limit shuffle count, shuffle size and disk usage for large inputs."""

import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    least,
    lit,
    md5,
    spark_partition_id,
    when,
    xxhash64,
)

from cleanmart.examples.tables import staged_with_attributes
from cleanmart.operators import checks, cleanse, contracts, joins, suite
from cleanmart.operators.upsert import Scope, UpsertTable, get_tier_tables
from cleanmart.plans.analytics.people import hours_by_role_as_of
from cleanmart.plans.incremental import change_log
from cleanmart.plans.incremental.merge import merge_timesheet_updates
from cleanmart.plans.incremental.propagation import propagate_dimension_changes
from cleanmart.plans.incremental.versions import validate_updates
from cleanmart.plans.learning.anomalies import unusual_timesheet_scores
from cleanmart.plans.quality import review
from cleanmart.plans.quality.accounting import deduplicate_and_validate
from cleanmart.plans.warehouse.build import stage_models
from cleanmart.plans.warehouse.checklist import SOURCE_CHECKS
from cleanmart.plans.warehouse.models import Star
from cleanmart.plans.warehouse.rules import ENTRY_KEY
from cleanmart.session import apply_job_defaults, freeing_shuffles, overridden
from cleanmart.sources.inputs import read_input
from cleanmart.sources.scratch import materialize
from cleanmart.sources.store import Warehouse
from tests.support import to_multiset, stated, write_inputs


@pytest.fixture
def shuffles_of(capsys):
    """Return a helper that lists the input columns and partitioning of each shuffle in a plan."""

    def get_shuffles(df):
        df.explain(mode="formatted")
        plan = capsys.readouterr().out
        return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)

    return get_shuffles


@pytest.mark.parametrize("model", ["int_timesheets_validated", "fct_timesheets"])
def test_timesheet_id_is_not_shuffled(harsh_spark, small_inputs, shuffles_of, model):
    shuffles = shuffles_of(Star.read(harsh_spark, small_inputs)[model])
    assert shuffles and not any("timesheet_id" in columns for columns, _ in shuffles)


def test_timesheets_are_shuffled_once_per_large_dimension(
    harsh_spark, small_inputs, shuffles_of
):
    shuffles = shuffles_of(Star.read(harsh_spark, small_inputs).fct_timesheets)
    assert sum("date" in columns for columns, _ in shuffles) == 2


def test_dedup_colocates_small_groups_and_splits_skewed_keys(harsh_spark, monkeypatch):
    monkeypatch.setattr(cleanse, "MAX_ROWS_TOGETHER", 1000)
    owner = when(col("id") < 500, col("id") % 5).alias("owner")
    df = harsh_spark.range(9000).select(owner, (col("id") % 300).alias("day"), "id")
    deduped_df = cleanse.dedup_by_key(df, ["owner", "day"], in_runs=True)
    assert to_multiset(deduped_df) == to_multiset(df.groupBy("owner", "day").min("id"))
    owner_partitions = to_multiset(deduped_df.select("owner", spark_partition_id()))
    assert to_multiset(pair[:1] for pair in owner_partitions) == {(None,): 3} | {
        (n,): 1 for n in range(5)
    }


def test_stored_ids_are_compressed(spark, tmp_path):
    ids_df = spark.range(20_000).select(md5(col("id").cast("string")).alias("id"))
    for stored_df in (
        materialize(ids_df),
        Warehouse(spark, str(tmp_path)).table("a", "b").replace(ids_df),
    ):
        files = [Path(uri.removeprefix("file:")) for uri in stored_df.inputFiles()]
        assert sum(file.stat().st_size for file in files) < 20_000 * 24


def test_shuffle_cleanup_stays_enabled_until_outermost_context_exits(spark):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with freeing_shuffles(session):
        materialize(session.range(1))
        assert session.conf.get(config_key) == "true"
    assert session.conf.get(config_key, None) is None


def test_large_table_scan_is_split_into_multiple_partitions(spark):
    session = apply_job_defaults(spark.newSession())
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    stored_df = materialize(
        session.range(5_000_000).select(xxhash64("id").alias("noise"))
    )
    assert stored_df.rdd.getNumPartitions() >= 3


@pytest.mark.parametrize("threshold", ["-1", "16k"])
def test_hash_prefilter_passes_valid_keys_and_detects_violations(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    valid_df = session.range(9000).selectExpr("id AS a", "0L AS b")
    assert contracts.find_candidate_key_violations(valid_df, ["a", "b"]).isEmpty()
    invalid_df = valid_df.union(
        session.sql("VALUES (1, 0), (1, 0), (2, 0), (3, NULL), (NULL, 4)")
    )
    violations = contracts.count_violations(
        invalid_df, contracts.Contract("", (), key=("a", "b"))
    )
    assert violations == {"duplicate_key": 2, "null_key": 2}


def test_many_restated_facts_are_read_in_one_shuffle(
    harsh_spark, odd_inputs, shuffles_of
):
    [(columns, partitioning)] = shuffles_of(
        propagate_dimension_changes(harsh_spark, odd_inputs)
    )
    assert "timesheet_id" not in columns and "date" not in partitioning


def test_small_upserts_do_not_rewrite_large_table(spark):
    tiers = get_tier_tables(Warehouse(spark), "layer", "name")
    table = UpsertTable(*tiers, ["id"], ["version"], "part", max_recent_rows=2)
    table.load(spark.range(80).selectExpr("id", "0 AS version", "0 AS part")).publish()
    settled_versions = []
    for version, batch_size in enumerate([9, 10, 1], start=1):
        changes_df = spark.range(batch_size).selectExpr(
            "id", f"{version} AS version", "0 AS part"
        )
        table.upsert(changes_df).publish()
        settled_versions.append(table.settled.manifest().version)
    assert settled_versions == [1, 1, 2]
    assert to_multiset(table.read().select("version")) == {(0,): 70, (2,): 9, (3,): 1}


def test_entry_history_is_shuffled_once(harsh_spark, shuffles_of):
    column_names = [
        *ENTRY_KEY,
        "month",
        "hours",
        "submitted_at",
        "update_id",
        "batch_date",
    ]
    history_df = materialize(
        harsh_spark.range(9).select([col("id").alias(name) for name in column_names])
    )
    affected_scope = Scope.of(history_df.filter("date < 4"), ENTRY_KEY, "month")
    changes_df = change_log.changes(
        change_log.get_entry_history(affected_scope, history_df)
    )
    assert sum("hours" in columns for columns, _ in shuffles_of(changes_df)) == 1
    assert to_multiset(changes_df.select("date", "change")) == to_multiset(
        (n, "inserted") for n in range(4)
    )


def test_hot_key_detection_skips_staging(
    harsh_spark, small_inputs, shuffles_of, monkeypatch
):
    key_count_dfs = []
    monkeypatch.setattr(
        joins, "_hot_keys", lambda counts_df, *_: key_count_dfs.append(counts_df)
    )
    hours_by_role_as_of(harsh_spark, small_inputs)
    assert {len(shuffles_of(counts_df)) for counts_df in key_count_dfs} == {1}


def test_attributes_are_joined_before_timesheet_id_is_derived(
    harsh_spark, small_inputs, shuffles_of
):
    shuffles = shuffles_of(staged_with_attributes(harsh_spark, small_inputs))
    assert shuffles and not any("timesheet_id" in columns for columns, _ in shuffles)


def test_deduplicated_rows_are_validated_in_one_pass(
    harsh_spark, small_inputs, shuffles_of, monkeypatch
):
    key_count_dfs = []
    monkeypatch.setattr(
        joins, "_hot_keys", lambda counts_df, *_: key_count_dfs.append(counts_df)
    )
    validated_df = deduplicate_and_validate(Star.read(harsh_spark, small_inputs))
    assert {len(shuffles_of(counts_df)) for counts_df in key_count_dfs} == {1}
    assert sum("date" in columns for columns, _ in shuffles_of(validated_df)) == 2


def measure_plan_shuffle_bytes(df):
    """Execute a DataFrame with AQE disabled and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node):
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def make_daily_timesheet_tables(session):
    """Build synthetic raw tables with daily timesheets for 200 employees over 200 days."""
    timesheets_df = session.range(40_000, numPartitions=1).selectExpr(
        "md5(string(id % 200)) AS employee_id",
        "md5(string(id % 50)) AS project_id",
        "string(DATE '2024-10-01' + int(id / 200)) AS date",
        "'8' AS hours",
    )
    employees_df = timesheets_df.selectExpr(
        "employee_id", "'Ann' AS name", "'Data Analyst' AS role"
    )
    projects_df = timesheets_df.selectExpr(
        "project_id", "'Dam' AS project_name", "'9' AS budget"
    )
    return {
        "timesheets": timesheets_df,
        "employees": employees_df.limit(199),
        "projects": projects_df.limit(49),
    }


def test_staging_shuffles_fewer_bytes_than_plain_repartition(harsh_spark):
    raw_tables = make_daily_timesheet_tables(harsh_spark)
    baseline_bytes = measure_plan_shuffle_bytes(
        raw_tables["timesheets"].repartition("employee_id")
    )
    assert (
        measure_plan_shuffle_bytes(Star(raw_tables).stg_timesheets)
        < baseline_bytes * 0.7
    )


def test_dedup_partition_count_scales_with_row_count(harsh_spark, monkeypatch):
    monkeypatch.setattr(cleanse, "ROWS_PER_TASK", 4000, raising=False)
    staged_df = Star(make_daily_timesheet_tables(harsh_spark)).stg_timesheets
    partition_sizes = to_multiset(staged_df.select(spark_partition_id())).values()
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 8000


def test_hot_key_detection_does_not_shuffle_every_key(harsh_spark, monkeypatch):
    row_counts = []
    original_hot_keys = joins._hot_keys

    def spy_hot_keys(counts_df, *args):
        row_counts.append(counts_df.count())
        return original_hot_keys(counts_df, *args)

    monkeypatch.setattr(joins, "_hot_keys", spy_hot_keys)
    skewed_df = harsh_spark.range(30_000).withColumn("key", least("id", lit(5000)))
    lookup_df = harsh_spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key")
    assert max(row_counts) < 500
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(lookup_df, "key", "left").select(joined_df.columns)
    )
    assert (
        max(to_multiset(joined_df.select(spark_partition_id())).values()) < 30_000 * 0.6
    )


def test_join_per_key_group_matches_plain_join(harsh_spark):
    exprs = "id % 7 AS key", "nullif(id % 3, 0) AS a", "nullif(id % 2, 0) AS b"
    df = harsh_spark.range(500).selectExpr(*exprs).replace(0, None, "key")
    lookup_df = harsh_spark.range(8).selectExpr("id % 5 AS key", "id AS name")
    joined_df = cleanse.apply_per_key_group(
        df, ["key"], col("b"), lambda x: x.join(lookup_df, "key", "left")
    )
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, "key", "left").select(joined_df.columns)
    )


def test_facts_join_large_dimensions_once_per_assignment_and_year(harsh_spark):
    star = Star(make_daily_timesheet_tables(harsh_spark))
    join_bytes = measure_plan_shuffle_bytes(
        star.fct_timesheets
    ) - measure_plan_shuffle_bytes(star.stg_timesheets)
    assert join_bytes < 40_000 * 2
    assert star.fct_timesheets.distinct().count() == 196 * 200


def test_foreign_keys_are_validated_once_per_assignment_and_year(harsh_spark):
    star = Star(make_daily_timesheet_tables(harsh_spark))
    join_bytes = measure_plan_shuffle_bytes(
        star.int_timesheets_validated
    ) - measure_plan_shuffle_bytes(star.stg_timesheets)
    assert join_bytes < 40_000 * 2
    assert star.int_timesheets_validated.distinct().count() == 196 * 200


def test_merge_deduplicates_dates_without_extra_shuffle(
    harsh_spark, small_inputs, shuffles_of, monkeypatch
):
    loaded_dfs, original_load = [], UpsertTable.load
    monkeypatch.setattr(
        UpsertTable,
        "load",
        lambda table, df: loaded_dfs.append(df) or original_load(table, df),
    )
    merge_timesheet_updates(harsh_spark, small_inputs)
    assert sum("date" in columns for columns, _ in shuffles_of(loaded_dfs[0])) == 2


def test_updates_are_shuffled_once_per_large_dimension(
    harsh_spark, small_inputs, shuffles_of
):
    updates_df = read_input(harsh_spark, small_inputs, "timesheet_updates")
    validated_df = validate_updates(updates_df, Star.read(harsh_spark, small_inputs))
    assert sum("update_id" in columns for columns, _ in shuffles_of(validated_df)) == 2


@pytest.mark.parametrize("common", [1, 100])
def test_common_value_prefilter_keeps_all_failing_rows(
    harsh_spark, monkeypatch, capsys, common
):
    monkeypatch.setattr(suite, "COMMON_TEXTS", common)
    date_expr = "get(array('1/2/2024', '1/2/2024', '2024-2-3', '30/2/2024', ''), int(id % 6)) AS date"
    hours_expr = "get(array('8', '25', '25', '7.5'), int(id % 5)) AS hours"
    df = harsh_spark.range(60).selectExpr("id", date_expr, hours_expr)
    text_checks = [
        check for check in SOURCE_CHECKS if isinstance(check.find, checks.TextCheck)
    ]
    failing_df = suite._filter_failing_rows(text_checks, df)
    assert to_multiset(failing_df) == to_multiset(
        df.filter("id % 6 > 2 OR id % 5 IN (1, 2, 4)")
    )
    failing_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def measure_action_shuffle(session, action):
    """Run an action and return the shuffle bytes and rows written across all its jobs."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in {n for job in jobs for n in job.stageIds}
    ]
    return {
        "bytes": sum(stage.shuffleWriteBytes() for stage in stages),
        "rows": sum(stage.shuffleWriteRecords() for stage in stages),
    }


def test_key_validation_shuffles_under_six_bytes_per_row(harsh_spark):
    df = harsh_spark.range(300_000).selectExpr("md5(string(id)) AS id")
    contract = contracts.Contract("", (), key=("id",))
    results = []
    metrics = measure_action_shuffle(
        harsh_spark, lambda: results.append(contracts.count_violations(df, contract))
    )
    assert results == [{}]
    assert 0 < metrics["bytes"] < 300_000 * 6


@pytest.mark.parametrize("most_repeated", [0, 1000])
def test_fingerprint_check_detects_all_key_violations(
    harsh_spark, monkeypatch, most_repeated
):
    monkeypatch.setattr(contracts, "KEYS_PER_BUCKET", 100)
    monkeypatch.setattr(contracts, "MAX_REPEATED_FINGERPRINTS", most_repeated)
    key_expr = "CASE WHEN id < 5020 THEN id % 5000 WHEN id > 5020 THEN -1 END AS id"
    df = harsh_spark.range(6000).selectExpr(key_expr)
    violations = contracts.count_violations(df, contracts.Contract("", (), key=("id",)))
    assert violations == {"duplicate_key": 21, "null_key": 1}


def test_rollups_shuffle_each_assignment_month_once(harsh_spark):
    star = Star(make_daily_timesheet_tables(harsh_spark))
    monthly_facts_df = harsh_spark.range(48_000).selectExpr(
        "string(id DIV 24) AS employee_id",
        "md5(string(id DIV 24 % 2)) AS project_id",
        "add_months(DATE '2023-01-01', int(id % 24)) AS date",
        "CAST(8 AS decimal(5,2)) AS hours",
    )
    star.use("fct_timesheets", materialize(monthly_facts_df))
    model_names = [
        "dim_projects",
        "agg_hours_per_project",
        "agg_hours_per_project_monthly",
    ]
    metrics = measure_action_shuffle(
        harsh_spark, lambda: stage_models(star, Warehouse(harsh_spark), model_names)
    )
    assert 48_000 <= metrics["rows"] < 48_000 * 1.06
    measures = "timesheet_count", "total_hours", "distinct_employees"
    assert to_multiset(star.agg_hours_per_project.select(*measures)) == {
        (24_000, 192_000, 1000): 2
    }
    assert to_multiset(star.agg_hours_per_project_monthly.select(*measures)) == {
        (1000, 8000, 1000): 48
    }


@pytest.fixture
def logged_inputs(harsh_spark, tmp_path):
    """Return an input directory with the 40,000 timesheets from ``make_daily_timesheet_tables``."""
    tables = {
        name: df.collect()
        for name, df in make_daily_timesheet_tables(harsh_spark).items()
    }
    return write_inputs(tmp_path, **tables)


def test_anomaly_baselines_are_joined_once_per_assignment_and_year(
    harsh_spark, logged_inputs
):
    def run_scoring():
        scores_df = unusual_timesheet_scores(harsh_spark, logged_inputs)
        assert to_multiset(scores_df.select("hours", "usual_hours")) == {
            (8, 8.0): 196 * 200
        }

    assert (
        40_000
        <= measure_action_shuffle(harsh_spark, run_scoring)["rows"]
        < 40_000 * 1.25
    )


def test_audit_sample_ranks_only_top_n_entries_per_assignment_and_stratum(
    harsh_spark, logged_inputs, monkeypatch
):
    ranked_row_counts = []
    original_first_per_group = review.first_per_group

    def spy_first_per_group(df, *args):
        ranked_row_counts.append(df.count())
        return original_first_per_group(df, *args)

    monkeypatch.setattr(review, "first_per_group", spy_first_per_group)
    sample_df = review.audit_sample(harsh_spark, logged_inputs)
    assert ranked_row_counts == [196 * 3 * review.SAMPLE_SIZE]
    assert to_multiset(sample_df) == to_multiset(stated(logged_inputs, "audit_sample"))
