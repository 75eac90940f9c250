"""Check that the physical plans scale to large inputs."""

import re

import pytest

from cleanmart.jobs import all_jobs
from cleanmart.operators.graph import weighted_pagerank
from cleanmart.operators.rows import literal_rows
from cleanmart.plans.warehouse.models import Star

# Jobs that materialize no intermediate results, so a single physical plan covers the whole job.
SINGLE_PLAN_JOBS = [
    "approx_frequent_offenders",
    "assignment_spells",
    "audit_sample",
    "budget_allocation_by_role",
    "check_history_alerts",
    "dimension_drift",
    "economics_version_diff",
    "hours_by_role_as_of",
    "hours_subtotals",
    "project_burn_down",
    "rolling_project_tempo",
    "source_row_reconciliation",
    "timesheet_gaps",
    "validate_source_files",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_has_no_udf_cross_join_or_single_partition_bottleneck(
    harsh_spark, small_inputs, plan_of, name
):
    plan = plan_of(all_jobs()[name](harsh_spark, small_inputs))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    # Only partial aggregates may be shuffled to a single partition.
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"SinglePartition.*\n(.*)", plan)
    )


def test_staging_shuffles_once_after_map_side_dedup(spark, small_inputs, plan_of):
    post_shuffle, pre_shuffle = plan_of(
        Star.read(spark, small_inputs).stg_timesheets
    ).split("Exchange")
    assert "partial_min" in pre_shuffle
    assert not re.search("Filter.*RLIKE", post_shuffle + pre_shuffle)


def test_rollup_aggregates_before_joining_large_dimensions(
    harsh_spark, small_inputs, plan_of
):
    plan = plan_of(Star.read(harsh_spark, small_inputs).effort())
    assert "Broadcast" not in plan
    assert plan.rindex("SortMergeJoin") < plan.index("partial_sum")


def test_rollup_prunes_unused_columns(spark, small_inputs, plan_of):
    plan = plan_of(Star.read(spark, small_inputs).effort(), "formatted")
    assert not re.search("md5|project_name|role", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, small_inputs, plan_of):
    plan = plan_of(all_jobs()["top_contributors_per_project"](spark, small_inputs))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_pagerank_without_hubs_shuffles_scores_once_per_iteration(spark, plan_of):
    edges_df = literal_rows(spark, [(1, 2, 1)], "a int, b int, weight int")
    plan = plan_of(weighted_pagerank(edges_df, iterations=3))
    shuffled_aggregates = re.findall(
        r"Exchange hashpartitioning.*\n.*(HashAggregate.*)", plan
    )
    assert ["partial_sum" in aggregate for aggregate in shuffled_aggregates] == [
        True
    ] * 3
