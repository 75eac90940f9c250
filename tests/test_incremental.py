"""Incremental and streaming jobs produce the same rows regardless of how their input is batched."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from cleanmart.jobs import all_jobs
from cleanmart.operators.rows import literal_rows
from cleanmart.plans.incremental.feed import late_dimension_recovery
from cleanmart.plans.incremental.merge import MergedFact, merge_timesheet_updates
from cleanmart.plans.incremental.progress import Increment, get_applied_delivery_dates
from cleanmart.plans.incremental.propagation import (
    IncrementalStar,
    propagate_dimension_changes,
)
from cleanmart.plans.warehouse.models import Dimensions
from cleanmart.sources.inputs import read_input
from cleanmart.sources.store import Draft, Warehouse
from cleanmart.streaming.micro_batches import StreamJob
from tests.made_up import TINY_TABLES, make_edge_case_tables
from tests.support import to_multiset, append_input_file, stated, write_inputs
from tests.test_uploads import expected_landing_totals

# Maps each job to its input feed and the last table it publishes.
JOBS = {
    "merge_timesheet_updates": ("timesheet_updates", "recent"),
    "incremental_monthly_rollup": ("timesheet_updates", "monthly_merged"),
    "upsert_employee_dimension": ("employee_extracts", "roster"),
    "timesheet_change_log": ("timesheet_updates", "change_log"),
    "stream_land_source_files": ("source_files", "deliveries"),
    "stream_validate_updates": ("timesheet_updates", "quarantine"),
    "stream_upsert_fact": ("timesheet_updates", "fct_timesheets/recent"),
    "stream_monthly_hours": ("timesheet_updates", "monthly_hours"),
    "stream_quality_alerts": ("timesheet_updates", "daily_figures"),
    "stream_overbooked_days": ("timesheet_updates", "open_flags"),
}


def in_three_parts(rows):
    """Split a feed randomly, so that each daily delivery is spread across three files."""
    shuffled = random.Random(5).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def by_day_with_the_last_first(rows):
    batch_dates = sorted({row[-1] for row in rows})
    return [
        [row for row in rows if row[-1] in dates]
        for dates in (batch_dates[-1:], batch_dates[:2], batch_dates[2:-1])
    ]


SPLIT_CASES = [(name, in_three_parts) for name in JOBS]
SPLIT_CASES += [
    (name, by_day_with_the_last_first) for name in JOBS if not name.startswith("stream")
]


def inject_publish_failure(monkeypatch, table_suffix, published):
    """Make the job fail immediately before or after it publishes the target table."""
    original_publish = Draft.publish

    def failing_publish(draft, **properties):
        is_target = draft.table.location.endswith(table_suffix)
        if published or not is_target:
            original_publish(draft, **properties)
        if is_target:
            raise InterruptedError("stopped")

    monkeypatch.setattr(Draft, "publish", failing_publish)


@pytest.mark.parametrize(("name", "divide"), SPLIT_CASES)
def test_job_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name, divide
):
    feed_name, last_table = JOBS[name]
    tables = make_edge_case_tables()
    first_batch, *later_batches = divide(tables[feed_name])
    input_dir = write_inputs(tmp_path / "inputs", **tables | {feed_name: first_batch})

    def run_job():
        return all_jobs()[name](spark, input_dir, str(tmp_path / "warehouse"))

    run_job()
    for batch, published in zip(later_batches, (False, True), strict=True):
        append_input_file(input_dir, feed_name, batch)
        with monkeypatch.context() as patch:
            inject_publish_failure(patch, last_table, published)
            with pytest.raises(
                (InterruptedError, StreamingQueryException), match="stopped"
            ):
                run_job()

    expected = (
        expected_landing_totals(input_dir)
        if feed_name == "source_files"
        else stated(input_dir, name)
    )
    assert to_multiset(run_job()) == to_multiset(expected)


def test_merged_fact_is_unchanged_after_rerun_compaction_or_replay(spark, odd_inputs):
    warehouse = Warehouse(spark)
    fact = MergedFact(warehouse)
    recent_table = fact.entries.recent
    expected = to_multiset(stated(odd_inputs, "merge_timesheet_updates"))

    def run_merge():
        return to_multiset(
            merge_timesheet_updates(spark, odd_inputs, warehouse.location, increments=4)
        )

    assert run_merge() == expected
    assert (
        len(get_applied_delivery_dates(recent_table))
        == recent_table.manifest().version
        == 4
    )
    quarantined = to_multiset(fact.quarantine.read().select("update_id", "reason"))
    validated_rows = stated(odd_inputs, "stream_validate_updates")
    assert quarantined == to_multiset(
        (row[0], row[-1]) for row in validated_rows if row[-1] != "accepted"
    )

    fact.entries.compact()
    assert run_merge() == expected
    assert recent_table.read().isEmpty()

    batch_date = date(2025, 1, 6)
    updates_df = read_input(spark, odd_inputs, "timesheet_updates")
    first_increment = Increment(
        [batch_date], updates_df.filter(updates_df.batch_date == batch_date)
    )
    fact.apply(first_increment, Dimensions.read(spark, odd_inputs))
    assert run_merge() == expected
    assert (
        to_multiset(fact.quarantine.read().select("update_id", "reason")) == quarantined
    )


def read_manifests(directory):
    return {path: path.read_text() for path in directory.rglob("_manifest_*")}


@pytest.mark.parametrize(
    "name",
    ["timesheet_change_log", "upsert_employee_dimension", "incremental_monthly_rollup"],
)
def test_rerun_without_new_rows_publishes_nothing(spark, odd_inputs, tmp_path, name):
    all_jobs()[name](spark, odd_inputs, str(tmp_path), increments=1)
    manifests_before = read_manifests(tmp_path)
    all_jobs()[name](spark, odd_inputs, str(tmp_path))
    assert read_manifests(tmp_path) == manifests_before


def test_dimension_changes_update_only_affected_facts_after_failure(
    spark, tmp_path, monkeypatch
):
    earlier_date = date(2025, 1, 1)
    latest_date = date(2025, 2, 1)
    employees = [
        ("W1", "Old", None, earlier_date),
        ("W4", "Lou", None, latest_date),
        ("W9", "New", None, latest_date),
    ]
    projects = [("K1", "Atlas", "1000.00", earlier_date)]
    input_dir = write_inputs(
        tmp_path, **TINY_TABLES, employee_extracts=employees, project_extracts=projects
    )

    def run_job():
        fact_df = propagate_dimension_changes(spark, input_dir, str(tmp_path))
        return to_multiset(
            fact_df.select("employee_id", "employee_name", "employee_role", "action")
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_publish_failure(patch, "recent", published=True)
        run_job()
    assert run_job() == {
        ("W1", "Ada", "Data Engineer", "kept"): 2,
        ("W2", None, "Data Analyst", "kept"): 1,
        ("W4", "Lou", None, "restated"): 1,
        ("W9", "New", None, "admitted"): 1,
    }
    fact_table = IncrementalStar(Warehouse(spark, str(tmp_path))).fact
    assert (
        fact_table.settled.manifest().version,
        fact_table.recent.read().count(),
    ) == (1, 2)
    manifests_before = read_manifests(tmp_path)
    run_job()
    assert read_manifests(tmp_path) == manifests_before


def test_stream_state_does_not_grow_with_unrelated_batches(spark):
    job = StreamJob(spark, None, "demo")
    state = job.memory("seen", "day")
    ledger = job.ledger("rows")
    state_sizes = set()
    for batch_id in (0, 1, 2, 3, 3, 4):
        batch_df = literal_rows(
            spark, [(batch_id, 0), (batch_id, batch_id + 1)], "id int, day int"
        )
        state.remember(batch_df, batch_id)
        ledger.append(batch_df, batch_id)
        scanned_files = state.recall(batch_df, batch_id).inputFiles()
        state_sizes.add((len(scanned_files), len(str(ledger.table.manifest()))))
    assert len(state_sizes) == 1
    assert to_multiset(state.recall(batch_df, 4).select("id", "day")) == to_multiset(
        (n, 0) for n in range(4)
    )
    assert ledger.read().count() == 10


def test_quarantined_update_is_released_by_late_arriving_dimension(spark, tmp_path):
    warehouse = Warehouse(spark)
    update = (1, "W1", "K1", "2/1/2025", "8", 0, date(2025, 1, 6))
    project = ("K1", "Atlas", "1", date(2025, 1, 1))
    input_dir = write_inputs(
        tmp_path, timesheet_updates=[update], project_extracts=[project]
    )

    late_dimension_recovery(spark, input_dir, warehouse.location)
    assert warehouse.read("quarantine", "held_updates").count() == 1

    append_input_file(
        input_dir, "employee_extracts", [("W1", "Ada", None, date(2025, 2, 1))]
    )
    late_dimension_recovery(spark, input_dir, warehouse.location)
    assert warehouse.read("quarantine", "held_updates").isEmpty()
    assert warehouse.read("intermediate", "released_updates").first().days_held == 26
