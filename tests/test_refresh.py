"""End-to-end CSV-to-CSV tests: hand-computed results, reruns, failures and rejected builds."""

import csv
from pathlib import Path

import pytest

from cleanmart.cli import main
from cleanmart.plans.warehouse import build
from cleanmart.plans.warehouse.layers import attach
from cleanmart.plans.warehouse.models import Star
from cleanmart.sources.store import Table, Warehouse
from tests.made_up import ALT_DATE_FORMAT_ENTRY, TINY_TABLES
from tests.support import to_multiset, write_csv_sources, write_inputs

NEW_ENTRY = ("W3", "K4", "1/4/2023", "3")

EXPORTS = {
    "agg_hours_per_project": ["K1,Atlas,3,32.50,2", "K2,,1,4.00,1"],
    "agg_hours_per_project_monthly": [
        "K1,Atlas,2023-02-01,2,32.00,2",
        "K1,Atlas,2023-03-01,1,0.50,1",
        "K2,,2023-03-01,1,4.00,1",
    ],
    "rpt_project_economics": [
        "K1,Atlas,1000.00,32.50,2,30.7692",
        "K2,,,4.00,1,",
        "K3,Comet,,0.00,0,",
        "K4,Dune,300.00,0.00,0,",
    ],
}

USER_CHECK = """
from cleanmart.operators.suite import Check

def long_days(facts, limit):
    return facts.where(facts.hours > limit).select("hours")

CHECKS = [Check("long_day", "fct_timesheets", "hours", long_days, {"limit": 7}, {}, "SEVERITY")]
"""


def tiny_tables_with(*entries):
    return TINY_TABLES | {"timesheets": [*TINY_TABLES["timesheets"], *entries]}


def exported(output_dir):
    def read_data_lines(name):
        part_files = sorted(Path(output_dir, name).glob("part-*"))
        return [
            line
            for part_file in part_files
            for line in part_file.read_text().splitlines()[1:]
        ]

    return {name: read_data_lines(name) for name in EXPORTS}


def test_rollups_are_sorted(spark, small_inputs):
    hours = [
        row.total_hours
        for row in build.agg_hours_per_project(spark, small_inputs).collect()
    ]
    monthly_rows = build.agg_hours_per_project_monthly(spark, small_inputs).collect()
    keys = [(row.project_id, row.month) for row in monthly_rows]
    assert hours == sorted(hours, reverse=True)
    assert keys == sorted(keys)


def test_commands_run_step_by_step(spark, tmp_path, capsys):
    source_dir = write_csv_sources(tmp_path / "sources", **TINY_TABLES)
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    steps = [
        (["load", source_dir, warehouse_dir], 0),
        (["export", warehouse_dir, output_dir], 1),
        (["build", warehouse_dir], 0),
        (["check", warehouse_dir], 1),
        (["export", warehouse_dir, output_dir], 0),
        (["report", warehouse_dir, output_dir], 0),
        (["reconcile", warehouse_dir], 0),
    ]
    for args, exit_code in steps:
        assert main(args, spark) == exit_code
    assert exported(output_dir) == EXPORTS

    capsys.readouterr()
    main(
        ["query", warehouse_dir, "SELECT * FROM timesheets__project_id__relationships"],
        spark,
    )
    assert "K9" in capsys.readouterr().out


def test_catalog_views_reflect_latest_build_and_have_descriptions(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    for project_count in (1, 2):
        source_dir = write_csv_sources(
            tmp_path, projects=TINY_TABLES["projects"][1 : 1 + project_count]
        )
        main(["load", source_dir, warehouse_dir], spark)
        main(
            ["build", warehouse_dir, "--select", "dim_projects", "--catalog", "demo"],
            spark,
        )
        assert (
            spark.newSession().table("demo_marts.dim_projects").count() == project_count
        )
    assert spark.catalog.getTable("demo_marts.dim_projects").description.startswith(
        "Every project"
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns("demo_marts.dim_projects")
    )


def test_rejected_rows_are_excluded_from_catalog_views_and_checks(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    invalid_tables = tiny_tables_with(ALT_DATE_FORMAT_ENTRY) | {
        "employees": TINY_TABLES["employees"][:1]
    }
    builds = [
        (TINY_TABLES, ["--catalog", "kept"]),
        (tiny_tables_with(NEW_ENTRY), []),
        (invalid_tables, []),
    ]
    for tables, options in builds:
        main(["load", write_csv_sources(tmp_path, **tables), warehouse_dir], spark)
        assert main(["build", warehouse_dir, *options], spark) == (
            tables is invalid_tables
        )
    main(["check", warehouse_dir], spark)

    reader_session = spark.newSession()
    expected_counts = {
        "kept_raw.employees": 1,
        "kept_staging.stg_timesheets": 8,
        "kept_intermediate.int_timesheets_validated": 3,
        "kept_marts.fct_timesheets": 5,
        "kept_audit.fct_timesheets__employee_id__relationships": 0,
    }
    assert {
        name: reader_session.table(name).count() for name in expected_counts
    } == expected_counts


def test_staging_views_match_models_and_query_saves_all_rows(
    spark, odd_inputs, tmp_path
):
    warehouse = Warehouse(spark)
    star = Star.read(spark, odd_inputs)
    for name in star.sources:
        warehouse.table("raw", name).replace(star[name])
    for name in build.VIEWS:
        output_dir = str(tmp_path / name)
        main(
            [
                "query",
                warehouse.location,
                f"SELECT * FROM {name}",
                "--save",
                output_dir,
            ],
            spark,
        )
        assert spark.read.parquet(output_dir).dtypes == star[name].dtypes
        assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(star[name])
    assert len(attach(spark, warehouse.location, "chosen_later").prefixes) == 2
    assert to_multiset(
        spark.table("chosen_later_staging.stg_employees")
    ) == to_multiset(star.stg_employees)


@pytest.mark.parametrize(("severity", "status"), [("warn", 0), ("error", 1)])
def test_user_check_is_stored_reported_and_sets_exit_code(
    spark, tmp_path, severity, status
):
    (tmp_path / "mine.py").write_text(USER_CHECK.replace("SEVERITY", severity))
    source_dir = write_csv_sources(
        tmp_path, **{name: rows[:1] for name, rows in TINY_TABLES.items()}
    )
    warehouse_dir = str(tmp_path / "warehouse")
    check_args = ["--checks", str(tmp_path / "mine.py")]
    if severity == "warn":
        assert (
            main(
                ["refresh", source_dir, warehouse_dir, str(tmp_path), *check_args],
                spark,
            )
            == 0
        )
    else:
        main(["load", source_dir, warehouse_dir], spark)
    assert main(["check", warehouse_dir, *check_args], spark) == status
    if severity == "error":
        assert main(["report", warehouse_dir, str(tmp_path), *check_args], spark) == 0

    assert (
        Warehouse(spark, warehouse_dir)
        .read("audit", "fct_timesheets__hours__long_day")
        .count()
        == 1
    )
    with open(tmp_path / "validation_issues.csv", newline="") as file:
        (row,) = csv.DictReader(file)
    assert (row["check_name"], row["sample_failing_values"]) == ("long_day", "8.00")


def test_build_deduplicates_once_and_joins_each_dimension_once(
    harsh_spark, tmp_path, monkeypatch
):
    plans, original_stage = [], Table.stage

    def record_plan_and_stage(table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(table, df)

    monkeypatch.setattr(Table, "stage", record_plan_and_stage)
    summary_df = build.build_warehouse(
        harsh_spark, write_inputs(tmp_path, **TINY_TABLES)
    )
    plans.append(summary_df._jdf.queryExecution().executedPlan().toString())
    (fact_plan,) = [plan for plan in plans if "partial_min(hours" in plan]
    assert fact_plan.count("partial_min(hours") == 1 and fact_plan.count("Join") == 2
    assert sum("Join [employee_id" in plan for plan in plans) == 1


def test_warnings_do_not_fail_the_check_command(spark, tmp_path):
    source_dir = write_csv_sources(
        tmp_path / "sources", employees=[("W2", None, "Data Analyst")]
    )
    main(["load", source_dir, str(tmp_path / "warehouse")], spark)
    assert main(["check", str(tmp_path / "warehouse")], spark) == 0


def test_refresh_command_fails_and_exports_nothing_on_duplicate_key(spark, tmp_path):
    source_dir = write_csv_sources(
        tmp_path / "sources", **tiny_tables_with(ALT_DATE_FORMAT_ENTRY)
    )
    assert (
        main(
            ["refresh", source_dir, str(tmp_path / "tables"), str(tmp_path / "out")],
            spark,
        )
        == 1
    )
    assert [file.name for file in (tmp_path / "out").iterdir()] == [
        "validation_issues.csv"
    ]


def test_run_command_passes_options_to_the_job(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "inputs", **TINY_TABLES)
    output_dir = str(tmp_path / "saved")
    main(
        [
            "run",
            "idle_funded_projects",
            input_dir,
            "--as-of",
            "2023-04-01",
            "--save",
            output_dir,
        ],
        spark,
    )
    idle_projects_df = spark.read.parquet(output_dir).select("project_id", "status")
    assert to_multiset(idle_projects_df) == to_multiset([("K4", "not_started")])
    with pytest.raises(SystemExit):
        main(["run", "timesheet_gaps", input_dir, "--as-of", "2023-04-01"], spark)
