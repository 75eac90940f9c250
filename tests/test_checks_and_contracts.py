"""Test that data quality checks store failing rows and contracts block publishing invalid tables."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, to_number

from cleanmart.operators import checks
from cleanmart.operators.contracts import (
    Contract,
    ContractViolation,
    Field,
    publish_if_valid,
)
from cleanmart.operators.rows import literal_rows
from cleanmart.operators.suite import (
    Check,
    check_outcomes,
    read_failures,
    store_failures,
)
from cleanmart.plans.quality.accounting import (
    quarantine_rejected_timesheets,
    reconcile_models,
)
from cleanmart.plans.quality.constraints import (
    count_constraint_violations,
    contract_schema,
)
from cleanmart.plans.warehouse.audit import run_data_checks
from cleanmart.plans.warehouse.checklist import ALL_CHECKS, MART_CHECKS, SOURCE_CHECKS
from cleanmart.plans.warehouse.models import Star
from cleanmart.sources.store import Warehouse
from tests.made_up import TINY_TABLES
from tests.support import to_multiset, write_inputs

PRICES_CONTRACT = Contract(
    "Prices.",
    (Field("item", "string", "What is sold."), Field("price", "int")),
    key=["item"],
    not_null=["price"],
)


def test_source_checks_store_failures_and_clean_run_clears_them(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    outcomes_df = run_data_checks(
        spark, write_inputs(tmp_path / "dirty", **TINY_TABLES), warehouse_dir
    )
    for row in outcomes_df.collect():
        expected = {"hours_in_range": 3, "invalid_budget": 2}.get(row.check_name, 1)
        is_source_check = row.source_table in TINY_TABLES
        assert row.failures == (expected if is_source_check else 0)
        assert row.outcome == (row.severity if is_source_check else "pass")

    clean_tables = {name: rows[:1] for name, rows in TINY_TABLES.items()}
    run_data_checks(
        spark, write_inputs(tmp_path / "clean", **clean_tables), warehouse_dir
    )
    stored_outcomes_df = check_outcomes(
        read_failures(Warehouse(spark, warehouse_dir), ALL_CHECKS)
    )
    assert to_multiset(stored_outcomes_df.select("failures", "outcome")) == {
        (0, "pass"): 19
    }


@checks.RowCheck
def too_large(column):
    """Flag values greater than 5. Raises on non-numeric text."""
    return to_number(column, lit("9")) > 5


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_exception_in_one_check_does_not_stop_others(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    warehouse = Warehouse(spark)
    raising_check = Check(
        "too_large", "timesheets", "hours", too_large, {"column": "hours"}
    )
    clean_star = Star.read(
        spark,
        write_inputs(tmp_path / "clean", timesheets=TINY_TABLES["timesheets"][:1]),
    )
    store_failures(warehouse, [raising_check], clean_star)

    suite = [raising_check, *SOURCE_CHECKS]
    with pytest.raises(Exception, match="INVALID_FORMAT"):
        store_failures(
            warehouse,
            suite,
            Star.read(spark, write_inputs(tmp_path / "dirty", **TINY_TABLES)),
        )
    stored_failures = read_failures(warehouse, suite)
    assert tuple(stored_failures) == SOURCE_CHECKS
    assert check_outcomes(stored_failures).filter("failures > 0").count() == 16


def test_checks_require_valid_severity_and_unique_names(spark):
    check = Check("unique", "t", "id", checks.unique, {"column": "id"})
    with pytest.raises(ValueError, match="share a name"):
        store_failures(Warehouse(spark), [check, check], {"t": spark.range(1)})
    with pytest.raises(ValueError, match="severity"):
        Check("unique", "t", "id", checks.unique, severity="fatal")


def test_contract_violation_preserves_last_valid_version(spark):
    def try_publish(*rows):
        return publish_if_valid(
            table, literal_rows(spark, rows, "price int, item string"), PRICES_CONTRACT
        )

    table = Warehouse(spark).table("marts", "prices")
    assert try_publish((1, "tea")).published
    rejected = try_publish((1, "tea"), (2, "tea"), (3, None), (None, "jam"))
    assert rejected.violations == {"duplicate_key": 1, "null_key": 1, "null_value": 1}
    assert to_multiset(table.read()) == to_multiset([("tea", 1)])
    assert table.read().schema["item"].metadata == {"comment": "What is sold."}
    assert table.properties()["description"] == "Prices."


@pytest.mark.parametrize(
    "schema",
    ["item string", "item string, price long", "item string, price int, x int"],
)
def test_schema_mismatch_is_rejected_instead_of_coerced(spark, schema):
    with pytest.raises(ContractViolation):
        publish_if_valid(
            Warehouse(spark).table("a", "b"),
            literal_rows(spark, [], schema),
            PRICES_CONTRACT,
        )


def test_reports_schema_differences_between_inputs_and_models(spark, small_inputs):
    comparison_df = contract_schema(spark, small_inputs)
    assert comparison_df.count() == 24
    assert to_multiset(
        comparison_df.filter("verdict <> 'ok'").drop("model")
    ) == to_multiset(
        [
            ("projects", "budget", "decimal(12,2)", "string", "type_mismatch"),
            ("project_extracts", "budget", "decimal(12,2)", "string", "type_mismatch"),
            ("project_extracts", "extract_date", None, "date", "extra"),
            ("timesheets", "timesheet_id", "string", None, "missing"),
            ("timesheets", "date", "date", "string", "type_mismatch"),
            ("timesheets", "hours", "decimal(5,2)", "string", "type_mismatch"),
        ]
    )


def test_quarantined_and_valid_counts_sum_to_raw_count(spark, tmp_path):
    warehouse = Warehouse(spark)
    quarantine_rejected_timesheets(
        spark, write_inputs(tmp_path, **TINY_TABLES), warehouse.location
    )
    assert warehouse.read("intermediate", "int_timesheets_validated").count() == 4
    assert (
        warehouse.read("quarantine", "timesheets").count()
        == len(TINY_TABLES["timesheets"]) - 4
    )


@pytest.fixture
def damaged_star(spark, tmp_path):
    """Return a star schema with a missing project dimension row and doubled hours in one rollup."""
    star = Star.read(spark, write_inputs(tmp_path, **TINY_TABLES))
    star.share("fct_timesheets")
    doubled_df = star.agg_hours_per_project.withColumn(
        "total_hours", col("total_hours") * 2
    )
    star.use("agg_hours_per_project", doubled_df)
    star.use("dim_projects", star.dim_projects.filter("project_id <> 'K2'"))
    return star


def test_mart_checks_and_constraints_detect_missing_project(spark, damaged_star):
    outcomes_df = check_outcomes(
        store_failures(Warehouse(spark), MART_CHECKS, damaged_star)
    )
    failures = to_multiset(outcomes_df.select("column_name", "failures"))
    assert failures == {("project_id", 1): 2, ("employee_id", 0): 1}
    violations_df = count_constraint_violations(damaged_star).filter(
        "layer = 'marts' AND violations > 0"
    )
    assert {row.rule for row in violations_df.collect()} == {
        "project_fkey",
        "agg_fkey",
        "monthly_fkey",
    }


def test_control_totals_detect_doubled_hours(damaged_star):
    unbalanced_df = (
        reconcile_models(damaged_star)
        .filter("NOT balanced")
        .select("model", "total_hours")
    )
    assert dict(unbalanced_df.collect()) == {
        "agg_hours_per_project": Decimal(73),
        "rpt_project_economics": Decimal(65),
    }
