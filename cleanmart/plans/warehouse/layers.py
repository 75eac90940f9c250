"""Persistent catalog views for all five warehouse layers, named ``PREFIX_LAYER.NAME``.

The prefix is stored in the warehouse, and each later publish repoints the table's view at the new
data. With a metastore the views outlive the application; without one, ``attach`` recreates them.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cleanmart.operators.rows import literal_rows, table_counts
from cleanmart.operators.suite import AUDIT_LAYER
from cleanmart.plans.warehouse.build import BUILT, VIEWS
from cleanmart.plans.warehouse.catalog import INTERMEDIATE, MARTS, MODELS, RAW, STAGING
from cleanmart.plans.warehouse.checklist import ALL_CHECKS
from cleanmart.plans.warehouse.landing import raw_tables
from cleanmart.plans.warehouse.rules import (
    MAX_HOURS,
    parse_budget,
    timesheet_id,
    typed_values,
)
from cleanmart.sources.inputs import SOURCE_COLUMNS
from cleanmart.sources.metastore import View, expression_to_sql
from cleanmart.sources.store import Table, Warehouse


def _view(prefix: str, layer: str, name: str) -> View:
    return View(f"{prefix}_{layer}", name)


def _build_dedup_query(prefix: str, source: str) -> str:
    key, *value_cols = SOURCE_COLUMNS[source]
    min_row = (
        "min(struct("
        + ", ".join(f"isnull({name}), {name}" for name in value_cols)
        + "))"
    )
    return f"""
        SELECT {key}, {", ".join(f"{min_row}.{name} AS {name}" for name in value_cols)}
        FROM {_view(prefix, RAW, source)}
        WHERE {key} IS NOT NULL
        GROUP BY {key}
    """


def _staging_queries(prefix: str, raw: Mapping[str, DataFrame]) -> dict[str, str]:
    """Build the staging models' SQL over the raw views, reusing the models' column expressions."""
    budget_sql = expression_to_sql(raw["projects"], parse_budget("budget"))
    entries = raw["timesheets"]
    parsed = typed_values(raw["timesheets"])
    return {
        "stg_employees": _build_dedup_query(prefix, "employees"),
        "stg_projects": f"""
            SELECT project_id, project_name, {budget_sql} AS budget
            FROM ({_build_dedup_query(prefix, "projects")})
        """,
        "stg_timesheets": f"""
            WITH survivors AS (
                SELECT employee_id, project_id, date, min(hours) AS hours
                FROM {_view(prefix, RAW, "timesheets")}
                WHERE employee_id IS NOT NULL
                GROUP BY employee_id, project_id, date
            ), typed AS (
                SELECT employee_id, project_id,
                    {expression_to_sql(entries, parsed["date"])} AS date,
                    {expression_to_sql(entries, parsed["hours"])} AS hours
                FROM survivors
            )
            SELECT {expression_to_sql(entries.withColumns(parsed), timesheet_id())} AS timesheet_id, *
            FROM typed
            WHERE date IS NOT NULL AND hours > 0 AND hours <= {MAX_HOURS}
        """,
    }


def _stored_tables(warehouse: Warehouse) -> list[Table]:
    layers = map(warehouse.published, (RAW, INTERMEDIATE, MARTS, AUDIT_LAYER))
    tables = [table for layer in layers for table in layer.values()]
    return [
        table for table in tables if table.views and not table.manifest().partition_by
    ]


def list_relations(warehouse: Warehouse) -> list[View]:
    """List the catalog views of an attached warehouse."""
    staging_views = [_view(warehouse.prefixes[-1], STAGING, name) for name in VIEWS]
    return [*staging_views, *(table.views[-1] for table in _stored_tables(warehouse))]


def attach(
    spark: SparkSession, warehouse_dir: str, prefix: str | None = None
) -> Warehouse:
    """Register every published table and the three staging views in the session's catalog.

    If ``prefix`` is omitted, use the stored prefixes, or else derive one from the warehouse path.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = raw_tables(warehouse)
    default_prefix = (
        "warehouse_" + hashlib.sha256(warehouse.location.encode()).hexdigest()[:8]
    )
    if prefix or not warehouse.prefixes:
        warehouse.use_catalog(prefix or default_prefix)
    for table in _stored_tables(warehouse):
        table.point_views(table.manifest())
    for catalog_prefix in warehouse.prefixes:
        for name, query in _staging_queries(catalog_prefix, raw).items():
            contract = MODELS[name].contract
            columns = {field.name: field.description for field in contract.fields}
            _view(catalog_prefix, STAGING, name).define(
                spark, query, contract.description, columns
            )
    return warehouse


def layer_catalog(
    spark: SparkSession, warehouse_dir: str, statuses: Mapping[str, str]
) -> DataFrame:
    """List each relation with its SQL name and row count, computed eagerly in a new session.

    ``statuses`` come from the last build. Models that it did not publish have a null row count.
    """
    session = spark.newSession()
    prefix = attach(session, warehouse_dir).prefixes[-1]
    relations = [
        *((RAW, name, name) for name in SOURCE_COLUMNS),
        *((model.layer, name, name) for name, model in MODELS.items()),
        *((AUDIT_LAYER, f"{c.name}:{c.table}.{c.column}", c.id) for c in ALL_CHECKS),
    ]
    metadata = [
        (
            layer,
            name,
            "view" if layer == STAGING else "table",
            str(_view(prefix, layer, view_name)),
        )
        for layer, name, view_name in relations
    ]
    readable = [
        sql_name
        for _, name, _, sql_name in metadata
        if statuses.get(name, BUILT) == BUILT
    ]
    counts = dict(
        table_counts({name: session.table(name) for name in readable}).collect()
    )
    return literal_rows(
        spark,
        [(*relation, counts.get(relation[-1])) for relation in metadata],
        "layer string, name string, materialized string, sql_name string, row_count bigint",
    )
