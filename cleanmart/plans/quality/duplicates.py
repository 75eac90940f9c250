"""Duplicate detection for timesheet entries and employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull

from cleanmart.functions.text import plain_name
from cleanmart.operators.cleanse import aggregate_by_key, with_parsed
from cleanmart.operators.graph import connected_components
from cleanmart.operators.joins import lookup_join
from cleanmart.operators.similarity import find_one_edit_edges
from cleanmart.plans.warehouse.models import deduplicate_by_id
from cleanmart.plans.warehouse.rules import (
    ENTRY_KEY,
    nullify_out_of_range_hours,
    parse_hours,
    timesheet_id,
    filter_valid_entries,
)
from cleanmart.sources.inputs import read_input
from cleanmart.sources.scratch import materialize


def dedup_after_parsing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate, then deduplicate by employee, project and parsed date, keeping the minimum hours.

    Unlike in staging, the key is always unique and an invalid row never displaces a valid one.
    """
    return (
        filter_valid_entries(read_input(spark, input_dir, "timesheets"))
        .groupBy("employee_id", "project_id", "work_date")
        .agg(
            F.min("work_hours").alias("hours"),
            count("*").alias("copies"),
            count_distinct("date").alias("spellings"),
        )
        .withColumnRenamed("work_date", "date")
        .select(timesheet_id(), "*")
    )


def conflicting_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find raw keys with conflicting hours, and flag where deduplication loses a valid entry."""
    raw = read_input(spark, input_dir, "timesheets")
    variants = with_parsed(
        raw.groupBy(*raw.columns).count(), {"value": parse_hours("hours")}
    )
    valid_hours = nullify_out_of_range_hours(col("value"))
    key_stats = aggregate_by_key(
        variants,
        ENTRY_KEY,
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
        F.min("hours").alias("kept_hours"),
        F.min(valid_hours).alias("min_valid_hours"),
        F.max(valid_hours).alias("max_valid_hours"),
    )
    valid_entry_lost = nullify_out_of_range_hours(
        parse_hours("kept_hours")
    ).isNull() & isnotnull("min_valid_hours")
    return key_stats.filter(col("variants") > 1).withColumn(
        "valid_entry_lost", valid_entry_lost
    )


def duplicate_employee_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster likely duplicate employees by transitively linking names within edit distance 1."""
    employees = (
        deduplicate_by_id(read_input(spark, input_dir, "employees"), "employee_id")
        .select("employee_id", "name", plain_name("name").alias("plain"))
        .filter(col("plain") != "")
    )
    # Employees with the same normalized name form one node, identified by their minimum id.
    node_aggs = F.min("employee_id").alias("node"), count("*").alias("ids")
    nodes = materialize(employees.groupBy("plain").agg(*node_aggs))
    components = connected_components(find_one_edit_edges(nodes, "node", "plain"))
    clustered = materialize(
        nodes.join(components, "node", "left")
        .filter(isnotnull("component") | (col("ids") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = clustered.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("ids").alias("cluster_size")
    )
    members = lookup_join(
        employees, clustered.select("plain", "component"), "plain", "inner"
    )
    return lookup_join(members, clusters, "component").drop("plain", "component")
