"""Analytics on the staffing network, a bipartite employee-project graph weighted by hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, lit, split

from cleanmart.operators.graph import connected_components, weighted_pagerank
from cleanmart.operators.joins import lookup_join
from cleanmart.operators.similarity import find_overlapping_sets
from cleanmart.plans.warehouse.models import Star
from cleanmart.sources.scratch import materialize

# Minimum percentage of an employee's hours for an edge to a project to count as significant.
MIN_EDGE_SHARE_PERCENT = 20

CENTRALITY_ITERATIONS = 20


def _build_staffing_edges(star: Star) -> DataFrame:
    """Build employee (``a``) to project (``b``) edges. Nodes use ``type:id`` to avoid ID clashes."""
    return star.effort().select(
        concat(lit("employee:"), "employee_id").alias("a"),
        concat(lit("project:"), "project_id").alias("b"),
        col("hours").alias("weight"),
    )


def _member_columns() -> list[Column]:
    parts = split("node", ":", 2)
    return [parts[0].alias("member_type"), parts[1].alias("member_id")]


def project_staff_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find project pairs that share at least two employees, with their Jaccard similarity."""
    pairs = find_overlapping_sets(
        Star.read(spark, input_dir).effort(), "project_id", "employee_id"
    )
    return pairs.toDF("project_a", "project_b", "shared_employees", "jaccard")


def staffing_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find independent staffing groups as connected components over the significant edges."""
    edges = materialize(_build_staffing_edges(Star.read(spark, input_dir)))
    workloads = edges.groupBy("a").agg(F.sum("weight").alias("workload"))
    is_significant = col("weight") * 100 >= col("workload") * MIN_EDGE_SHARE_PERCENT
    significant_edges = (
        lookup_join(edges, workloads, "a").filter(is_significant).select("a", "b")
    )
    # Add self-loops so that each isolated node forms its own component.
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    self_loops = nodes.select("node", "node")

    components = connected_components(significant_edges.union(self_loops))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    group_members = lookup_join(components, groups, "component")
    return group_members.select(*_member_columns(), "group_id", "group_size")


def staffing_centrality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the centrality of each employee and project using weighted PageRank."""
    scores = weighted_pagerank(
        _build_staffing_edges(Star.read(spark, input_dir)), CENTRALITY_ITERATIONS
    )
    return scores.select(*_member_columns(), "score")
