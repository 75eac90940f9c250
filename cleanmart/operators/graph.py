"""Connected components and PageRank over edge tables."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cleanmart.operators.joins import lookup_join, star_enrich
from cleanmart.operators.rows import project_rename
from cleanmart.sources.scratch import materialize

# A node with more edges than this is a hub, and its adjacency list is sharded across rows.
EDGES_PER_SHARD = 50_000

# Approximate maximum number of edges that a task contracts at a time.
EDGES_PER_BATCH = 200_000


def _contract_within_partitions(
    edges: DataFrame, seed: int, limit: int, final: bool
) -> DataFrame:
    """Find local connected components in each partition, mapping each ``node`` to a ``root``."""

    # Nested so that it is serialized by value and executors need only NumPy and PyArrow.
    def contract_partition(batches):
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= limit:
                yield find_roots(pa.Table.from_batches(buffer))
                buffer, num_edges = [], 0
        if buffer:
            yield find_roots(pa.Table.from_batches(buffer))

    def find_roots(table):
        endpoints = pa.concat_arrays(
            [*table["a"].chunks, *table["b"].chunks]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()

        # Index the nodes by priority so that the lowest index in a component is its root.
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[codes] = np.concatenate([table["a_priority"], table["b_priority"]])
        by_priority = np.argsort(priority)
        nodes = endpoints.dictionary.take(by_priority)
        a, b = np.argsort(by_priority)[codes].reshape(2, -1)

        # Link each root to its lowest neighbor and compress paths until no edge spans two trees.
        root = np.arange(len(nodes))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            spans_trees = root[a] != root[b]
            a, b = root[a[spans_trees]], root[b[spans_trees]]
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    node_type = edges.schema["a"].dataType.simpleString()
    edges = edges.withColumns(
        {f"{end}_priority": xxhash64(end, lit(seed)) for end in "ab"}
    )
    edges = edges.withColumn("_home", greatest("a_priority", "b_priority"))
    partitioned = edges.coalesce(1) if final else edges.hint("rebalance", "_home")
    return partitioned.sortWithinPartitions("_home").mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component`` (a member's ID).

    The graph is contracted level by level. Edges are partitioned by the endpoint with the higher
    random priority and rebalanced to bound partition size. Each task replaces its edges with star
    graphs, and nodes shared between tasks link those stars into the next, smaller graph. Each
    level is expected to remove a constant fraction of the nodes, so the number of levels is
    logarithmic even for long chains. The final level has at most ``edges_per_batch`` edges.
    """
    levels = []
    edges = materialize(edges.select("a", "b"))
    for level in count():
        is_final = edges.count() <= edges_per_batch
        stars = materialize(
            _contract_within_partitions(edges, level, edges_per_batch, is_final)
        )
        if is_final:
            break
        labels = stars.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(labels)
        # A node occurs at most once per task in ``stars``, so this join has no hot key.
        edges = materialize(
            stars.join(labels, "node")
            .filter(col("root") != col("component"))
            .select(col("root").alias("a"), col("component").alias("b"))
            .distinct()
        )

    components = stars.toDF("node", "component")
    for labels in reversed(levels):
        merged = materialize(components).toDF("component", "_merged")
        components = lookup_join(labels, merged, "component").select(
            "node", coalesce("_merged", "component").alias("component")
        )
    return components


def _build_adjacency(
    edges: DataFrame, ties_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Assign node IDs and build adjacency lists in shards of about ``ties_per_shard`` edges."""
    edges = materialize(edges.select("a", "b", col("weight").cast("double")))
    bidirectional = edges.union(edges.select("b", "a", "weight")).toDF(
        "node", "neighbor", "weight"
    )
    nodes = materialize(
        bidirectional.groupBy("node")
        .agg(
            F.sum("weight").alias("strength"),
            ceil(F.count("*") / ties_per_shard).alias("shards"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    neighbors = project_rename(
        nodes, neighbor="node", target="id", target_shards="shards"
    )
    edge = struct(
        "target", "target_shards", (col("weight") / col("strength")).alias("share")
    )
    shards = (
        star_enrich(bidirectional, {"node": nodes, "neighbor": neighbors})
        .groupBy("id", pmod(xxhash64("neighbor"), "shards").alias("shard"))
        .agg(collect_list(edge).alias("ties"))
    )
    return nodes, materialize(shards)


def weighted_pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    checkpoint_every: int = 7,
    ties_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` of the undirected edges ``(a, b, weight)``.

    To avoid skew, a hub's edges are split into shards and its score is replicated to each shard.
    An iteration takes one shuffle, or two if the graph has hubs. Scores sum to 1.
    """
    nodes, shards = _build_adjacency(edges, ties_per_shard)
    num_nodes, has_hubs = nodes.agg(F.count("*"), F.max("shards") > 1).first()
    shard_ids = explode(sequence(lit(0), col("shards") - 1))
    initial_score = 1 / max(num_nodes, 1)
    next_score = (1 - damping) * initial_score + damping * F.sum(
        col("score") * col("share")
    )

    scores = nodes.select("id", "shards", lit(initial_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % checkpoint_every == 0:
            scores = materialize(scores)
        shard_scores = scores.withColumn("shard", shard_ids) if has_hubs else scores
        scores = (
            shards.join(shard_scores, ["id", "shard"] if has_hubs else "id")
            .select("score", inline("ties"))
            .groupBy(col("target").alias("id"))
            .agg(F.max("target_shards").alias("shards"), next_score.alias("score"))
        )
    return scores.join(nodes, "id").select("node", "score")
