"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would not fit in one task, and its upper bitmaps would be
saturated. Spark therefore deduplicates identical sets and groups the rest into *blocks*, such that
any two similar sets share at least one block (see ``shingles.part_keys``). Blocks are split into
*tiles* of bounded size. Each tile is one signature tree, and a task traverses it against itself or
against another tree from the same block. Every match comes from this traversal, which compares the
actual shingles.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cleanmart.llm import arrays, shingles
from cleanmart.llm.signature_tree import Traversal, build_tree, build_leaves
from cleanmart.llm.staging import broadcast_if_small, stage
from cleanmart.llm.texts import chunks, select_id_and_text
from cleanmart.operators.graph import connected_components
from cleanmart.operators.joins import join_group_summary
from cleanmart.session import get_shuffle_partitions

MAX_COMMON_CELLS = 1 << 20

# Minimum document frequency within a chunk for a shingle to count towards being common.
_COMMON_IN_CHUNK = 3
# Fixed per-set weight added to the shingle count when sizing tiles. Bounds the bitmaps per task.
_SET_OVERHEAD = 100


def _find_common_cells(documents_df: DataFrame, width: int) -> np.ndarray:
    """Find the hash cells of boilerplate shingles. They affect key selection, never the result."""

    def count_cells(batches):
        for chunk in chunks(batches):
            hashes = np.sort(shingles.hashed_sets(chunk["text"], width)[0])
            runs = arrays.equal_run_bounds(hashes)
            is_frequent = np.diff(runs) >= _COMMON_IN_CHUNK
            cells = shingles.hashes_to_cells(hashes[runs[:-1][is_frequent]])
            yield pa.record_batch({"cell": cells, "count": np.diff(runs)[is_frequent]})

    counts_df = documents_df.select("text").mapInArrow(
        count_cells, "cell int, count long"
    )
    counts_df = stage(counts_df.groupBy("cell").agg(F.sum("count").alias("count")))
    total = counts_df.agg(F.sum("count")).first()[0] or 0
    common_df = counts_df.filter(col("count") > total // MAX_COMMON_CELLS)
    return common_df.select("cell").toArrow()["cell"].to_numpy()


def _compute_signatures(batches, width: int, threshold: Fraction, common_cells):
    is_common = np.zeros(1 << shingles.CELL_BITS, bool)
    is_common[common_cells.value] = True
    for chunk in chunks(batches):
        hashes, bounds = shingles.hashed_sets(chunk["text"], width)
        sets = np.split(hashes, bounds[1:-1])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(bounds),
                "digest": [
                    hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets
                ],
                "keys": arrays.to_list_array(
                    *shingles.part_keys(hashes, bounds, is_common, threshold)
                ),
            }
        )


def _find_similar_pairs(
    tiles: pa.Table, width: int, threshold: Fraction, spanning: bool
) -> pa.Table:
    """Find similar pairs of sets within one tile or between two tiles."""
    leaves = build_leaves(*shingles.exact_sets(tiles["text"], width), threshold)
    tile_by_row = tiles["tile"].to_pylist()
    tile_ids = sorted({tiles["low"][0].as_py(), tiles["high"][0].as_py()})
    sides = [
        [leaf for leaf in leaves if tile_by_row[leaf.member] == tile]
        for tile in tile_ids
    ]
    traversal = Traversal(threshold, spanning)
    traverse = traversal.within if len(tile_ids) == 1 else traversal.between
    edges = np.fromiter(
        traverse(*map(build_tree, sides)) if all(sides) else (), "i8, i8, f8"
    )
    a, b = np.sort(
        tiles["doc_id"].to_numpy()[np.stack([edges["f0"], edges["f1"]])], axis=0
    )
    return pa.table({"a": a, "b": b, "similarity": edges["f2"].copy()})


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the similarity join. Create one with ``JaccardJoin.of``.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles``, and ``class_id``, the
    smallest id with an identical shingle set. ``blocks`` lists the equivalence classes that may
    have a match, and ``texts`` holds their texts.
    """

    members: DataFrame
    blocks: DataFrame
    texts: DataFrame
    width: int
    threshold: Fraction
    tile_shingles: int

    @classmethod
    def of(
        cls,
        documents_df: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_shingles: int = 200_000,
    ) -> "JaccardJoin":
        """Prepare a join on ``width``-word shingles with a minimum similarity of ``threshold``.

        The threshold is treated as an exact decimal. A null text, or one without words, has an
        empty shingle set and matches nothing. A row with a null id matches nothing and has a null
        class. Rows that share an id are treated as one document with the union of their matches.
        Empty input yields empty results.
        """
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold over 0 and at most 1."
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        documents_df = select_id_and_text(documents_df)
        common_cells = documents_df.sparkSession.sparkContext.broadcast(
            _find_common_cells(documents_df, width)
        )
        signature_fn = partial(
            _compute_signatures,
            width=width,
            threshold=exact_threshold,
            common_cells=common_cells,
        )
        signatures_df = stage(
            documents_df.mapInArrow(
                signature_fn,
                "doc_id long, n_shingles long, digest binary, keys array<long>",
            )
        )
        members_df = stage(_assign_equivalence_classes(signatures_df))
        blocks_df = stage(_assign_blocks(signatures_df, members_df))
        candidate_ids_df = broadcast_if_small(blocks_df.select("doc_id"))
        texts_df = stage(
            documents_df.join(candidate_ids_df, "doc_id", "left_semi").distinct()
        )
        return cls(
            members_df, blocks_df, texts_df, width, exact_threshold, tile_shingles
        )

    def _tile_count(self, condition: Column) -> Column:
        weight = F.sum(when(condition, col("n_shingles") + _SET_OVERHEAD).otherwise(0))
        return ceil(weight / self.tile_shingles)

    def _tiled(self, blocks_df: DataFrame) -> DataFrame:
        """Hash each set to a ``tile``. Sets not ``settled`` go in the first ``open_tiles``."""
        is_settled = col("settled")
        sizes_df = blocks_df.groupBy("block").agg(
            count("*").alias("sets"),
            self._tile_count(~is_settled).alias("open_tiles"),
            self._tile_count(is_settled).alias("settled_tiles"),
        )
        row_hash = xxhash64("block", "doc_id")
        tile = when(is_settled, col("open_tiles") + pmod(row_hash, "settled_tiles"))
        return join_group_summary(
            blocks_df,
            sizes_df.filter(col("open_tiles") > 0),
            "block",
            "sets",
            ["doc_id"],
        ).withColumn("tile", tile.otherwise(pmod(row_hash, "open_tiles")))

    def _links(
        self, tiled_df: DataFrame, partner_tiles: Column, spanning: bool
    ) -> DataFrame:
        """Find similar pairs by comparing each tile with its ``partner_tiles``."""
        width, threshold = self.width, self.threshold
        group_keys = ("block", "low", "high")
        return (
            tiled_df.select(
                "block", "doc_id", "tile", explode(partner_tiles).alias("partner")
            )
            .withColumns(
                {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
            )
            .join(self.texts, "doc_id")
            .repartition(get_shuffle_partitions(tiled_df.sparkSession), *group_keys)
            .groupBy(*group_keys)
            .applyInArrow(
                lambda tiles: _find_similar_pairs(tiles, width, threshold, spanning),
                "a long, b long, similarity double",
            )
            .filter(col("a") != col("b"))
        )

    def _open_links(self, blocks_df: DataFrame, spanning: bool) -> DataFrame:
        """Compare all tile pairs within each block, skipping those where both are ``settled``."""
        n_partners = col("open_tiles") + when(col("settled"), 0).otherwise(
            col("settled_tiles")
        )
        return self._links(
            self._tiled(blocks_df), sequence(lit(0), n_partners - 1), spanning
        )

    def pairs(self) -> DataFrame:
        """Return all similar class pairs as ``a``, ``b`` and ``similarity``, with ``a < b``."""
        blocks_df = self.blocks.withColumn("settled", lit(False))
        return self._open_links(blocks_df, spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id).

        The first pass compares sets within each tile, which connects most of a large cluster of
        near-duplicates in linear time. The second pass compares across tiles, but only for sets
        still outside their block's largest component, since edges inside it would be redundant.
        """
        tiled_df = stage(self._tiled(self.blocks.withColumn("settled", lit(False))))
        # Replicate the set whose id is the block id to all of the block's tiles to connect them.
        all_tiles = sequence(lit(0), col("open_tiles") - 1)
        tile_ids = when(col("doc_id") == col("block"), all_tiles).otherwise(
            array("tile")
        )
        edges_df = self._links(
            tiled_df.withColumn("tile", explode(tile_ids)), array("tile"), True
        )
        labels_df = _label_components(edges_df)

        multi_tile_df = tiled_df.filter(col("open_tiles") > 1).select(
            *self.blocks.columns
        )
        if not multi_tile_df.isEmpty():
            new_edges_df = self._open_links(
                _mark_largest_component(multi_tile_df, labels_df), spanning=True
            )
            labels_df = _label_components(
                new_edges_df.select("a", "b").union(labels_df)
            )

        sizes_df = self.members.groupBy("class_id").count()
        labeled_df = stage(
            labels_df.withColumnRenamed("doc_id", "class_id").join(sizes_df, "class_id")
        )
        return join_group_summary(
            self.members, labeled_df, "class_id", "count", ["doc_id"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "class_id").alias("component_id"),
        )


def _assign_equivalence_classes(signatures_df: DataFrame) -> DataFrame:
    signatures_df = signatures_df.drop("keys")
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    classes_df = signatures_df.filter(is_matchable).groupBy("digest")
    classes_df = classes_df.agg(
        F.min("doc_id").alias("class_id"), count("*").alias("copies")
    )
    members_df = join_group_summary(
        signatures_df.filter(is_matchable), classes_df, "digest", "copies", ["doc_id"]
    )
    singletons_df = signatures_df.filter(~is_matchable).select(
        "doc_id", "n_shingles", "doc_id"
    )
    return members_df.select("doc_id", "n_shingles", "class_id").union(singletons_df)


def _assign_blocks(signatures_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Group classes that share a blocking key, using their smallest id as the block id.

    Near-duplicates share most of their keys, so this choice of id merges them into very few blocks.
    """
    classes_df = members_df.filter(col("doc_id") == col("class_id")).select("doc_id")
    keyed_df = signatures_df.join(
        broadcast_if_small(classes_df), "doc_id", "left_semi"
    ).select("doc_id", "n_shingles", explode("keys").alias("key"))
    shared_keys_df = stage(
        keyed_df.groupBy("key")
        .agg(F.min("doc_id").alias("block"), count("*").alias("sets"))
        .filter(col("sets") > 1)
    )
    candidates_df = join_group_summary(
        keyed_df, shared_keys_df, "key", "sets", ["doc_id"]
    )
    return candidates_df.groupBy("block", "doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )


def _label_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the graph with its component's smallest id, as ``component_id``."""
    components_df = stage(connected_components(edges_df.select("a", "b")))
    summary_df = components_df.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("nodes")
    )
    labels_df = join_group_summary(
        components_df, summary_df, "component", "nodes", ["node"]
    )
    return stage(labels_df.select(col("node").alias("doc_id"), "component_id"))


def _mark_largest_component(blocks_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Mark the sets in each block's largest component as ``settled``."""
    labeled_df = blocks_df.join(labels_df, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    largest_id = F.max(struct("count", "component_id"))["component_id"]
    summary_df = labeled_df.groupBy("block", "component_id").count().groupBy("block")
    summary_df = summary_df.agg(
        largest_id.alias("largest"), F.sum("count").alias("sets")
    )
    joined_df = join_group_summary(labeled_df, summary_df, "block", "sets", ["doc_id"])
    in_largest = col("component_id") == col("largest")
    return stage(joined_df.select(*blocks_df.columns, in_largest.alias("settled")))


def drop_near_duplicates(
    documents_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full rows with the smallest id in each component, and all rows with a null id."""
    components_df = JaccardJoin.of(documents_df, width, threshold).components()
    duplicates_df = stage(
        components_df.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return documents_df.join(
        broadcast_if_small(duplicates_df),
        documents_df["doc_id"] == duplicates_df["doc_id"],
        "anti",
    )
