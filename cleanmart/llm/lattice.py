"""Subword segmentation on a lattice that is built and decoded in Spark SQL.

Each word's substrings, up to a maximum length, are joined to the piece table. The matches are the
lattice edges. They are grouped by word, and a single higher-order aggregate computes the piece
boundaries, either with the Viterbi algorithm or by replaying a BPE model's merges.
"""

from collections.abc import Mapping
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from cleanmart.llm.vocabularies import PieceModel

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


def piece_scores(model: PieceModel) -> dict[str, float]:
    """Return each piece's log-probability. BPE models only have ranks, so they use Zipf's law."""
    if model.is_bpe:
        return {
            text: -log(piece_id + 1) for text, (piece_id, _) in model.pieces.items()
        }
    return {text: score for text, (_, score) in model.pieces.items()}


def _find_critical_merges(
    piece: str, ranks: Mapping[str, int]
) -> tuple[list[tuple[int, int]], int]:
    """Run BPE on a piece's characters. Return its critical merges and the last boundary removed.

    Critical merges, given as (rank, offset), determine when the piece forms: they are the merges
    that no lower-priority merge follows. A single character or an unreachable piece has none.
    """
    boundaries, critical_merges, last_removed = list(range(len(piece) + 1)), [], 0
    while len(boundaries) > 2:
        pairs = (
            (piece[start:end], start)
            for start, end in zip(boundaries, boundaries[2:], strict=False)
        )
        merge = min(
            ((ranks[text], start) for text, start in pairs if text in ranks),
            default=None,
        )
        if merge is None:
            return [], 0
        last_removed = boundaries.pop(boundaries.index(merge[1]) + 1)
        critical_merges = [*(prev for prev in critical_merges if prev >= merge), merge]
    return critical_merges, last_removed


def _merge_schedule(model: PieceModel) -> dict[str, pa.Array]:
    """Compute when BPE forms each piece, so that one pass over the edges can replay the merges.

    As long as both of its ends are boundaries, a piece forms in any word exactly as it does in
    isolation. Its timing is set by its lowest-priority merge, which has a ``rank`` and an
    ``offset`` within the piece. ``turn`` breaks ties between pieces that depend on the same merge.
    ``middle`` is the last boundary removed.
    """
    scores = sorted({score for _, score in model.pieces.values()}, reverse=True)
    rank_by_score = {score: rank for rank, score in enumerate(scores)}
    ranks = {text: rank_by_score[score] for text, (_, score) in model.pieces.items()}
    rows = []
    for piece in model.pieces:
        critical_merges, middle = _find_critical_merges(piece, ranks)
        (rank, offset), *remaining = critical_merges or [(0, 0)]
        rows.append(
            (rank, offset, tuple((r, pos - offset) for r, pos in remaining), middle)
        )
    rank, offset, tiebreak_keys, middle = zip(*rows, strict=True)
    order_by_key = {key: order for order, key in enumerate(sorted(set(tiebreak_keys)))}
    columns = {
        "rank": rank,
        "offset": offset,
        "turn": map(order_by_key.get, tiebreak_keys),
        "middle": middle,
    }
    return {name: pa.array(values, pa.int32()) for name, values in columns.items()}


def _piece_table(
    words_df: DataFrame, model: PieceModel, columns: Mapping[str, pa.Array]
) -> DataFrame:
    """Build a broadcast lookup from ``piece`` to ``columns``. The model file bounds its size."""
    pieces = pa.table({"piece": list(model.pieces), **columns})
    return broadcast(words_df.sparkSession.createDataFrame(pieces))


def _span_text() -> Column:
    return substring("word", col("start") + 1, col("end") - col("start"))


def _candidate_pieces(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Emit every substring up to the maximum piece length as a candidate ``piece``."""
    length = F.length("word")
    max_end = least(length, col("start") + max(map(len, model.pieces)))
    return (
        words_df.withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn("end", explode(sequence(col("start") + 1, max_end)))
        .withColumn("piece", _span_text())
    )


def _viterbi_boundaries(edges: Column) -> Column:
    """Find the best path to each position from edges sorted by end position, then backtrack."""

    def relax_edge(best: Column, edge: Column) -> Column:
        score = best[edge["start"]]["score"] + edge["score"]
        candidate = struct(score.alias("score"), edge["start"].alias("start"))
        updated = concat(F.slice(best, 1, edge["end"]), array(candidate))
        return when(get(best, edge["end"])["score"] >= score, best).otherwise(updated)

    def backtrack(best: Column) -> Column:
        def prepend_boundary(boundaries: Column, position: Column) -> Column:
            extended = concat(array(best[position]["start"]), boundaries)
            return when(boundaries[0] == position, extended).otherwise(boundaries)

        end = size(best) - 1
        return aggregate(sequence(end, lit(1)), array(end), prepend_boundary)

    initial_state = struct(lit(0.0).alias("score"), lit(0).alias("start"))
    return aggregate(edges, array(initial_state), relax_edge, backtrack)


def _bpe_boundaries(edges: Column) -> Column:
    """Apply edges in merge order, removing each ``middle`` if both ends are still boundaries."""

    def apply_merge(boundaries: Column, edge: Column) -> Column:
        position = array_position(boundaries, edge["start"]).cast("int")
        can_merge = get(boundaries, position + 1) == edge["end"]
        return when(can_merge, array_remove(boundaries, edge["middle"])).otherwise(
            boundaries
        )

    return aggregate(edges, sequence(lit(0), F.length("word")), apply_merge)


def _lookup_piece_ids(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Look up the ids of the pieces between ``cuts``, with byte fallback for unknown characters."""
    piece_ids = pa.array(
        [piece_id for piece_id, _ in model.pieces.values()], pa.int32()
    )
    byte_fallback = transform(
        regexp_extract_all(F.hex("piece"), lit("(..)")),
        lambda byte: lit(model.byte_ids)[conv(byte, 16, 10).cast("int")],
    )
    ids = when(isnotnull("id"), array("id")).otherwise(byte_fallback).alias("ids")
    boundaries = col("cuts")
    position = col("place")
    return (
        words_df.withColumn("place", explode(sequence(lit(1), size(boundaries) - 1)))
        .withColumns({"start": boundaries[position - 1], "end": boundaries[position]})
        .withColumn("piece", _span_text())
        .join(_piece_table(words_df, model, {"id": piece_ids}), "piece", "left")
        .groupBy("word")
        .agg(
            flatten(sort_array(collect_list(struct(position, ids)))["ids"]).alias("ids")
        )
    )


def segment_words(words_df: DataFrame, model: PieceModel, viterbi: bool) -> DataFrame:
    """Segment each ``word`` into token ``ids``. Words must be distinct and non-empty.

    If ``viterbi`` is true, use the path with the highest total score; otherwise apply the BPE
    merges. If ``words_df`` is partitioned by word, no edges are shuffled.
    """
    start, end = col("start"), col("end")
    if viterbi:
        scores = list(piece_scores(model).values())
        columns = {"score": pa.array(scores)}
        find_boundaries = _viterbi_boundaries
        score = coalesce("score", lit(min(scores) - UNKNOWN_PENALTY))
        edge = struct(end, start, score.alias("score"))
        is_edge = isnotnull("score") | (end == start + 1)
    else:
        columns = _merge_schedule(model)
        find_boundaries = _bpe_boundaries
        middle = (start + col("middle")).alias("middle")
        edge = struct("rank", start + col("offset"), "turn", start, end, middle)
        is_edge = col("middle") > 0

    lattices_df = (
        _candidate_pieces(words_df, model)
        .join(_piece_table(words_df, model, columns), "piece", "left")
        # Keep the row for each word's first character, so words without edges are not dropped.
        .filter(is_edge | (end == 1))
        .groupBy("word")
        .agg(sort_array(collect_list(when(is_edge, edge))).alias("edges"))
    )
    return _lookup_piece_ids(
        lattices_df.select("word", find_boundaries(col("edges")).alias("cuts")), model
    )
