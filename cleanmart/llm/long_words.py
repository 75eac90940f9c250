"""Segmentation of rare words whose lattice is too large to collect into a single row.

For example, a line of a million dashes has no safe split point and ten million edges. Such words
get the same segmentation as in ``lattice``, but their edges are looked up on demand.
"""

from array import array
from collections.abc import Mapping
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from cleanmart.llm.lattice import UNKNOWN_PENALTY, piece_scores
from cleanmart.llm.vocabularies import PieceModel


def _viterbi_boundaries(
    word: str, scores: Mapping[str, float], max_piece_len: int, unknown_score: float
) -> list[int]:
    """Return the piece boundaries on the Viterbi path, breaking ties by longest last piece."""
    path_scores = array("d", [0])
    backpointers = array("q", [0])
    for end in range(1, len(word) + 1):
        best_score = path_scores[-1] + scores.get(word[end - 1], unknown_score)
        best_start = end - 1
        for start in reversed(range(max(end - max_piece_len, 0), end - 1)):
            score = scores.get(word[start:end])
            if score is not None and path_scores[start] + score >= best_score:
                best_score = path_scores[start] + score
                best_start = start
        path_scores.append(best_score)
        backpointers.append(best_start)
    boundaries = [len(word)]
    while boundaries[-1]:
        boundaries.append(backpointers[boundaries[-1]])
    return boundaries[::-1]


def _bpe_boundaries(word: str, pieces: Mapping[str, tuple[int, float]]) -> list[int]:
    """Return the piece boundaries after all BPE merges (highest score first, leftmost on ties)."""
    is_boundary = bytearray([1]) * (len(word) + 1)
    merge_heap = []

    def push_candidate(middle: int) -> None:
        if 0 < middle < len(word):
            start = is_boundary.rfind(1, 0, middle)
            end = is_boundary.find(1, middle + 1)
            if piece := pieces.get(word[start:end]):
                heappush(merge_heap, (-piece[1], start, middle, end))

    for middle in range(len(word)):
        push_candidate(middle)
    while merge_heap:
        _, start, middle, end = heappop(merge_heap)
        if is_boundary[start] and is_boundary[middle] and is_boundary[end]:
            is_boundary[middle] = 0
            push_candidate(start)
            push_candidate(end)
    return [position for position, is_set in enumerate(is_boundary) if is_set]


def segment_long_words(words: DataFrame, model: PieceModel, viterbi: bool) -> DataFrame:
    """Segment words like ``lattice.segment_words``, in roughly linear time for any word length."""
    scores = piece_scores(model)
    max_piece_len = max(map(len, scores))
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def encode_piece(piece: str) -> list[int]:
        entry = model.pieces.get(piece)
        return (
            [entry[0]] if entry else [model.byte_ids[byte] for byte in piece.encode()]
        )

    def segment(word: str) -> list[int]:
        if viterbi:
            bounds = _viterbi_boundaries(word, scores, max_piece_len, unknown_score)
        else:
            bounds = _bpe_boundaries(word, model.pieces)
        return [
            token
            for start, end in pairwise(bounds)
            for token in encode_piece(word[start:end])
        ]

    def segment_batches(batches):
        for batch in batches:
            ids = pa.array(
                map(segment, batch["word"].to_pylist()), pa.list_(pa.int32())
            )
            yield pa.record_batch({"word": batch["word"], "ids": ids})

    return words.mapInArrow(segment_batches, "word string, ids array<int>")
