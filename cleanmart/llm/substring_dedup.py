"""Deduplicate word sequences using relative Lempel-Ziv parsing.

A document's reference consists of all documents with smaller ids. It is stored as indexed blocks of
passages, and each segment of a document is parsed against the only block that can contain its
windows (see ``passages``). This finds the same matches as parsing against every block, in linear
time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cleanmart.llm import arrays
from cleanmart.llm.passages import (
    BUCKET_BYTES,
    SPANS_SCHEMA,
    Block,
    Tokens,
    mark_removed_tokens,
    with_duplicate_spans,
)
from cleanmart.llm.texts import Texts, Words, chunks, select_id_and_text


class ReferenceIndex:
    """Index of a block's windows, sorted by hash. Identical windows stay in document order."""

    def __init__(self, words: Words, hashes: np.ndarray, width: int):
        windows, _ = arrays.window_starts(words.bounds, width)
        self.ids = words.ids
        self.hashes = hashes
        self.width = width
        self.entries = windows[np.argsort(hashes[windows], kind="stable")]
        self.keys = hashes[self.entries]
        self.words_left = words.bounds[1:][
            arrays.run_indices(words.bounds)
        ] - np.arange(len(words.ids))

    def _agreement(self, cursors: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return the common prefix length, in words, of each position pair within its passages."""
        max_lengths = np.minimum(self.words_left[cursors], self.words_left[sources])
        offsets = arrays.concat_ranges(0, max_lengths)
        is_match = (
            self.ids[np.repeat(cursors, max_lengths) + offsets]
            == self.ids[np.repeat(sources, max_lengths) + offsets]
        )
        stops = np.where(is_match, np.repeat(max_lengths, max_lengths), offsets)
        return np.minimum.reduceat(stops, arrays.lengths_to_bounds(max_lengths)[:-1])

    def earliest_matches(self, cursors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the first occurrence of each cursor's window and extend the match maximally.

        Return the match positions and lengths. The length is zero when the first occurrence is at
        the cursor itself.
        """
        slots = np.searchsorted(self.keys, self.hashes[cursors])
        lengths = np.zeros(len(cursors), np.int64)
        pending = np.arange(len(cursors))
        while len(pending := pending[self.entries[slots[pending]] != cursors[pending]]):
            match_lengths = self._agreement(
                cursors[pending], self.entries[slots[pending]]
            )
            is_collision = match_lengths < self.width
            lengths[pending[~is_collision]] = match_lengths[~is_collision]
            pending = pending[is_collision]
            slots[pending] += 1
        return self.entries[slots], lengths


def long_factors(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily parse a block's passages in lockstep and return factors of at least ``width`` words.

    A word that does not start such a factor is a literal. A standard greedy parse would resume at
    the end of a factor and miss duplicates that span that boundary, so this one resumes at the
    first window that crosses it.
    """
    words = Words.of(block.texts)
    index = ReferenceIndex(
        words, arrays.window_hashes(arrays.mix_hash64(words.ids), width), width
    )
    word_doc_ids = block.doc_ids[arrays.run_indices(words.bounds)]
    passage_idx = np.arange(len(block.doc_ids))
    cursors = words.bounds[:-1]
    factors = []
    while len(cursors):
        sources, lengths = index.earliest_matches(cursors)
        is_duplicate = word_doc_ids[sources] < word_doc_ids[cursors]
        starts = cursors - words.bounds[passage_idx]
        factors.append(
            np.stack([passage_idx, starts, starts + lengths])[:, is_duplicate]
        )
        cursors = cursors + np.where(is_duplicate, lengths - width + 1, 1)
        is_active = cursors + width <= words.bounds[passage_idx + 1]
        passage_idx = passage_idx[is_active]
        cursors = cursors[is_active]
    return tuple(np.concatenate(factors, axis=1))


def _word_tokens(texts: Texts) -> Tokens:
    words = Words.of(texts)
    return Tokens(words.hashes(), words.starts, words.ends, words.bounds)


def _remove_duplicate_spans(batches):
    for chunk in chunks(batches):
        words = Words.of(Texts.of(chunk["text"]))
        is_removed, spans = mark_removed_tokens(chunk["repeats"], words.bounds)
        num_words = np.diff(words.bounds)
        num_removed = arrays.run_sums(is_removed, words.bounds)
        kept_words = words.vocabulary.take(words.ids[~is_removed])
        words_by_text = arrays.to_list_array(
            kept_words, arrays.lengths_to_bounds(num_words - num_removed)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": num_words,
                "n_removed": num_removed,
                "spans": spans,
                "kept_text": pc.binary_join(words_by_text, b" ").view(pa.string()),
            }
        )


def remove_repeated_words(
    documents: DataFrame, min_words: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove all sequences of ``min_words`` words that also occur in a document with a smaller id.

    The result is exact. Words are compared without normalization, ignoring the whitespace between
    them. Duplicates are detected in the original input, not in the text left after removal. Each
    task holds about ``bucket_bytes`` of the reference.

    Return one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal
    removed word ranges) and ``kept_text`` (the remaining words joined by single spaces).

    Null text has no words. Duplicates within a single document are kept. Rows with a null id keep
    all their words and are excluded from the reference. Rows with the same id are treated as one
    document and have the same ranges removed. Empty input produces an empty result.
    """
    annotated_df = with_duplicate_spans(
        select_id_and_text(documents),
        _word_tokens,
        long_factors,
        min_words,
        bucket_bytes,
    )
    schema = f"doc_id long, n_words long, n_removed long, spans {SPANS_SCHEMA}, kept_text string"
    return annotated_df.mapInArrow(_remove_duplicate_spans, schema)
