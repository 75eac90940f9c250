"""Hashed word and word-shape n-grams, used as features for quality scoring.

A word's shape encodes the character classes of its first and last characters, and whether it
repeats the previous word. There are few distinct shapes, so even a small corpus shows which ones
are absent from high-quality text.
"""

import numpy as np

from cleanmart.llm import arrays
from cleanmart.llm.texts import Texts, Words

WORD_ORDER = 2

# Character classes: lowercase or non-ASCII, uppercase, and digit. Any other byte is its own class.
_KIND_OF_BYTE = np.arange(256)
_KIND_OF_BYTE[ord("a") : ord("z") + 1] = _KIND_OF_BYTE[0x80:] = ord("a")
_KIND_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_KIND_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")


def _shape_hashes(texts: Texts, words: Words) -> np.ndarray:
    first, last = (
        _KIND_OF_BYTE[texts.data[offsets]] for offsets in (words.starts, words.ends - 1)
    )
    is_repeat = np.zeros(len(words.ids) + 1, bool)
    is_repeat[1:-1] = words.ids[1:] == words.ids[:-1]
    is_repeat[words.bounds] = False
    return arrays.mix_hash64(first << 9 | last << 1 | is_repeat[:-1])


def hashed_ngrams(
    texts: Texts, words: Words, shape_order: int, bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash every n-gram into one of ``2 ** bits`` features.

    Returns the feature indices and their per-text bounds for each n-gram order, up to
    ``WORD_ORDER`` for words and ``shape_order`` for shapes.
    """
    ngrams = []
    feature_specs = (
        (words.hashes(), WORD_ORDER),
        (_shape_hashes(texts, words), shape_order),
    )
    for hashes, max_order in feature_specs:
        for order in range(1, max_order + 1):
            starts, bounds = arrays.window_starts(words.bounds, order)
            ngram_hashes = arrays.mix_hash64(
                arrays.window_hashes(hashes, order)[starts]
            )
            ngrams.append(
                ((ngram_hashes >> np.uint64(64 - bits)).astype(np.int32), bounds)
            )
    return ngrams
