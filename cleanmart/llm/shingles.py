"""Word shingle sets, and blocking keys that guarantee any two similar sets share a key.

A text's shingle set contains its distinct n-grams of ``width`` words, after ASCII lowercasing. A
text with fewer words has one shingle containing all of them. A text with no words has an empty set.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from cleanmart.llm import arrays
from cleanmart.llm.texts import Texts, Words

# Number of hash bits used to look up common shingles.
CELL_BITS = 24

# Minimum number of parts per key, so that a set can skip its least selective parts.
_PARTS_PER_KEY = 1.5


def _pad_short_texts(
    codes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad short, non-empty texts. Return the codes, shingle starts and per-text offsets."""
    counts = np.diff(bounds)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    codes = np.insert(codes, np.repeat(bounds[1:], padding), 0)
    return codes, *arrays.window_starts(
        arrays.lengths_to_bounds(counts + padding), width
    )


def hashed_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set as sorted 64-bit hashes, with per-text offsets."""
    words = Words.of(Texts.of(column).lowered())
    codes, starts, bounds = _pad_short_texts(words.hashes(), words.bounds, width)
    hashes = arrays.mix_hash64(arrays.window_hashes(codes, width)[starts])
    return arrays.distinct_per_run(hashes, bounds)


def exact_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set as collision-free integer ids, with per-text offsets."""
    words = Words.of(Texts.of(column).lowered())
    codes, starts, bounds = _pad_short_texts(words.ids + 1, words.bounds, width)
    ids = arrays.tuple_ids(*(codes[starts + offset] for offset in range(width)))
    return arrays.distinct_per_run(ids, bounds)


def band_keys(
    hashes: np.ndarray, bounds: np.ndarray, num_bands: int, rows_per_band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``num_bands`` MinHash LSH keys for each non-empty set, with per-set offsets.

    Two sets with Jaccard similarity ``s`` match in a band with probability ``s ** rows_per_band``.
    """
    is_nonempty = np.diff(bounds) > 0
    starts = bounds[:-1][is_nonempty]
    keys = np.zeros((num_bands, len(starts)), np.uint64)
    for i, multiplier in enumerate(
        arrays.mix_hash64(np.arange(num_bands * rows_per_band)) | np.uint64(1)
    ):
        min_hashes = np.minimum.reduceat(hashes * multiplier, starts)
        keys[i % num_bands] += arrays.mix_hash64(min_hashes)
    return keys.T.ravel().view(np.int64), arrays.lengths_to_bounds(
        is_nonempty * num_bands
    )


def hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to its cell in the table used to identify common shingles."""
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int32)


def part_keys(
    hashes: np.ndarray, bounds: np.ndarray, is_common: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return blocking keys, with per-set offsets, such that similar sets always share a key.

    At threshold ``t``, a set of size ``n`` differs from a similar set in at most
    ``d = n * (1 - t) / t`` shingles. If both are hash-partitioned the same way, at most ``d`` parts
    differ. So in any fixed ordering of parts, the first matching part is among the first ``d + 1``
    of either set, and the hashes of those parts are the keys. Parts with the most rare shingles
    (whose cells are not set in ``is_common``) come first, since unrelated texts are least likely
    to share them.

    The number of parts is a power of two determined by the size of the larger set. Each set emits
    keys for every part count that a potential match could require.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def count_keys(sizes):
        return sizes * (denominator - numerator) // numerator + 1

    def get_level(sizes):
        return np.ceil(np.log2(count_keys(sizes) * _PARTS_PER_KEY)).astype(np.int64)

    # Each set is partitioned once per level, into 2 ** level parts.
    sizes = np.diff(bounds)
    num_levels = np.where(
        sizes > 0, get_level(sizes * denominator // numerator) - get_level(sizes) + 1, 0
    )
    set_idx = np.repeat(np.arange(len(sizes)), num_levels)
    part_counts = 1 << arrays.concat_ranges(get_level(sizes), num_levels)
    part_bounds = arrays.lengths_to_bounds(part_counts)

    shingles = hashes[arrays.concat_ranges(bounds[set_idx], sizes[set_idx])]
    part_idx = shingles.view(np.int64) & np.repeat(part_counts - 1, sizes[set_idx])
    part_idx += np.repeat(part_bounds[:-1], sizes[set_idx])
    keys = arrays.mix_hash64(arrays.concat_ranges(part_counts, part_counts))
    np.add.at(keys, part_idx, shingles)

    # Store each part's rank in its key's top four bits so the most selective parts sort first.
    rare_counts = np.bincount(
        part_idx[~is_common[hashes_to_cells(shingles)]], minlength=len(keys)
    )
    scores = np.minimum(rare_counts, 14) + (
        np.bincount(part_idx, minlength=len(keys)) > 0
    )
    keys = (15 - scores).astype(np.uint64) << np.uint64(60) | keys >> np.uint64(4)
    keys = arrays.sort_within_runs(keys, part_bounds)
    prefix_keys = keys[
        arrays.concat_ranges(part_bounds[:-1], count_keys(sizes)[set_idx])
    ]
    return prefix_keys.view(np.int64), arrays.lengths_to_bounds(
        num_levels * count_keys(sizes)
    )
