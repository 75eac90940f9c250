"""NumPy operations on ragged arrays stored as contiguous runs, such as each document's words.

``bounds`` always holds the start offset of each run, followed by the end offset of the last run.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive runs of the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def equal_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of True values, split at ``bounds``."""
    same_run = np.zeros(len(mask) + 1, bool)
    same_run[1:-1] = mask[1:] & mask[:-1]
    same_run[bounds] = False
    return (
        np.flatnonzero(mask & ~same_run[:-1]),
        np.flatnonzero(mask & ~same_run[1:]) + 1,
    )


def run_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run independently, so adjacent runs cannot affect it. Empty runs sum to zero."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_minima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each run's minimum, repeated for every element in the run. Runs must be non-empty."""
    return np.repeat(np.minimum.reduceat(values, bounds[:-1]), np.diff(bounds))


def sort_within_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sort each run independently."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    return values


def distinct_per_run(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run, returning the new values and bounds."""
    values = sort_within_runs(values, bounds)
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)


def batch_runs(bounds: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield run index ranges of up to ``max_size`` elements. A longer run gets its own batch."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def split_runs(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``max_length`` elements.

    Returns each chunk's run index, offset within that run and length.
    """
    chunk_counts = -(-lengths // max_length)
    run_ids = np.repeat(np.arange(len(lengths)), chunk_counts)
    offsets = concat_ranges(0, chunk_counts) * max_length
    return run_ids, offsets, np.minimum(lengths[run_ids] - offsets, max_length)


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is True within any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using SplitMix64."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def run_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash the sequence of values in each run."""
    positions = concat_ranges(0, np.diff(bounds)).view(np.uint64)
    return run_sums(
        mix_hash64(positions * np.uint64(_MIX_1) + values), bounds, np.uint64
    )


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return start offsets of sliding windows that fit within a run, and their per-run bounds."""
    window_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], window_counts), lengths_to_bounds(window_counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash over windows of ``width`` hashes by recursive doubling."""
    if width == 1:
        return hashes
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = window_hashes(hashes, width - suffix_width)
    combined = prefix_hashes[:-suffix_width] * np.uint64(
        pow(_GOLDEN, suffix_width, 2**64)
    )
    combined += (hashes if width % 2 else prefix_hashes)[width - suffix_width :]
    return combined


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def tuple_ids(ids: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Assign a collision-free ID to each distinct row across columns of 31-bit integers."""
    for column in other_columns:
        packed_pairs = pa.array(ids.astype(np.int64) << 31 | column)
        ids = packed_pairs.dictionary_encode().indices.to_numpy()
    return ids


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert values and bounds to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten an Arrow list array into values and bounds. Null lists become empty runs."""
    return list_array.flatten(), lengths_to_bounds(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
