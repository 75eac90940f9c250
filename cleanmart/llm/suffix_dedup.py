"""Deduplicate byte sequences using a depth-limited radix sort of all suffixes."""

import numpy as np
import pyarrow as pa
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
from cleanmart.llm.texts import Texts, chunks, select_id_and_text


def group_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, group_bounds: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes that share their first ``depth`` bytes, using an MSD radix sort.

    ``group_bounds`` delimits the runs of ``suffixes`` that may be equal. Each pass sorts and splits
    every group by its next digit. A digit is as many bytes as fit in a machine word alongside the
    group index. Singleton groups are dropped after each pass.
    Return the remaining suffixes and their group offsets; each group is one duplicated sequence.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
    sorted_depth = 0
    while sorted_depth < depth and len(suffixes):
        digit_bytes = min(
            (64 - len(group_bounds).bit_length()) // 8, depth - sorted_depth
        )
        keys = uint64_windows[suffixes + sorted_depth] >> np.uint64(
            64 - 8 * digit_bytes
        )
        keys |= arrays.run_indices(group_bounds).view(np.uint64) << np.uint64(
            8 * digit_bytes
        )
        order = np.argsort(keys)
        sizes = np.diff(arrays.equal_run_bounds(keys[order]))
        suffixes = suffixes[order[np.repeat(sizes > 1, sizes)]]
        group_bounds = arrays.lengths_to_bounds(sizes[sizes > 1])
        sorted_depth += digit_bytes
    return suffixes, group_bounds


def _byte_tokens(texts: Texts) -> Tokens:
    offsets = np.arange(len(texts.data) + 1)
    hashes = arrays.mix_hash64(np.arange(256))[texts.data]
    return Tokens(hashes, offsets[:-1], offsets[1:], texts.bounds)


def _find_duplicate_windows(block: Block, width: int):
    bounds = block.texts.bounds
    suffixes, passage_bounds = arrays.window_starts(bounds, width)
    anchor_bounds = passage_bounds[arrays.equal_run_bounds(block.anchors)]
    suffixes, group_bounds = group_suffixes_by_prefix(
        block.texts.data, suffixes, anchor_bounds, width
    )

    byte_to_passage = arrays.run_indices(bounds)
    doc_ids = block.doc_ids[byte_to_passage[suffixes]]
    duplicates = np.sort(suffixes[doc_ids > arrays.run_minima(doc_ids, group_bounds)])
    run_bounds = arrays.equal_run_bounds(
        duplicates - np.arange(len(duplicates)) + byte_to_passage[duplicates]
    )
    first_starts = duplicates[run_bounds[:-1]]
    last_starts = duplicates[run_bounds[1:] - 1]
    passage_idx = byte_to_passage[first_starts]
    return (
        passage_idx,
        first_starts - bounds[passage_idx],
        last_starts + width - bounds[passage_idx],
    )


def _remove_duplicate_spans(batches):
    for chunk in chunks(batches):
        texts = Texts.of(chunk["text"])
        is_removed, spans = mark_removed_tokens(chunk["repeats"], texts.bounds)
        num_bytes = np.diff(texts.bounds)
        num_removed = arrays.run_sums(is_removed, texts.bounds)
        kept_bytes = Texts(
            texts.data[~is_removed], arrays.lengths_to_bounds(num_bytes - num_removed)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": num_bytes,
                "n_removed": num_removed,
                "spans": spans,
                "kept_bytes": kept_bytes.to_arrow(),
            }
        )


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove all sequences of ``min_bytes`` bytes that also occur in a document with a smaller id.

    The first sort pass is a Spark shuffle that partitions all suffixes into buckets of about
    ``bucket_bytes`` (see ``passages``). The remaining passes run within each task. The result is
    exact. Duplicates are detected in the original input, not in the text left after removal.

    Return one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal
    removed byte ranges) and ``kept_bytes`` (binary, since a removal may split a character).

    Null text is treated as empty. Duplicates within a single document are kept. Rows with a null id
    are left intact and never cause removals from other rows. Rows with the same id are treated as
    one document and have the same ranges removed. Empty input produces an empty result.
    """
    annotated_df = with_duplicate_spans(
        select_id_and_text(documents),
        _byte_tokens,
        _find_duplicate_windows,
        min_bytes,
        bucket_bytes,
    )
    schema = f"doc_id long, n_bytes long, n_removed long, spans {SPANS_SCHEMA}, kept_bytes binary"
    return annotated_df.mapInArrow(_remove_duplicate_spans, schema)
