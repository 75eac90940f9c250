"""Co-locate identical token windows without shuffling every window.

A window's *anchor* is its minimizer: the minimum hash of its shorter n-grams. Identical windows
have the same anchor, and adjacent windows usually do too. Each document is therefore split into
overlapping *passages*, one per run of windows with the same anchor, which are partitioned into
buckets by anchor. Every window belongs to exactly one passage, and all its occurrences land in one
bucket. This shuffles the text three to four times rather than once per token in a window. To limit
peak disk usage, the buckets are shuffled and searched in two passes (sweeps).

Two measures bound the bucket size. Passages are deduplicated before the shuffle. And when many
distinct passages share an anchor, the windows of the skewed bucket are partitioned individually
by their own hashes. Hashes are only used for bucketing; matching compares the tokens themselves.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, collect_set, lit, struct

from cleanmart.llm import arrays
from cleanmart.llm.staging import bucket_count, stage
from cleanmart.llm.texts import Texts, chunks

BUCKET_BYTES = 32 << 20
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_PASSAGE_BYTES_PER_TEXT_BYTE = 4
_NUM_PASSES = 2
_SPLIT_CHUNK_BYTES = 256 << 10
_MAX_WINDOWS_PER_PASSAGE = 128
_PASSAGES_PER_BLOCK = 4096
# Passages are deduplicated in batches of about this size.
_TARGET_BATCH_BYTES = 12 << 20

# Passages for one bucket. Null text marks a known duplicate, which bypasses matching.
_BUCKETED_PASSAGES_SCHEMA = (
    "bucket int, anchor array<int>, doc_id array<long>, start array<int>, length array<int>,"
    " text array<binary>"
)


@dataclass(frozen=True)
class Tokens:
    """Token hashes, byte ranges and per-text bounds for a batch of texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Block:
    """All passages for a set of anchors, sorted by anchor and then by document."""

    texts: Texts
    doc_ids: np.ndarray
    anchors: np.ndarray


# Returns the duplicates in a block as passage indices and token ranges within those passages.
Matcher = Callable[[Block, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of about ``_TARGET_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class _PassagePartitioner:
    tokenize: Callable[[Texts], Tokens]
    width: int
    buckets: int
    crowded: tuple[int, ...] = ()
    overflow_buckets: int = 0
    sweep: range | None = None

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_skewed = np.zeros(self.buckets, bool)
        is_skewed[list(self.crowded)] = True
        return _coalesce_batches(
            self._cut(chunk, is_skewed) for chunk in chunks(batches, _SPLIT_CHUNK_BYTES)
        )

    def _anchored_runs(
        self, tokens: Tokens
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first window, window count and anchor of each passage."""
        ngram_size = ceil(self.width / 4)
        ngram_hashes = arrays.window_hashes(tokens.hashes, ngram_size)
        anchors = arrays.window_minima(ngram_hashes, self.width - ngram_size + 1)
        windows, text_bounds = arrays.window_starts(tokens.bounds, self.width)
        bounds = np.sort(
            np.concatenate([arrays.equal_run_bounds(anchors[windows]), text_bounds])
        )
        run_indices, offsets, counts = arrays.split_runs(
            np.diff(bounds), _MAX_WINDOWS_PER_PASSAGE
        )
        starts = windows[bounds[run_indices] + offsets]
        return starts, counts, arrays.mix_hash64(anchors[starts])

    def _cut(self, chunk: pa.RecordBatch, is_skewed: np.ndarray) -> pa.RecordBatch:
        texts = Texts.of(chunk["text"])
        tokens = self.tokenize(texts)
        starts, counts, anchors = self._anchored_runs(tokens)
        buckets = anchors % self.buckets
        if (overflow := is_skewed[buckets]).any():
            windows = arrays.concat_ranges(starts[overflow], counts[overflow])
            hashes = arrays.mix_hash64(
                arrays.window_hashes(tokens.hashes, self.width)[windows]
            )
            starts = np.concatenate([starts[~overflow], windows])
            counts = np.concatenate([counts[~overflow], np.ones_like(windows)])
            anchors = np.concatenate([anchors[~overflow], hashes])
            buckets = np.concatenate(
                [buckets[~overflow], self.buckets + hashes % self.overflow_buckets]
            )
        if self.sweep is not None:
            mask = (buckets >= self.sweep.start) & (buckets < self.sweep.stop)
            starts = starts[mask]
            counts = counts[mask]
            anchors = anchors[mask]
            buckets = buckets[mask]

        lengths = counts + self.width - 1
        text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
        excerpts = texts.excerpts(
            tokens.starts[starts], tokens.ends[starts + lengths - 1]
        )
        return pa.record_batch(
            {
                "bucket": buckets.astype(np.int32),
                "anchor": (anchors >> np.uint64(40)).astype(np.int32),
                "doc_id": chunk["doc_id"].take(text_indices),
                "start": (starts - tokens.bounds[text_indices]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "text": excerpts.to_arrow(),
            }
        )


def _to_document_spans(
    passages: pa.RecordBatch, selection, starts, ends
) -> pa.RecordBatch:
    """Convert token ranges within the selected passages to document-relative spans."""
    offsets = passages["start"].to_numpy()[selection]
    return pa.record_batch(
        {
            "doc_id": passages["doc_id"].to_numpy()[selection],
            "start": (offsets + starts).astype(np.int32),
            "end": (offsets + ends).astype(np.int32),
        }
    )


def _deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Keep each passage in its earliest document, and return later copies as duplicate spans."""
    encoded = passages["text"].dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    is_dup = doc_ids > min_doc_ids[text_ids]
    return passages.filter(~is_dup), _to_document_spans(
        passages, is_dup, 0, passages["length"].to_numpy()[is_dup]
    )


def _to_passthrough_passages(spans: pa.RecordBatch, sweep: range) -> pa.RecordBatch:
    """Convert known duplicate spans to null-text passages, spread across the sweep's buckets."""
    offsets = arrays.mix_hash64(spans["doc_id"].to_numpy()) % len(sweep)
    return pa.record_batch(
        {
            "bucket": (sweep.start + offsets).astype(np.int32),
            "anchor": pa.nulls(len(spans), pa.int32()),
            "doc_id": spans["doc_id"],
            "start": spans["start"],
            "length": pc.subtract(spans["end"], spans["start"]),
            "text": pa.nulls(len(spans), pa.binary()),
        }
    )


def _group_by_bucket(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row of arrays per bucket, sorted by anchor to keep similar passages adjacent."""
    passages = passages.take(
        np.lexsort((passages["anchor"].fill_null(0), passages["bucket"]))
    )
    bounds = arrays.equal_run_bounds(passages["bucket"].to_numpy())
    lists = {
        name: arrays.to_list_array(passages[name], bounds)
        for name in passages.schema.names
    }
    return pa.record_batch(lists | {"bucket": passages["bucket"].take(bounds[:-1])})


def _mitigate_bucket_skew(
    documents: DataFrame, partitioner: _PassagePartitioner, bucket_bytes: int
) -> _PassagePartitioner:
    """Measure buckets in a dry run, and add overflow buckets for any over twice the target size."""

    def measure_buckets(batches):
        for batch in partitioner.passages(batches):
            passages, _ = _deduplicate_passages(batch)
            size = pc.binary_length(passages["text"]).to_numpy()
            n_tokens = passages["length"].to_numpy()
            window_bytes = (
                size / n_tokens * partitioner.width * (n_tokens - partitioner.width + 1)
            )
            stats = pa.table(
                {"bucket": passages["bucket"], "size": size, "singly": window_bytes}
            )
            grouped = stats.group_by("bucket", use_threads=False)
            yield from grouped.aggregate(
                [("size", "sum"), ("singly", "sum")]
            ).to_batches()

    # The driver collects at most one bucket id per 2 * bucket_bytes of passages.
    skewed_buckets, overflow_bytes = (
        documents.mapInArrow(
            measure_buckets, "bucket int, size_sum long, singly_sum double"
        )
        .groupBy("bucket")
        .agg(F.sum("size_sum").alias("size"), F.sum("singly_sum").alias("singly"))
        .filter(F.col("size") > 2 * bucket_bytes)
        .agg(collect_list("bucket"), coalesce(F.sum("singly"), lit(0.0)))
        .first()
    )
    return replace(
        partitioner,
        crowded=tuple(skewed_buckets),
        overflow_buckets=ceil(overflow_bytes / bucket_bytes),
    )


def _match_bucket(
    passages: pa.RecordBatch, matcher: Matcher, width: int
) -> Iterator[pa.RecordBatch]:
    """Run the matcher block by block on the anchors shared by multiple documents."""
    anchors = passages["anchor"].to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    order = np.lexsort((doc_ids, anchors))
    run_bounds = arrays.equal_run_bounds(anchors[order])
    is_shared = doc_ids[order[run_bounds[:-1]]] != doc_ids[order[run_bounds[1:] - 1]]
    order = order[np.repeat(is_shared, np.diff(run_bounds))]
    run_bounds = arrays.lengths_to_bounds(np.diff(run_bounds)[is_shared])
    for start, end in arrays.batch_runs(run_bounds, _PASSAGES_PER_BLOCK):
        rows = order[run_bounds[start] : run_bounds[end]]
        block = Block(
            Texts.of(passages["text"].take(rows)), doc_ids[rows], anchors[rows]
        )
        passage_indices, starts, ends = matcher(block, width)
        yield _to_document_spans(passages, rows[passage_indices], starts, ends)


def with_duplicate_spans(
    documents: DataFrame,
    tokenize: Callable[[Texts], Tokens],
    matcher: Matcher,
    width: int,
    bucket_bytes: int,
) -> DataFrame:
    """Add ``repeats``: token spans covering exactly the windows found in an earlier document.

    Spans are unordered and may overlap. The column is null for documents with no duplicate spans.
    """
    if width < 1:
        raise ValueError("A window needs at least one token.")
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    num_buckets = bucket_count(
        valid_docs, ceil(bucket_bytes / _PASSAGE_BYTES_PER_TEXT_BYTE)
    )
    partitioner = _mitigate_bucket_skew(
        valid_docs, _PassagePartitioner(tokenize, width, num_buckets), bucket_bytes
    )
    all_buckets = range(num_buckets + partitioner.overflow_buckets)

    def bucketize(batches, sweep):
        for batch in replace(partitioner, sweep=sweep).passages(batches):
            passages, duplicate_spans = _deduplicate_passages(batch)
            yield _group_by_bucket(passages)
            yield _group_by_bucket(_to_passthrough_passages(duplicate_spans, sweep))

    def find_duplicate_spans(batches):
        buffer, bytes_since_dedup = [], 0
        for batch in batches:
            lists = batch.drop_columns("bucket")
            rows = pa.record_batch(
                [col.flatten() for col in lists.columns], lists.schema.names
            )
            passthrough = rows["text"].is_null().to_numpy(zero_copy_only=False)
            yield _to_document_spans(
                rows, passthrough, 0, rows["length"].to_numpy()[passthrough]
            )
            rows = rows.filter(~passthrough)
            buffer.append(rows)
            bytes_since_dedup += rows.nbytes
            if bytes_since_dedup > 2 * bucket_bytes:
                passages, duplicate_spans = _deduplicate_passages(
                    pa.concat_batches(buffer)
                )
                buffer, bytes_since_dedup = [passages], 0
                yield duplicate_spans
        if buffer:
            passages = pa.concat_batches(buffer)
            buffer.clear()
            yield from _match_bucket(passages, matcher, width)

    def run_sweep(sweep: range) -> DataFrame:
        return stage(
            valid_docs.mapInArrow(
                partial(bucketize, sweep=sweep), _BUCKETED_PASSAGES_SCHEMA
            )
            .repartitionById(len(sweep), "bucket")
            .mapInArrow(find_duplicate_spans, "doc_id long, start int, end int")
        )

    sweep_size = ceil(len(all_buckets) / _NUM_PASSES)
    sweeps = [
        all_buckets[start : start + sweep_size] for start in all_buckets[::sweep_size]
    ]
    spans_by_doc = (
        reduce(DataFrame.union, map(run_sweep, sweeps))
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "end")).alias("repeats"))
    )
    return documents.join(spans_by_doc, "doc_id", "left")


def mark_removed_tokens(
    repeats: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask of the tokens covered by ``repeats``, and the merged spans for each text."""
    spans, span_bounds = arrays.from_list_array(repeats)
    text_indices = arrays.run_indices(span_bounds)
    starts, ends = (
        np.minimum(
            bounds[text_indices] + spans.field(name).to_numpy(),
            bounds[text_indices + 1],
        )
        for name in ("start", "end")
    )
    removed = arrays.span_mask(starts, ends, bounds[-1])

    starts, ends = arrays.find_true_runs(removed, bounds)
    run_bounds = np.searchsorted(starts, bounds)
    offsets = bounds[arrays.run_indices(run_bounds)]
    fields = [(positions - offsets).astype(np.int32) for positions in (starts, ends)]
    return removed, arrays.to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end"]), run_bounds
    )
