"""Quality filtering by count-based heuristics and similarity to a trusted target corpus.

Similarity is the importance weight from data selection via importance resampling (DSIR; Xie et al.,
2023), normalized per n-gram and compared with a fixed threshold rather than used for sampling.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, log2, xxhash64

from cleanmart.llm import arrays
from cleanmart.llm.ngrams import hashed_ngrams
from cleanmart.llm.shingles import band_keys, hashed_sets
from cleanmart.llm.staging import broadcast_if_small, stage
from cleanmart.llm.tallies import count_features_by_class
from cleanmart.llm.texts import Texts, Words, select_id_and_text, with_text_columns
from cleanmart.sources.scratch import interim_folder

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
SHAPE_ORDER = 2

# For texts sharing 80% of their shingles, the LSH false negative rate is about 1 in 4,600.
_SHINGLE_WIDTH, _BANDS, _BAND_ROWS = 3, 16, 4

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " log_ratio double"
)


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds that a document must meet.

    ``min_log_ratio`` is in nats per n-gram. Its default lies between the scores of clean text
    (about zero) and low-quality text (about -1 or less).
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5


def _compute_lsh_bands(column: pa.Array) -> dict[str, pa.Array]:
    keys = band_keys(*hashed_sets(column, _SHINGLE_WIDTH), _BANDS, _BAND_ROWS)
    return {"bands": arrays.to_list_array(*keys)}


def _find_duplicate_texts(texts: DataFrame, staging_dir: str) -> DataFrame:
    """Return the ``hash`` of each text with exact or near duplicates, without shuffling text.

    ``exact`` is its row count, and ``near`` is the number of texts in its largest LSH bucket.
    """
    sketches = (
        with_text_columns(texts, _compute_lsh_bands, "bands array<long>")
        .groupBy("hash")
        .agg(count("*").alias("exact"), F.min("bands").alias("bands"))
        .transform(stage, staging_dir)
    )
    text_bands = sketches.select("hash", explode("bands").alias("band"))
    shared_bands = (
        text_bands.groupBy("band").agg(count("*").alias("near")).filter("near > 1")
    )
    return (
        text_bands.join(broadcast_if_small(stage(shared_bands, staging_dir)), "band")
        .unionByName(
            sketches.filter("exact > 1").drop("bands"), allowMissingColumns=True
        )
        .groupBy("hash")
        .agg(F.max("exact").alias("exact"), F.max("near").alias("near"))
        .transform(stage, staging_dir)
    )


def _weighted_texts(
    documents: DataFrame, trusted: DataFrame, staging_dir: str
) -> DataFrame:
    """Return each distinct ``text`` with its ``weight`` and a ``label`` that is true if trusted."""
    texts = select_id_and_text(documents).withColumn("hash", xxhash64("text"))
    labels = trusted.select("doc_id").distinct().withColumn("label", lit(True))
    # Use powers of two so that floating-point sums do not depend on summation order.
    weight = F.pow(0.5, floor(log2("near")))
    rows = (
        texts.join(broadcast_if_small(labels), "doc_id", "left")
        .join(
            broadcast_if_small(_find_duplicate_texts(texts, staging_dir)),
            "hash",
            "left",
        )
        .fillna({"label": False, "exact": 1, "near": 1})
        .withColumn("weight", weight)
    )
    deduped = (
        rows.filter("exact > 1")
        .groupBy("text", "weight")
        .agg(F.max("label").alias("label"))
    )
    return rows.filter("exact = 1").select(*deduped.columns).union(deduped)


def fit_log_ratios(
    documents: DataFrame, trusted: DataFrame, bits: int = 18, prior: float = 8.0
) -> np.ndarray:
    """Estimate ``log(p_target / p_raw)`` for each of ``2 ** bits`` hashed n-gram features.

    The raw multinomial is fitted on all distinct texts, and the target on those with at least one
    ``doc_id`` in ``trusted``. In both, near duplicates share a total weight of about one text, so
    heavy duplication does not make a text look dissimilar to the target.

    Both are smoothed with ``prior`` pseudocounts per feature at the target's scale, which limits
    the influence of rare n-grams. Without trusted text, every log ratio is zero. Null and
    duplicate ids in ``trusted`` have no effect.
    """
    with interim_folder(documents.sparkSession) as staging_dir:
        other_counts, target_counts = count_features_by_class(
            _weighted_texts(documents, trusted, staging_dir),
            lambda texts: hashed_ngrams(texts, Words.of(texts), SHAPE_ORDER, bits),
            2**bits,
            weight="weight",
        )
    raw_counts = other_counts + target_counts
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + prior) / (expected_counts + prior))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, bounds = arrays.window_starts(words.bounds, REPEAT_WINDOW)
    ids_by_offset = [words.ids[starts + offset] for offset in range(REPEAT_WINDOW)]
    window_ids = arrays.tuple_ids(arrays.run_indices(bounds), *ids_by_offset)
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = arrays.span_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.ids)
    )
    return arrays.run_sums(is_repeated, words.bounds)


def _compute_metrics(column: pa.Array, log_ratios) -> dict[str, np.ndarray]:
    texts = Texts.of(column)
    words = Words.of(texts)
    ratios = log_ratios.value
    ngrams = hashed_ngrams(texts, words, SHAPE_ORDER, len(ratios).bit_length() - 1)
    ratio_sums = sum(
        arrays.run_sums(ratios[ids], bounds, np.float64) for ids, bounds in ngrams
    )
    ngram_counts = sum(np.diff(bounds) for _, bounds in ngrams)
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[texts.data])
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": arrays.run_sums(
            texts.in_word() & texts.starts_character(), texts.bounds
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, texts.bounds)),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.to_arrow().to_pylist()), np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": ratio_sums / np.maximum(ngram_counts, 1),
    }


def apply_quality_rules(
    documents: DataFrame, log_ratios: np.ndarray, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics and filter flags, replacing existing columns with the same names.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams, or zero if it has none.
    - ``base_failed``: whether the text has too few words or too high a share of repeated words.
    - ``kept``: whether it passes the base rules and its log ratio is at least the threshold.

    Each row is evaluated independently on its full text, so duplicate rows get identical results
    and ids may be null. Null text has no words and is not kept. Empty input yields an empty result.
    """
    ratios_bc = documents.sparkSession.sparkContext.broadcast(log_ratios)
    base_failed = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    passes_rules = ~base_failed & (col("log_ratio") >= thresholds.min_log_ratio)
    metrics = with_text_columns(
        documents, partial(_compute_metrics, log_ratios=ratios_bc), _METRICS_SCHEMA
    )
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})
