"""Aggregate feature counts for two classes of text into fixed-size arrays."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.texts import Texts, chunks

# Returns one or more (feature indices, per-text offsets) pairs.
FeatureExtractor = Callable[[Texts], Iterable[tuple[np.ndarray, np.ndarray]]]


def count_features_by_class(
    df: DataFrame,
    extract_features: FeatureExtractor,
    num_features: int,
    weight: str | None = None,
) -> np.ndarray:
    """Count ``text`` features by ``label``, with false in result row 0 and true in row 1.

    Each task pre-aggregates its partition, so it shuffles at most one row per class and feature.
    The result size is likewise independent of the corpus size. Rows are weighted by the column
    named by ``weight``, or count once each if it is not set.
    """
    dtype, sql_type = (np.float64, "double") if weight else (np.int64, "long")

    def aggregate_partition(batches):
        counts = np.zeros(2 * num_features, dtype)
        for chunk in chunks(batches):
            class_offsets = chunk["label"].to_numpy(zero_copy_only=False) * num_features
            for feature_idx, bounds in extract_features(Texts.of(chunk["text"])):
                lengths = np.diff(bounds)
                weights = np.repeat(chunk[weight].to_numpy(), lengths) if weight else 1
                np.add.at(
                    counts, feature_idx + np.repeat(class_offsets, lengths), weights
                )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "count": counts[nonzero_idx]})

    totals = (
        df.select("text", "label", *([weight] if weight else []))
        .mapInArrow(aggregate_partition, f"cell long, count {sql_type}")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(2 * num_features, dtype)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape(2, num_features)
