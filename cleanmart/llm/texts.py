"""Flat byte and word representations of text columns, for use inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType

from cleanmart.llm import arrays
from cleanmart.session import apply_job_defaults

# Bytes of text that a task converts to arrays at a time.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of a batch of texts, with per-text offsets in ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def to_arrow(self) -> pa.Array:
        """Return a view of the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        column = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return column.cast(pa.binary())

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return a copy of the given byte ranges, which may overlap."""
        lengths = ends - starts
        return Texts(
            self.data[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_bounds(lengths),
        )

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters only."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data + is_upper * np.uint8(ord("a") - ord("A")), self.bounds)

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )

    def starts_character(self) -> np.ndarray:
        """Return a mask of the first byte of each code point."""
        return self.data & 0xC0 != 0x80


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's byte range and its dictionary-encoded id in ``vocabulary``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split texts into words."""
        in_word = texts.in_word()
        starts, ends = arrays.find_true_runs(in_word, texts.bounds)
        words = Texts(
            texts.data[in_word], arrays.lengths_to_bounds(ends - starts)
        ).to_arrow()
        encoded = words.dictionary_encode()
        bounds = np.searchsorted(starts, texts.bounds)
        return cls(starts, ends, bounds, encoded.indices.to_numpy(), encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocabulary = Texts.of(self.vocabulary)
        return arrays.run_hashes(vocabulary.data, vocabulary.bounds)[self.ids]


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices of up to ``size`` bytes of ``text``. A longer text gets its own chunk."""
    for batch in batches:
        for start, end in arrays.batch_runs(Texts.of(batch["text"]).bounds, size):
            yield batch.slice(start, end - start)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    apply_job_defaults(documents.sparkSession)
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def with_text_columns(
    df: DataFrame, compute: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``text``.

    Existing columns with the same names are overwritten. Only ``text`` is sent to the Python
    workers, and no shuffle is needed.
    """
    apply_job_defaults(df.sparkSession)
    return_type = StructType.fromDDL(schema)

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = [
            compute(chunk["text"])
            for chunk in chunks([pa.record_batch({"text": texts})])
        ]
        return pa.concat_batches(
            [pa.record_batch(result) for result in results]
        ).to_struct_array()

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it for each filter on its output.
    derived = arrow_udf(compute_batch, return_type).asNondeterministic()(
        col("text").cast("string")
    )
    combined_df = df.select(struct("*").alias("given"), derived.alias("derived"))
    passthrough_cols = [
        col("given")[name].alias(name) for name in df.drop(*return_type.names).columns
    ]
    return combined_df.select(*passthrough_cols, "derived.*")
