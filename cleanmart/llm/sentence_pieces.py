"""SentencePiece encoding and decoding of a corpus.

Texts are split at every boundary that no piece can span; the resulting segments are called words
here. Each distinct word in the corpus is segmented once, by ``lattice``. Documents are processed in
blocks, and words are deduplicated within each block before the join, so frequent words do not
become hot keys. Blocks are encoded in multiple passes so that the disk never holds all texts and
all their words' ids at the same time.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cleanmart.llm import arrays
from cleanmart.llm.lattice import segment_words
from cleanmart.llm.long_words import segment_long_words
from cleanmart.llm.staging import bucket_count, stage
from cleanmart.llm.texts import CHUNK_BYTES, Texts, chunks, select_id_and_text
from cleanmart.llm.vocabularies import SPACE_MARK, PieceModel
from cleanmart.session import overridden, get_shuffle_partitions
from cleanmart.sources.scratch import interim_folder

BLOCK_BYTES = 32 << 20

# Lattice segmentation is superlinear in word length, so longer words go to ``long_words``.
MAX_LATTICE_WORD_CHARS = 256

# Approximate number of characters whose lattice edges one task aggregates in memory.
_LATTICE_CHARS_PER_TASK = 200_000
# Bytes of text per chunk when looking up a block's words.
_LOOKUP_BYTES = 2 << 20
_NUM_PASSES = 2


def _joinable_pairs(model: PieceModel) -> np.ndarray:
    """Return a mask of the byte pairs that can be adjacent within a character or a piece."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for piece in model.pieces for pair in pairwise(piece.encode())}:
        joinable[pair] = True
    return joinable.ravel()


def _pretokenize(
    column: pa.Array, joinable: np.ndarray, prefix: str
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words without dropping bytes. Return the words and per-text offsets."""
    normalized = pc.replace_substring(column, SPACE_MARK, " ")
    prefixed = pc.binary_join_element_wise(prefix, normalized.cast(pa.string()), "")
    texts = Texts.of(pc.if_else(pc.equal(column, ""), "", prefixed))

    is_boundary = np.ones(len(texts.data) + 1, bool)
    is_boundary[1:-1] = ~joinable[
        texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
    ]
    is_boundary[texts.bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return Texts(texts.data, word_bounds).to_arrow().view(pa.string()), np.searchsorted(
        word_bounds, texts.bounds
    )


def _build_lexicon(
    block_words: DataFrame, model: PieceModel, viterbi: bool, temp_dir: str
) -> DataFrame:
    """Segment each distinct word, keeping tasks small enough to avoid sort-based aggregation."""
    spark = block_words.sparkSession
    words = stage(block_words.select("word").distinct(), temp_dir)
    length = F.length("word")
    is_long = length > MAX_LATTICE_WORD_CHARS
    task_counts_df = words.groupBy(is_long).agg(
        ceil(F.sum(length) / _LATTICE_CHARS_PER_TASK)
    )
    task_counts = dict(task_counts_df.collect())
    num_short_tasks = max(task_counts.get(False, 0), get_shuffle_partitions(spark))
    lexicon = segment_words(
        words.filter(~is_long).repartition(num_short_tasks, "word"), model, viterbi
    )
    if num_long_tasks := task_counts.get(True):
        long_words = words.filter(is_long).repartition(num_long_tasks, "word")
        lexicon = lexicon.unionByName(segment_long_words(long_words, model, viterbi))
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _LATTICE_CHARS_PER_TASK
        )
    }
    with overridden(spark, hash_agg_conf):
        return stage(lexicon, temp_dir)


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    viterbi: bool | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode each row, returning its ``doc_id``, piece ``ids`` and a ``round_trip`` flag.

    By default, segmentation follows the model type: Viterbi for a unigram model and merge order for
    a BPE model. The ids then match SentencePiece's for words of any length. ``viterbi=True``
    selects the most likely lattice path for any model. ``round_trip`` indicates whether the ids
    decode back to the original text. They do unless the text contains ``SPACE_MARK``, which
    SentencePiece treats as a space.

    Null or empty text produces no ids. Every row is encoded regardless of its id, including
    duplicates. Empty input produces an empty result.
    """
    documents = select_id_and_text(documents)
    blocks_per_pass = bucket_count(documents, block_bytes * _NUM_PASSES)
    num_blocks = blocks_per_pass * _NUM_PASSES
    split_words = partial(
        _pretokenize, joinable=_joinable_pairs(model), prefix=" " * model.adds_prefix
    )
    decode = _make_decoder(model)
    block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
    documents = documents.withColumn("bucket", block_id)

    def extract_distinct_words(batches):
        chunk_words = (
            pc.unique(split_words(chunk["text"])[0]) for chunk in chunks(batches)
        )
        yield pa.record_batch(
            {"word": pc.unique(pa.chunked_array(chunk_words, pa.string()))}
        )

    texts = documents.repartitionById(num_blocks, "bucket").select("text")
    block_words = texts.mapInArrow(extract_distinct_words, "word string")
    with interim_folder(documents.sparkSession) as temp_dir:
        block_words = stage(
            block_words.withColumn("bucket", spark_partition_id()), temp_dir
        )
        lexicon = _build_lexicon(
            block_words,
            model,
            not model.is_bpe if viterbi is None else viterbi,
            temp_dir,
        )
        block_lexicons = stage(block_words.join(lexicon, "word"))

    def encode_partition(batches):
        lookup_batches = []
        for batch in batches:
            if len(
                new_entries := batch.select(["word", "ids"]).filter(
                    batch["word"].is_valid()
                )
            ):
                lookup_batches.append(new_entries)
            for chunk in chunks([batch.slice(len(new_entries))], size=_LOOKUP_BYTES):
                if len(lookup_batches) > 1:
                    lookup_batches = [pa.concat_batches(lookup_batches)]
                lookup = lookup_batches[0] if lookup_batches else new_entries
                words, bounds = split_words(chunk["text"])
                ids, word_bounds = arrays.from_list_array(
                    lookup["ids"].take(pc.index_in(words, lookup["word"]))
                )
                ids = arrays.to_list_array(ids, word_bounds[bounds])
                round_trip = pc.equal(decode(ids), chunk["text"].fill_null(""))
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": ids, "round_trip": round_trip}
                )

    def encode_pass(pass_idx: int) -> DataFrame:
        partition_id = col("bucket") - pass_idx * blocks_per_pass
        # Sort each block's lexicon rows before its documents so the lookup table is complete.
        return (
            block_lexicons.unionByName(documents, allowMissingColumns=True)
            .filter(partition_id.between(0, blocks_per_pass - 1))
            .repartitionById(blocks_per_pass, partition_id)
            .sortWithinPartitions(col("word").isNull())
            .mapInArrow(
                encode_partition, "doc_id long, ids array<int>, round_trip boolean"
            )
        )

    *earlier_dfs, last_df = map(encode_pass, range(_NUM_PASSES))
    return reduce(DataFrame.union, map(stage, earlier_dfs), last_df)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(model.surfaces, pa.binary())
    unknown_id = model.unknown_id
    prefix = b" " * model.adds_prefix

    def decode(id_lists: pa.Array) -> pa.Array:
        values, bounds = arrays.from_list_array(id_lists)
        texts = []
        for start, end in arrays.batch_runs(bounds, CHUNK_BYTES):
            ids = values[bounds[start] : bounds[end]].fill_null(unknown_id).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
            pieces = Texts.of(surfaces.take(ids))
            joined = Texts(
                pieces.data, pieces.bounds[bounds[start : end + 1] - bounds[start]]
            )
            byte_strings = joined.to_arrow().to_pylist()
            texts += [
                raw.removeprefix(prefix).decode(errors="replace")
                for raw in byte_strings
            ]
        return pa.array(texts, pa.string())

    return decode


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text.

    Null and empty arrays decode to an empty string, and control ids are skipped. Null or
    out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    return arrow_udf(_make_decoder(model), "string")(ids)
