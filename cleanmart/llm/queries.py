"""Jobs that run each corpus operator on a full input table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    size,
    transform,
)

from cleanmart.llm.corpus import read_table, trusted_ids
from cleanmart.llm.exact_dedup import DedupStream, sha256
from cleanmart.llm.html_extraction import extract_main_text
from cleanmart.llm.jaccard_join import JaccardJoin
from cleanmart.llm.packing import pack_sequences, training_costs
from cleanmart.llm.quality_classifier import score_quality, train_classifier
from cleanmart.llm.quality_rules import fit_log_ratios, apply_quality_rules
from cleanmart.llm.secret_scan import (
    PATTERNS,
    samples_from_corpus,
    scan_secrets,
    train_markov_chains,
)
from cleanmart.llm.sentence_pieces import encode_pieces
from cleanmart.llm.substring_dedup import remove_repeated_words
from cleanmart.llm.suffix_dedup import remove_repeated_bytes
from cleanmart.llm.texts import select_id_and_text
from cleanmart.llm.vocabularies import PieceModel, count_tokens, tokenizer_file
from cleanmart.sources.inputs import input_location
from cleanmart.sources.scratch import new_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE_SIZES = (512, 1024, 2048, 4096, 8192)


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return select_id_and_text(read_table(spark, input_dir, "documents"))


def sentence_pieces(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    viterbi: bool | None = None,
) -> DataFrame:
    """Tokenize each document with the SentencePiece model and report whether it round-trips."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(_read_texts(spark, input_dir), model, viterbi).select(
        "doc_id", "ids", size("ids").alias("n_tokens"), "round_trip"
    )


def viterbi_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize each document using Viterbi segmentation instead of the model's BPE merges."""
    return sentence_pieces(spark, input_dir, viterbi=True)


def quality_rule_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents similar to those labelled as high quality."""
    documents = _read_texts(spark, input_dir)
    results = apply_quality_rules(
        documents, fit_log_ratios(documents, trusted_ids(spark, input_dir))
    )
    return results.select(*results.drop("text", "log_ratio").columns, "log_ratio")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = _read_texts(spark, input_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, input_dir, "labels").filter(~held_out)
    classifier = train_classifier(
        documents, labels.withColumnRenamed("quality", "label")
    )
    return score_quality(documents, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    stream = DedupStream(
        spark, input_location(input_dir, "documents"), new_scratch_folder(spark)
    )
    return stream.verdicts().drop("locator").withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin.of(
        _read_texts(spark, input_dir), width=3, threshold=0.9
    ).components()


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list the secrets in each document. Pattern spans cover the full match."""
    documents = _read_texts(spark, input_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    chains = train_markov_chains(samples_from_corpus(documents))
    return scan_secrets(documents, chains, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha256(format_spans(filter_by_kind(*PATTERNS))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def duplicate_byte_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document removal stats for substrings of 50+ bytes seen in earlier documents."""
    return remove_repeated_bytes(_read_texts(spark, input_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha256(col("kept_bytes")).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, input_dir, "pages"))
    return extracted.drop("html").withColumn("n_chars", length("text").cast("long"))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Count each document's tokens and pack them into sequences of ``SEQUENCE_SIZES``."""
    token_counts = count_tokens(
        documents, tokenizer_file(PACKING_VOCABULARY, tokenizer_dir)
    )
    return pack_sequences(token_counts, training_costs(SEQUENCE_SIZES))


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    return pack_documents(_read_texts(spark, input_dir), tokenizer_dir)


def repeated_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document removal stats for spans of 13+ words seen in earlier documents."""
    return remove_repeated_words(_read_texts(spark, input_dir), min_words=13).select(
        "doc_id", "n_words", "n_removed", sha256(col("kept_text")).alias("kept_sha256")
    )
