"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. The first two stages remove null, empty and
duplicate texts. A document with a null ID is never treated as a near-duplicate, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from cleanmart.llm.corpus import read_table, trusted_ids
from cleanmart.llm.exact_dedup import drop_exact_duplicates
from cleanmart.llm.jaccard_join import drop_near_duplicates
from cleanmart.llm.quality_rules import fit_log_ratios, apply_quality_rules
from cleanmart.llm.queries import pack_documents
from cleanmart.llm.secret_scan import (
    samples_from_corpus,
    scan_secrets,
    train_markov_chains,
)
from cleanmart.llm.staging import stage

SECRET_MASK = "[SECRET]"


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so an operator's output cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or dissimilar to the trusted documents."""
    log_ratios = fit_log_ratios(docs, trusted_ids(spark, sf_dir))
    return (
        apply_quality_rules(_nest_original_row(docs), log_ratios)
        .filter("kept")
        .select("row.*")
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring ASCII case and keeping the largest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace detected secrets with ``SECRET_MASK`` and recompute ``n_chars`` for changed texts."""
    markov_chains = train_markov_chains(samples_from_corpus(docs))
    scanned_df = scan_secrets(_nest_original_row(docs), markov_chains, mask=SECRET_MASK)
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("row.n_chars"))
    masked_row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return scanned_df.select(masked_row.alias("row")).select("row.*")


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a packed training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
