"""Input tables for the corpus jobs, each a Parquet file or directory under one input directory."""

from pyspark.sql import DataFrame, SparkSession

from cleanmart.session import apply_job_defaults
from cleanmart.sources.inputs import input_location

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its fixed schema."""
    reader = apply_job_defaults(spark).read.schema(CORPUS_SCHEMAS[name])
    return reader.parquet(input_location(input_dir, name))


def trusted_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality."""
    return read_table(spark, input_dir, "labels").filter("quality = 1").select("doc_id")
