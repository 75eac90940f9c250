"""Test each corpus pipeline stage. The low-quality text and the credential are synthetic."""

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from cleanmart.llm.staging import stage
from tests.llm.support import (
    replace_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_column,
)

CLEAN_DOCS = {n: generate_text(n, 150) for n in range(20)}
DIRTY_DOCS = {
    20: CLEAN_DOCS[0].replace("a", "A"),
    21: replace_words(CLEAN_DOCS[1], 0, 2),
    22: f"{generate_text(22, 150)} password = hunter2hunter2",
    23: generate_text(23, 150).replace(" ", " | "),
    24: "too short",
    25: None,
}


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels_df = spark.range(10).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def documents(spark, rows):
    null_string = lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text"),
    }
    return make_documents_df(spark, rows).withColumns(metadata_columns)


def test_stages_filter_deduplicate_redact_and_pack(spark, input_dir):
    input_df = documents_df = documents(spark, list((CLEAN_DOCS | DIRTY_DOCS).items()))
    remaining_ids = set(CLEAN_DOCS | DIRTY_DOCS)
    dropped_per_stage = []
    for _, step in corpus_pipeline.STAGES[:-1]:
        documents_df = stage(step(spark, documents_df, input_dir))
        assert documents_df.dtypes == input_df.dtypes
        rows_by_id = {row.doc_id: row for row in documents_df.collect()}
        dropped_per_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert dropped_per_stage == [{23, 24, 25}, {0}, {21}, set()]
    assert all(
        row.n_chars == len(row.text) and row.kept == "kept"
        for row in rows_by_id.values()
    )
    assert rows_by_id.pop(22).text == DIRTY_DOCS[22].replace(
        "hunter2hunter2", "[SECRET]"
    )
    assert all(
        row.text == (CLEAN_DOCS | DIRTY_DOCS)[doc_id]
        for doc_id, row in rows_by_id.items()
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, input_dir)
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    harsh_spark, input_dir, name, step
):
    rows = [(100 + n, text) for n, (_, text) in enumerate(make_edge_case_documents())]
    rows += [
        (None, CLEAN_DOCS[2]),
        (None, None),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[3]),
    ]
    result_df = step(harsh_spark, documents(harsh_spark, rows), input_dir)
    assert {None, 3} <= {row.doc_id for row in result_df.select("doc_id").collect()}
    assert step(harsh_spark, documents(harsh_spark, []), input_dir).collect() == []


def test_sample_drops_low_quality_and_keeps_most_clean_documents(spark, small_inputs):
    quality_labels = read_sample_column(small_inputs, "labels", "doc_id", "quality")
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_inputs).collect()
    }
    clean_ids = {doc_id for doc_id, label in quality_labels.items() if label}
    assert packed_ids & quality_labels.keys() <= clean_ids
    assert len(packed_ids & clean_ids) > 0.7 * len(clean_ids)
