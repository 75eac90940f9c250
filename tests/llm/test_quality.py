"""Test the quality rules against reference counts and the classifier on held-out labels."""

from collections import Counter
from itertools import pairwise
from math import log
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from cleanmart.llm import queries
from cleanmart.llm.quality_classifier import (
    dual_coordinate_descent,
    score_quality,
    train_classifier,
)
from cleanmart.llm.quality_rules import fit_log_ratios, apply_quality_rules
from tests.llm.support import (
    replace_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_column,
    read_sample_texts,
    split_words,
)
from tests.support import to_multiset

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_corrupted_text(seed):
    """Generate low-quality text by inserting a pipe character between words."""
    return generate_text(seed, 80).replace(" ", " | ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_counts_match_reference_for_edge_cases_and_threshold_boundaries(harsh_spark):
    def make_numeric_text(count):
        return " ".join(map(str, range(count)))

    boundary_texts = [
        make_numeric_text(49),
        make_numeric_text(50),
        "a " * 50 + make_numeric_text(50),
        "a " * 51 + make_numeric_text(50),
    ]
    rows = make_edge_case_documents() + [(None, text) for text in boundary_texts * 2]
    documents_df = make_documents_df(harsh_spark, rows)
    result_df = apply_quality_rules(
        documents_df, fit_log_ratios(documents_df, documents_df.limit(0))
    )
    assert to_multiset(result_df.select("doc_id", *COUNTS)) == to_multiset(
        (i, *counted(text)) for i, text in rows
    )
    assert result_df.filter(
        "log_ratio != 0 OR kept = base_failed OR given != 'given'"
    ).isEmpty()


def test_log_ratio_matches_multinomial_log_likelihood_ratio(spark):
    rows = [(n, generate_text(n, 60)) for n in range(6)] + [
        (n, generate_corrupted_text(n)) for n in (6, 7)
    ]
    ngrams = {}
    for doc_id, text in rows:
        words = split_words(text)
        shapes = [
            f"{word == '|'} {word == prev_word}"
            for prev_word, word in pairwise([None, *words])
        ]
        ngrams[doc_id] = [*words, *pairwise(words), *shapes, *pairwise(shapes)]
    raw_counts = Counter(sum(ngrams.values(), []))
    target_counts = Counter(ngrams[0] + ngrams[1] + ngrams[2])
    scale = target_counts.total() / raw_counts.total()

    documents_df = make_documents_df(spark, rows)
    trusted_df = make_documents_df(
        spark, [(doc_id, "") for doc_id in (0, 1, 1, 2, None, 99)]
    )
    for row in apply_quality_rules(
        documents_df, fit_log_ratios(documents_df, trusted_df, 22, prior=8)
    ).collect():
        log_ratios = [
            log((target_counts[ngram] + 8) / (raw_counts[ngram] * scale + 8))
            for ngram in ngrams[row.doc_id]
        ]
        assert row.log_ratio == pytest.approx(np.mean(log_ratios), abs=2e-3)
        assert row.kept == (row.doc_id < 6)


@pytest.mark.parametrize("size", ["small", "medium"])
def test_rules_keep_clean_and_drop_low_quality_sample_documents(spark, request, size):
    input_dir = request.getfixturevalue(f"{size}_inputs")
    texts = read_sample_texts(input_dir)
    quality_labels = read_sample_column(input_dir, "labels", "doc_id", "quality")
    result_df = queries.quality_rule_results(spark, input_dir)
    assert result_df.columns[:8] == ["doc_id", *COUNTS, "kept"]
    rows = result_df.collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        i: counted(text) for i, text in texts.items()
    }
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    assert confusion_matrix[None, False] <= 0.15 * confusion_matrix[None, True]


def test_duplicate_text_counts_once_and_is_trusted_if_any_copy_is_trusted(harsh_spark):
    rows = [(n, generate_text(n, 60)) for n in range(6)] + [
        (6, generate_corrupted_text(6))
    ]
    duplicates = [(doc_id, rows[0][1]) for doc_id in (100, 101, 0, None, None)] + [
        rows[6]
    ] * 9
    expected = fit_log_ratios(
        make_documents_df(harsh_spark, rows), make_documents_df(harsh_spark, rows[:3])
    )
    trusted_df = make_documents_df(harsh_spark, rows[1:3] + duplicates[:1])
    assert np.array_equal(
        fit_log_ratios(make_documents_df(harsh_spark, rows + duplicates), trusted_df),
        expected,
    )


@pytest.mark.parametrize("labelled", [False, True], ids=["unlabelled", "labelled"])
@pytest.mark.parametrize("changes", [0, 2], ids=["exact", "near"])
def test_keeps_clean_text_duplicated_in_a_third_of_rows(
    spark, medium_inputs, tmp_path, changes, labelled
):
    texts = read_sample_texts(medium_inputs)
    quality_labels = read_sample_column(medium_inputs, "labels", "doc_id", "quality")
    clean_ids = {
        doc_id
        for doc_id, label in quality_labels.items()
        if label and not counted(texts[doc_id])[-1]
    }
    original_text = next(
        texts[n] for n in sorted(clean_ids) if 100 < len(split_words(texts[n])) < 500
    )
    # The duplicates and their replacement words are synthetic test data.
    duplicates = {
        10**6 + n: replace_words(original_text, n, changes)
        for n in range(len(texts) // 2)
    }
    all_labels = quality_labels | dict.fromkeys(duplicates if labelled else (), 1)
    spark.createDataFrame(
        list(all_labels.items()), "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = make_documents_df(spark, list((texts | duplicates).items()))
    result_df = corpus_pipeline.keep_good_documents(spark, documents_df, str(tmp_path))
    retained_ids = {row.doc_id for row in result_df.select("doc_id").collect()}
    assert retained_ids >= duplicates.keys()
    assert retained_ids & quality_labels.keys() == clean_ids


def test_dual_coordinate_descent_converges_to_known_optimum():
    examples = [np.array([0]), np.array([1])]
    ratios = np.array([2.0, -3.0])
    weights, intercept = dual_coordinate_descent(
        examples, [1, -1], ratios, cost=10, tolerance=1e-9
    )
    assert [*weights, intercept] == pytest.approx([1, 1, 0], abs=1e-6)
    weights, intercept = dual_coordinate_descent(
        examples, [1, -1], ratios, cost=0.25, tolerance=1e-9
    )
    assert [*weights, intercept] == pytest.approx([0.25, 0.25, 0], abs=1e-6)


def test_sample_scores_are_accurate_on_held_out_labels(spark, medium_inputs):
    quality_labels = read_sample_column(medium_inputs, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, medium_inputs).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_sample_texts(medium_inputs)
    )
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row.held_out and quality_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, small_inputs, tmp_path):
    spark.read.parquet(f"{small_inputs}/documents.parquet").repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_quality = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = spark.read.parquet(f"{small_inputs}/labels.parquet").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    expected_df = queries.quality_scores(spark, small_inputs)
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        expected_df
    )


def test_classifier_handles_edge_case_texts_and_labels(harsh_spark):
    examples = [
        (100 + n, generate_corrupted_text(n) if n % 2 else generate_text(n, 80))
        for n in range(40)
    ]
    documents_df = make_documents_df(
        harsh_spark,
        make_edge_case_documents()
        + examples * 2
        + [(None, generate_corrupted_text(50))],
    )
    labels = [(100 + n, 1 - n % 2) for n in range(30)] + [
        (101, 1),
        (None, 1),
        (3, None),
        (-5, 0),
    ]
    classifier = train_classifier(
        documents_df, make_labels_df(harsh_spark, labels), max_examples=20
    )
    rows = (
        score_quality(documents_df, classifier)
        .select("doc_id", "score", "predicted")
        .collect()
    )
    assert len(rows) == documents_df.count() and all(
        0 <= row.score <= 1 for row in rows
    )
    unseen_predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.doc_id in (None, *range(130, 140))
    }
    assert unseen_predictions == {None: 0} | {n: 1 - n % 2 for n in range(130, 140)}


def test_handles_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df)).collect()
        == []
    )
    untrained_classifier = train_classifier(empty_df, make_labels_df(spark, []))
    assert score_quality(empty_df, untrained_classifier).collect() == []
    assert (
        score_quality(make_documents_df(spark, [(1, "a b")]), untrained_classifier)
        .first()
        .score
        == 0.5
    )
