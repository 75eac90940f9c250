"""Test byte- and word-level substring deduplication against a brute-force reference."""

from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from cleanmart.llm import queries
from cleanmart.llm.passages import Block
from cleanmart.llm.substring_dedup import (
    ReferenceIndex,
    long_factors,
    remove_repeated_words,
)
from cleanmart.llm.suffix_dedup import group_suffixes_by_prefix, remove_repeated_bytes
from cleanmart.llm.texts import Texts, Words
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    make_overlapping_documents,
    generate_text,
    read_sample_texts,
    stated,
    split_words,
)
from tests.support import to_multiset


def brute_force(tokens_by_id: dict, width: int) -> dict:
    """Return each document's token count, removed token count, removed spans and kept tokens."""
    first_doc_by_window, result = {}, {}
    for doc_id, tokens in sorted(tokens_by_id.items()):
        removed = [False] * len(tokens)
        for start in range(len(tokens) - width + 1):
            if (
                first_doc_by_window.setdefault(tokens[start : start + width], doc_id)
                < doc_id
            ):
                removed[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token
            for token, is_removed in zip(tokens, removed, strict=True)
            if not is_removed
        ]
        result[doc_id] = (
            len(tokens),
            sum(removed),
            [(run[0], run[-1] + 1) for run in runs],
            kept_tokens,
        )
    return result


def assert_bytes_match(spark, rows, width, **options):
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows), width, **options
    ).collect()
    assert len(actual) == len(rows)
    assert {
        row.doc_id: (
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.spans)),
            list(row.kept_bytes),
        )
        for row in actual
    } == brute_force({doc_id: (text or "").encode() for doc_id, text in rows}, width)


def assert_words_match(spark, rows, width, **options):
    actual = remove_repeated_words(
        make_documents_df(spark, rows), width, **options
    ).collect()
    assert len(actual) == len(rows)
    assert all(row.kept_text == " ".join(split_words(row.kept_text)) for row in actual)
    assert {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            [*map(tuple, row.spans)],
            split_words(row.kept_text),
        )
        for row in actual
    } == brute_force({doc_id: tuple(split_words(text)) for doc_id, text in rows}, width)


def test_edge_case_texts(harsh_spark):
    assert_bytes_match(harsh_spark, make_edge_case_documents(), 50)
    assert_words_match(harsh_spark, make_edge_case_documents(), 13)


@pytest.mark.parametrize("width", [1, 7, 50])
def test_overlapping_byte_excerpts(spark, width):
    assert_bytes_match(spark, make_overlapping_documents(width, 150, "ab é", ""), width)


@pytest.mark.parametrize("width", [1, 5, 13])
def test_overlapping_word_excerpts(spark, width):
    assert_words_match(
        spark, make_overlapping_documents(width, 150, ["a", "A", "ab", "b"], " "), width
    )


@pytest.mark.parametrize(
    ("matches", "width"), [(assert_bytes_match, 50), (assert_words_match, 13)]
)
def test_boilerplate_line_does_not_skew_buckets(spark, monkeypatch, matches, width):
    line = " so" * 9 + " "
    rows = [
        (n, line.join(generate_text(n % 290 + 1000 * k, 2) for k in range(9)))
        for n in range(300)
    ]
    df_class = type(spark.range(0))
    bucket_sizes = []
    original_repartition = df_class.repartitionById

    def repartition_spy(df, num_buckets, column):
        bucket_sizes.extend([0] * num_buckets)
        for row in df.collect():
            bucket_sizes[row.bucket] += sum(map(len, filter(None, row.text)))
        return original_repartition(df, num_buckets, column)

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    matches(spark, rows, width, bucket_bytes=12_000)
    assert max(bucket_sizes) <= 24_000


@pytest.mark.parametrize(
    ("matches", "width"), [(assert_bytes_match, 50), (assert_words_match, 13)]
)
def test_passages_are_split_across_shuffles(spark, monkeypatch, matches, width):
    df_class = type(spark.range(0))
    shuffle_sizes = []
    original_repartition = df_class.repartitionById

    def repartition_spy(df, num_buckets, column):
        shuffle_sizes.append(
            sum(len(text or b"") for row in df.collect() for text in row.text)
        )
        return original_repartition(df, num_buckets, column)

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    matches(
        spark,
        [(n, generate_text(n % 50, 200)) for n in range(60)],
        width,
        bucket_bytes=40_000,
    )
    assert max(shuffle_sizes) < 0.7 * sum(shuffle_sizes)


def test_result_is_independent_of_bucket_count(spark):
    assert_words_match(
        spark,
        make_overlapping_documents(3, 60, list("abcdefgh"), " "),
        13,
        bucket_bytes=4_000,
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_null_ids_duplicate_rows_and_empty_tables(spark, remove):
    text = generate_text(1, 30)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "x")]
    result = remove(make_documents_df(spark, rows)).collect()
    actual = [
        (doc_id, n_removed == size, n_removed > 0)
        for doc_id, size, n_removed, *_ in result
    ]
    assert to_multiset(actual) == {
        (None, False, False): 1,
        (1, False, False): 2,
        (2, True, True): 3,
    }
    assert remove(make_documents_df(spark, [])).collect() == []


def test_radix_passes_keep_only_duplicate_windows():
    data = np.frombuffer(b"0123456789abcdefX0123456789abcdefY", np.uint8)
    suffixes, group_offsets = group_suffixes_by_prefix(
        data, np.arange(20), np.array([0, 20]), depth=15
    )
    assert [sorted(group) for group in np.split(suffixes, group_offsets[1:-1])] == [
        [0, 17],
        [1, 18],
    ]


def test_finds_duplicate_across_factor_boundary():
    texts = Texts.of(pa.array(["a b c d", "c d e", "a b c d e f"]))
    factors = long_factors(Block(texts, np.array([1, 2, 3]), np.zeros(3)), width=3)
    assert np.transpose(factors).tolist() == [[2, 0, 4], [2, 2, 5]]


def test_hash_collisions_do_not_cause_false_matches():
    words = Words.of(Texts.of(pa.array(["a b c", "x y z", "x y z q"])))
    index = ReferenceIndex(words, np.zeros(10, np.uint64), width=2)
    sources, lengths = index.earliest_matches(np.array([3, 6, 8]))
    assert (sources.tolist(), lengths.tolist()) == ([3, 3, 8], [0, 3, 0])


def test_byte_deduplication_on_sample(spark, medium_inputs):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_texts(medium_inputs).items()
    }
    assert to_multiset(
        queries.duplicate_byte_stats(spark, medium_inputs)
    ) == to_multiset(
        (doc_id, size, n_removed, len(spans), sha256(bytes(kept_bytes)).hexdigest())
        for doc_id, (size, n_removed, spans, kept_bytes) in brute_force(
            texts, 50
        ).items()
    )


def test_word_deduplication_on_sample(spark, medium_inputs):
    expected = stated(medium_inputs, "repeated_words")
    assert to_multiset(queries.repeated_words(spark, medium_inputs)) == to_multiset(
        expected
    )
