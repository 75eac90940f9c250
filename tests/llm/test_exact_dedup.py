"""Test streaming exact deduplication against a reference that groups by the full text."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from cleanmart.llm import queries
from cleanmart.llm.exact_dedup import DedupStream, drop_exact_duplicates
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    make_edge_case_documents,
    stated,
    write_documents,
)
from tests.support import to_multiset


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.fixture
def corpus(tmp_path):
    return tmp_path / "a corpus"


def stream(spark, corpus, **options):
    return DedupStream(spark, str(corpus), str(corpus.parent / "state"), **options)


def test_handles_edge_case_texts_and_large_duplicate_group(harsh_spark, corpus):
    rows = make_edge_case_documents() + [(1000 + n, "Same") for n in range(2000)]
    write_documents(corpus / "all.parquet", rows)
    assert to_multiset(
        stream(harsh_spark, corpus).verdicts().drop("locator")
    ) == to_multiset(brute_force(rows))


def test_state_persists_across_batches_and_restarts(spark, corpus):
    batches = [[(5, "a"), (1, "b")], [(2, "A"), (3, "c")], [(9, "B"), (4, "a")]]
    for batch_index, rows in enumerate(batches[:2]):
        write_documents(corpus / f"{batch_index}.parquet", rows)
    stream(spark, corpus, files_per_batch=1).catch_up()
    write_documents(corpus / "late.parquet", batches[2])

    restarted_stream = stream(spark, corpus)
    for _ in range(2):
        assert to_multiset(restarted_stream.verdicts().drop("locator")) == to_multiset(
            brute_force(sum(batches, []))
        )
    state_df = restarted_stream.remembered().select(
        "keeper.doc_id", "keeper.locator.row", "copies"
    )
    assert to_multiset(state_df) == to_multiset([(5, 0, 3), (9, 0, 2), (3, 1, 1)])
    assert (
        "RocksDBStateStoreProvider" in (corpus.parent / "state/offsets/0").read_text()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, corpus):
    rows = [
        (1, "aa"),
        (2, "bb"),
        (3, "AA"),
        (4, "cc"),
        (5, "bb"),
        (6, None),
        (7, ""),
        (8, "x"),
    ]
    write_documents(corpus / "all.parquet", rows)
    weak_hash_stream = stream(spark, corpus, digest=lambda content: length(content) % 2)
    result_df = weak_hash_stream.verdicts().drop("digest", "locator")
    assert to_multiset(result_df) == to_multiset(row[:4] for row in brute_force(rows))


def test_keeps_one_full_row_per_text_with_duplicate_rows_and_null_ids(spark):
    documents_df = make_documents_df(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, None)]
    )
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        make_documents_df(spark, [(1, "a"), (None, "b"), (2, None)])
    )
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_matches_reference_sql_without_python_udfs(spark, medium_inputs):
    result_df = queries.exact_copies(spark, medium_inputs)
    assert to_multiset(result_df) == to_multiset(stated(medium_inputs, "exact_copies"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
