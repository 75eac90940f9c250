"""Test sequence packing against a brute-force best-fit search and the packing invariants."""

import random
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from cleanmart.llm import queries
from cleanmart.llm.packing import best_fit, pack_sequences, training_costs
from cleanmart.llm.vocabularies import count_tokens, tokenizer_file
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    read_sample_texts,
)
from tests.support import to_multiset


def token_counts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def check_packing_utilization(chunks, sizes) -> float:
    """Assert each sequence has no gaps and uses the smallest size that fits. Return utilization."""
    sequences = defaultdict(list)
    for chunk in chunks:
        assert (chunk.sequence_id is None) == (chunk.n_tokens == 0)
        sequences[chunk.sequence_id].append(chunk)
    sequences.pop(None, None)
    for sequence_chunks in sequences.values():
        used_tokens = 0
        for chunk in sorted(sequence_chunks, key=lambda chunk: chunk.offset):
            assert chunk.offset == used_tokens
            used_tokens += chunk.n_tokens
        assert {chunk.capacity for chunk in sequence_chunks} == {
            min(s for s in sizes if s >= used_tokens)
        }
    total_capacity = sum(
        sequence_chunks[0].capacity for sequence_chunks in sequences.values()
    )
    return sum(chunk.n_tokens for chunk in chunks) / total_capacity


def test_best_fit_allocates_cheapest_size_then_shrinks_to_fit():
    costs = {4: 6, 8: 8, 16: 20}
    assert best_fit([12, 6, 5, 3, 3, 3, 2], costs) == (
        [0, 1, 2, 2, 0, 3, 1],
        [0, 0, 0, 5, 12, 0, 6],
        [16, 8, 8, 4],
    )


def test_best_fit_picks_smallest_remaining_capacity_that_fits():
    rng = random.Random(0)
    lengths = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    sequence_ids, _, _ = best_fit(lengths, {100: 1})
    remaining = []
    for length, sequence_id in zip(lengths, sequence_ids, strict=True):
        if not any(capacity >= length for capacity in remaining):
            remaining.append(100)
        assert remaining[sequence_id] == min(
            capacity for capacity in remaining if capacity >= length
        )
        remaining[sequence_id] -= length


def test_packs_edge_case_token_counts_across_shards(spark):
    rows = [(n, n % 16 + 1) for n in range(300)] + [(None, 5), (7, 8), (7, 8)]
    rows += [(400, None), (401, 0), (402, -3), (403, 32), (404, 1607)]
    schema = "doc_id long, n_tokens int, start string"
    documents_df = spark.createDataFrame([(*row, "x") for row in rows], schema)
    costs = training_costs([4, 8, 16])
    chunks = pack_sequences(documents_df, costs, pieces_per_shard=100).collect()
    assert check_packing_utilization(chunks, costs) > 0.9
    assert to_multiset(chunk[:3] for chunk in chunks) == to_multiset(
        (doc_id, start, max(min((count or 0) - start, 16), 0))
        for doc_id, count in rows
        for start in range(0, max(count or 0, 1), 16)
    )
    assert to_multiset(
        pack_sequences(documents_df.repartition(5), costs, 100)
    ) == to_multiset(chunks)
    assert pack_sequences(documents_df.limit(0), costs).collect() == []


def test_counts_tokens_in_edge_case_texts(spark):
    rows = [*make_edge_case_documents(), (None, "<|endoftext|>")]
    ids, texts = zip(*rows, strict=True)
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_file(queries.PACKING_VOCABULARY)
    )
    assert to_multiset(counts_df) == to_multiset(
        zip(ids, token_counts(texts), strict=True)
    )


def test_counts_tokens_in_long_whitespace_runs(spark):
    texts = ["a" + "\n" * 1_200_001 + "b", " " * 1_200_000]
    texts += [
        f"a{whitespace * count}b" for whitespace in " \n" for count in range(1022, 1029)
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    counts_df = count_tokens(documents_df, tokenizer_file(queries.PACKING_VOCABULARY))
    assert to_multiset(counts_df) == to_multiset(enumerate(token_counts(texts)))


def test_sample_packs_all_tokens_with_high_utilization(spark, medium_inputs):
    texts = read_sample_texts(medium_inputs)
    tokens_per_doc = Counter()
    chunks = queries.packed_sequences(spark, medium_inputs).collect()
    for chunk in chunks:
        tokens_per_doc[chunk.doc_id] += chunk.n_tokens
    assert tokens_per_doc == dict(zip(texts, token_counts(texts.values()), strict=True))
    assert check_packing_utilization(chunks, queries.SEQUENCE_SIZES) > 0.99
