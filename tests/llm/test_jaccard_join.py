"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cleanmart.llm import arrays, queries, shingles
from cleanmart.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from cleanmart.llm.signature_tree import Traversal, build_tree, build_leaves
from tests.llm.support import (
    ascii_lower,
    replace_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
    split_words,
)
from tests.support import to_multiset

COMMON_CELL_MASK = np.arange(1 << shingles.CELL_BITS) % 3 == 0


def shingle_sets(rows, width):
    def to_shingles(words):
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        }

    return {
        doc_id: to_shingles(split_words(ascii_lower(text))) - {()}
        for doc_id, text in rows
    }


def find_similar_pairs(sets, percent):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    unions = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in unions
        if 100 * overlap >= percent * union
    ]


def brute_force(rows, width, percent):
    sets = shingle_sets(rows, width)
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b, _ in find_similar_pairs(sets, percent):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(component))
        for doc_id, component in components.items()
    ]


def make_near_duplicate_documents():
    """Generate near duplicates of varying similarity, sliding windows, and texts sharing a prefix."""
    near_duplicates = [
        replace_words(generate_text(1, 100), n, n % 7) for n in range(120)
    ]
    sliding_windows = [
        " ".join(generate_text(2, 400).split()[4 * n : 4 * n + 100]) for n in range(40)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(10 + n, n)}" for n in range(40)
    ]
    return [
        (n * 37 % 211, text)
        for n, text in enumerate(
            near_duplicates + sliding_windows + shared_prefix_texts
        )
    ]


def test_handles_edge_case_texts(harsh_spark):
    components_df = JaccardJoin.of(
        make_documents_df(harsh_spark, make_edge_case_documents()), 3, 0.9
    ).components()
    assert to_multiset(components_df) == to_multiset(
        brute_force(make_edge_case_documents(), 3, 90)
    )


@pytest.mark.parametrize(
    ("width", "percent", "tile"), [(3, 90, 2000), (5, 80, 2000), (1, 50, 10**6)]
)
def test_components_and_pairs_match_brute_force_across_tiles(
    spark, width, percent, tile
):
    rows = make_near_duplicate_documents()
    join = JaccardJoin.of(make_documents_df(spark, rows), width, percent / 100, tile)
    assert to_multiset(join.components()) == to_multiset(
        brute_force(rows, width, percent)
    )

    sets = shingle_sets(rows, width)
    class_ids = {row.doc_id: row.class_id for row in join.members.collect()}
    assert class_ids == {a: min(b for b in sets if sets[b] == sets[a]) for a in sets}
    assert to_multiset(join.pairs()) == to_multiset(
        find_similar_pairs({a: sets[a] for a in class_ids.values()}, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_numeric_text(start, end):
        return " ".join(map(str, range(start, end)))

    rows = [
        (1, make_numeric_text(0, 12)),
        (2, make_numeric_text(0, 11)),
        (3, make_numeric_text(50, 61)),
        (4, make_numeric_text(50, 60)),
    ]
    components_df = JaccardJoin.of(make_documents_df(spark, rows), 3, 0.9).components()
    assert to_multiset(components_df) == to_multiset(
        [(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4)]
    )


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark):
    text = generate_text(1, 200)
    expected_rows = [(None, text), (1, text), (1, text), (3, None), (4, "")]
    documents_df = make_documents_df(
        spark,
        [
            *expected_rows,
            (2, replace_words(text, 1, 1)),
            (2, replace_words(text, 1, 1)),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        make_documents_df(spark, expected_rows)
    )
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, max_examples=300, database=None)
@given(st.integers(1, 400), st.floats(0, 1), st.integers(20, 100), st.integers(0, 99))
def test_sets_at_threshold_share_a_join_key(overlap, split_ratio, percent, seed):
    n_unshared = overlap * (100 - percent) // percent
    tokens = arrays.mix_hash64(np.arange(overlap + n_unshared) + 10_000 * seed)
    n_left_only = round(split_ratio * n_unshared)
    sets = [tokens[: n_left_only + overlap], tokens[n_left_only:]]
    bounds = arrays.lengths_to_bounds([len(token_set) for token_set in sets])
    threshold = Fraction(percent, 100)
    keys, bounds = shingles.part_keys(
        np.concatenate(sets), bounds, COMMON_CELL_MASK, threshold
    )
    assert set(keys[: bounds[1]]) & set(keys[bounds[1] :])


def test_traversal_prunes_dissimilar_or_already_connected_groups():
    texts = [
        replace_words(generate_text(n % 2, 200 + n % 2), n, 1) for n in range(1000)
    ]
    threshold = Fraction(9, 10)
    traversal = Traversal(threshold, spanning=True)
    tree = build_tree(build_leaves(*shingles.exact_sets(pa.array(texts), 3), threshold))
    assert len(list(traversal.within(tree))) == 998
    assert traversal.comparisons < 10_000


def test_sample_matches_brute_force(spark, medium_inputs):
    expected = brute_force(read_sample_texts(medium_inputs).items(), 3, 90)
    assert to_multiset(queries.near_duplicates(spark, medium_inputs)) == to_multiset(
        expected
    )
