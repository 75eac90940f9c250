"""Test connected components, PageRank and similarity joins against brute-force references."""

import random
import re
from collections import defaultdict
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql.functions import array, explode, greatest, lit

from cleanmart.operators.graph import connected_components, weighted_pagerank
from cleanmart.operators.rows import literal_rows
from cleanmart.operators.similarity import find_one_edit_edges, find_overlapping_sets
from cleanmart.plans.analytics.network import staffing_centrality
from cleanmart.plans.quality.duplicates import duplicate_employee_clusters
from tests import brute_force
from tests.support import to_multiset, stated, write_inputs


def groups_of(components_df):
    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


@pytest.mark.parametrize("load", [5, 1000])
@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_connected_components_of_path_star_and_random_graphs(request, session, load):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(400)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges += [(3000, 3000), (1, 0)]
    spark = request.getfixturevalue(session)
    components_df = connected_components(
        literal_rows(spark, edges, "a int, b int"), load
    )
    assert groups_of(components_df) == brute_force.components(edges)
    assert components_df.count() == len({node for edge in edges for node in edge})


def test_pagerank_is_unchanged_when_hubs_are_sharded(harsh_spark):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(20)] + [
        ("leaf1", "leaf2", 5),
        ("x", "y", 1),
    ]
    edges_df = literal_rows(harsh_spark, edges, "a string, b string, weight int")
    scores_df = weighted_pagerank(
        edges_df, iterations=5, checkpoint_every=2, ties_per_shard=3
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.pagerank(edges, 5), rel=1e-9
    )


def test_staffing_centrality(setting):
    spark, input_dir = setting
    assignments = stated(input_dir, "assignment_hours")
    edges = [(("employee", a), ("project", b), hours) for a, b, hours in assignments]
    scores = {
        row[:2]: row.score for row in staffing_centrality(spark, input_dir).collect()
    }
    assert scores == pytest.approx(brute_force.pagerank(edges, 20), rel=1e-9)


def test_overlap_of_random_sets(harsh_spark):
    rng = random.Random(2)
    sets = {
        n: {int(rng.expovariate(0.2)) for _ in range(rng.randint(1, 7))}
        for n in range(60)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= 2
    ]
    memberships = [(set_id, member) for set_id in sets for member in sets[set_id]]
    df = literal_rows(harsh_spark, memberships, "team int, person int")
    assert to_multiset(find_overlapping_sets(df, "team", "person")) == to_multiset(
        expected
    )


def test_member_of_every_set_generates_no_candidate_pairs(spark):
    # Enumerating all pairs of these sets would produce twenty billion rows.
    person_col = explode(array(lit(-1), greatest("id", lit(1)))).alias("person")
    pairs_df = find_overlapping_sets(
        spark.range(200_000).select("id", person_col), "id", "person"
    )
    assert to_multiset(pairs_df) == to_multiset([(0, 1, 2, 1.0)])


def test_one_edit_edge_components_match_brute_force(spark):
    rng = random.Random(3)
    texts = {"".join(rng.choices("ab:1😀", k=rng.randint(3, 6))) for _ in range(200)}
    base = "".join(rng.choices("abc ", k=90))
    texts |= {
        base,
        base[:-1],
        "x" + base[1:],
        base[:45] + "x" + base[45:],
        "xx" + base,
        base[::-1],
    }
    expected_edges = [
        pair for pair in combinations(texts, 2) if brute_force.edit_distance(*pair) == 1
    ]
    df = literal_rows(
        spark, [(text, text) for text in texts], "node string, text string"
    )
    actual_edges = find_one_edit_edges(df, "node", "text").collect()
    assert brute_force.components(actual_edges) == brute_force.components(
        expected_edges
    )


def test_very_long_texts_are_compared_without_truncation(spark):
    base = "".join(random.Random(4).choices("abc ", k=200_000))
    texts = [base, base[:150_000] + "x" + base[150_000:], base[:-2] + "xx"]
    df = literal_rows(spark, enumerate(texts), "node int, text string")
    assert to_multiset(find_one_edit_edges(df, "node", "text")) == to_multiset([(1, 0)])


def expected_clusters(input_dir):
    names = {
        key: name
        for key, name, _ in stated(input_dir, "dim_employees")
        if name is not None
    }
    normalized = {
        key: re.sub(" +", " ", name.lower()).strip(" ") for key, name in names.items()
    }
    edges = [
        (a, b)
        for a, b in combinations_with_replacement(
            [key for key in normalized if normalized[key]], 2
        )
        if abs(len(normalized[a]) - len(normalized[b])) < 2
        and brute_force.edit_distance(normalized[a], normalized[b]) < 2
    ]
    clusters = [
        cluster for cluster in brute_force.components(edges) if len(cluster) > 1
    ]
    return [(key, names[key], min(ids), len(ids)) for ids in clusters for key in ids]


def test_duplicate_employee_clusters(setting):
    spark, input_dir = setting
    assert to_multiset(duplicate_employee_clusters(spark, input_dir)) == to_multiset(
        expected_clusters(input_dir)
    )


def test_identical_names_are_clustered_without_pairwise_comparison(spark, tmp_path):
    employees = [(f"E{i:06}", "Agency Temp", None) for i in range(100_000)]
    employees += [("A", "agency  temps", None), ("B", "Bo", None)]
    members_df = duplicate_employee_clusters(
        spark, write_inputs(tmp_path, employees=employees)
    )
    clusters_df = members_df.groupBy("cluster_id", "cluster_size").count()
    assert to_multiset(clusters_df) == to_multiset([("A", 100_001, 100_001)])
