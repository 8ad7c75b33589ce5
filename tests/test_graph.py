"""Test traversals, connected components and community detection on graphs with known results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from shelfwise.operators import graph
from shelfwise.operators.communities import detect_communities
from shelfwise.plans.network import book_communities
from shelfwise.plans.similarity_sql import LINKS_OF_ALL_AGES
from tests.support import to_multiset, create_df, run_sql, get_sample_dir


def create_edges_df(spark, edges, weights=None):
    rows = [
        (*sorted(edge), weight)
        for edge, weight in zip(edges, weights or [1.0] * len(edges))
    ]
    return create_df(spark, "isbn1 string, isbn2 string, similarity double", rows)


def test_find_clusters_handles_long_chains_and_hubs(spark):
    nodes = [f"{i:03d}" for i in range(300)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:120]
    ordered_chain = sorted(nodes[120:200])
    star, isolated_pair = nodes[200:298], nodes[298:]
    edges = [*pairwise(chain), *pairwise(ordered_chain), tuple(isolated_pair)]
    edges += [(star[0], leaf) for leaf in star[1:]]
    degrees = Counter(book for edge in edges for book in edge)
    expected = [
        (book, min(cluster), len(cluster), degrees[book])
        for cluster in (chain, ordered_chain, star, isolated_pair)
        for book in cluster
    ]
    assert to_multiset(
        graph.find_clusters(create_edges_df(spark, edges))
    ) == to_multiset(expected)


def test_shortest_paths_break_ties_by_smallest_predecessor(spark):
    edges_df = create_edges_df(
        spark, ["sa", "sb", "ab", "ac", "bc", "cd", "de", "ef", "bf", "xy"]
    )
    assert to_multiset(graph.find_shortest_paths(edges_df, "s")) == to_multiset(
        [("s", 0, None), ("a", 1, "s"), ("b", 1, "s"), ("c", 2, "a")]
        + [("f", 2, "b"), ("d", 3, "c"), ("e", 3, "f")]
    )


def test_random_walk_matches_power_iteration(spark):
    books = "abcdefg"
    edges = ["ab", "ac", "bc", "cd", "de", "ef", "fg"]
    weights = [1, 2, 3, 1, 2, 1, 1]
    adjacency = np.zeros((7, 7))
    for (src, dst), weight in zip(edges, weights):
        adjacency[books.index(src), books.index(dst)] = weight
    adjacency += adjacency.T
    restart_vector = scores = np.eye(7)[0]
    for _ in range(4):
        scores = 0.3 * restart_vector + 0.7 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    result_df = graph.random_walk_with_restart(
        create_edges_df(spark, edges, weights), "a", restart=0.3, steps=4
    )
    assert dict(result_df.collect()) == pytest.approx(dict(zip("abcdef", scores)))


def test_isolated_node_reaches_only_itself(spark):
    edges_df = create_edges_df(spark, ["xy"])
    assert to_multiset(graph.find_shortest_paths(edges_df, "s")) == to_multiset(
        [("s", 0, None)]
    )
    assert to_multiset(graph.random_walk_with_restart(edges_df, "s")) == to_multiset(
        [("s", 1.0)]
    )


def test_shared_hub_does_not_merge_communities(spark):
    cliques = [[f"{letter}{i}" for i in range(6)] for letter in "abcdefgh"]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [("top", book) for clique in cliques for book in clique]
    actual = defaultdict(list)
    for row in (
        detect_communities(create_edges_df(spark, edges)).orderBy("isbn").collect()
    ):
        if row.isbn != "top":
            assert (row.n_links, row.n_inner_links) == (6, row.community_size - 1)
            actual[row.community_isbn].append(row.isbn)
    assert actual == {clique[0]: clique for clique in cliques}


def test_sample_communities_are_connected_with_high_modularity(spark):
    data_dir = get_sample_dir("sf0.01")
    community_by_isbn = {
        row.isbn: row.community_isbn
        for row in book_communities(spark, data_dir).collect()
    }
    endpoints = run_sql(data_dir, LINKS_OF_ALL_AGES).to_pydict()
    edges = list(zip(endpoints["isbn1"], endpoints["isbn2"]))
    assert set(community_by_isbn) == {book for edge in edges for book in edge}

    internal_edges = [
        edge
        for edge in edges
        if community_by_isbn[edge[0]] == community_by_isbn[edge[1]]
    ]
    volumes = Counter(community_by_isbn[book] for edge in edges for book in edge)
    expected_internal_fraction = sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    assert len(internal_edges) / len(edges) - expected_internal_fraction > 0.5

    visited = set(community_by_isbn.values())
    while (
        frontier := {
            book for edge in internal_edges if visited & set(edge) for book in edge
        }
        - visited
    ):
        visited |= frontier
    assert visited == set(community_by_isbn)


def test_empty_graph_has_no_clusters_or_communities(spark):
    assert graph.find_clusters(create_edges_df(spark, [])).collect() == []
    assert detect_communities(create_edges_df(spark, [])).collect() == []
