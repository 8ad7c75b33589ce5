"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from shelfwise.llm import hamming, pigeonhole, simhash
from shelfwise.llm.pigeonhole import Partition
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, create_df, session_settings


def plain_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(adjacency):
    """Return the smallest index reachable from each node of an adjacency matrix."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def within(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, "One", "two words", *[generate_text(rng, 30)] * 50]
    for _ in range(4):
        words = generate_text(rng, 400).split()
        for _ in range(25):
            words[rng.randrange(400)] = generate_text(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    groups = find_connected_components(within(fingerprints, 4))
    assert groups != find_connected_components(within(fingerprints, 3))
    result_df = simhash.find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    assert sorted(result_df.collect()) == [
        (i, f"{value:016x}", group)
        for i, (value, group) in enumerate(zip(fingerprints, groups))
    ]


@pytest.mark.parametrize("thresholds", [(2, 1), (0, -1, 3), (0, 1, 0, 0)])
def test_spanning_edges_are_sparse_and_preserve_components_for_any_allocation(
    spark, thresholds
):
    rng = random.Random(len(thresholds))

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre, *others = (rng.getrandbits(64) for _ in range(40))
    fingerprints = {flip_bits(centre, rng.randint(1, 5)) for _ in range(200)}
    fingerprints = sorted(
        fingerprints
        | {flip_bits(other, num_bits) for other in others for num_bits in (0, 4, 5)}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    bits = rng.sample(range(64), 64)
    partitions = [
        Partition(tuple(bits[i :: len(thresholds)]), t)
        for i, t in enumerate(thresholds)
    ]
    fingerprints_df = create_df(spark, "fingerprint long", zip(signed))
    edges = hamming.find_spanning_edges(
        fingerprints_df, partitions, 4, tile_rows=16
    ).collect()

    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    for low, high in edges:
        adjacency[signed.index(low), signed.index(high)] = low < high
    assert find_connected_components(
        adjacency | adjacency.T
    ) == find_connected_components(within(fingerprints, 4))
    assert len(edges) < within(fingerprints, 4).sum() / 4


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((4, 6)).cumsum(axis=1) ** 3
    feasible = [
        allocation
        for allocation in product(range(-1, 5), repeat=4)
        if sum(allocation) == 4 - 4 + 1
    ]
    optimal = min(
        feasible, key=lambda allocation: costs[range(4), np.add(allocation, 1)].sum()
    )
    assert pigeonhole.allocate_thresholds(costs, 4)[1] == list(optimal)


def test_correlated_bits_are_grouped_and_excluded_from_search(spark):
    rng = np.random.default_rng(2)
    correlated_mask = 0x1111111111111111
    fingerprints = rng.integers(-(2**63), 2**63, 20_000) & ~correlated_mask
    fingerprints |= correlated_mask * rng.integers(2, size=len(fingerprints))
    partitions = pigeonhole.choose_partitions(
        create_df(spark, "fingerprint long", zip(fingerprints)), 4
    )
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )
    assert sum(partition.threshold + 1 for partition in partitions) == 5
    assert [
        partition.threshold
        for partition in partitions
        if partition.mask & correlated_mask
    ] == [-1]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(None, "a b", None, None), (5, "A  b", "en", "s"), (9, "a b", "en", "s")]
    rows += [(2, "twice", None, "s"), (None, "nameless", None, None)] * 2
    rows += [(4, None, "en", "s"), (3, " ", "en", "s")]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = simhash.keep_one_of_each(docs_df)
        assert (
            "Exchange"
            not in get_physical_plan(deduplicated_df).partition("SortMergeJoin")[0]
        )
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(row[:4] for row in deduplicated_df.collect()) == to_multiset(
        rows[i] for i in (1, 3, 4, 8)
    )


def test_identical_rows_are_deduplicated_before_text_shuffle(spark):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, "again", "en", "s")] * 300 + [(1, "once", "en", "s")],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = simhash.keep_one_of_each(docs_df)
        text_side_plan = get_physical_plan(deduplicated_df).partition("LocalTableScan")[
            0
        ]
        _, pre_shuffle_plan = text_side_plan.split("Exchange")
        assert "WindowGroupLimit" in pre_shuffle_plan
        assert to_multiset(deduplicated_df) == to_multiset(docs_df.distinct())


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).collect() == []
