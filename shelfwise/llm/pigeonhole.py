"""Plan Hamming-distance searches over 64-bit fingerprints by the generalised pigeonhole principle.

Split the bits into m partitions, with thresholds of at least -1 that sum to d - m + 1. Any two
fingerprints within Hamming distance d are then within the threshold of at least one partition (Qin
et al., "GPH: similarity search in Hamming space", ICDE 2018). Every such plan finds all pairs;
this module selects the cheapest using fixed-size statistics computed over all fingerprints.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from shelfwise.llm.words import to_unsigned

BITS = 64

# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 100

# Candidate counts are estimated from exact distributions over chunks of up to this many bits.
PIECE_BITS = 8


class Partition(NamedTuple):
    """A set of bit positions and the maximum Hamming distance a candidate may have on them."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return signed_mask(self.bits)

    def flips(self) -> list[int]:
        """Return all XOR masks that flip up to ``threshold`` of the partition's bits."""
        flip_counts = range(self.threshold + 1)
        return [
            signed_mask(bits)
            for count in flip_counts
            for bits in combinations(self.bits, count)
        ]


def signed_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each unsigned integer into a row of bits, least significant first."""
    as_bytes = values.astype(values.dtype.newbyteorder("<")).view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, 8 * values.itemsize)


def choose_partitions(fingerprints: DataFrame, max_distance: int) -> list[Partition]:
    """Choose the partitions and thresholds with the lowest estimated cost.

    Expects a materialized DataFrame with a ``fingerprint`` column.
    """
    num_rows, cooccurrence = _bit_counts(fingerprints)
    correlation = bit_correlations(num_rows, cooccurrence)
    partition_counts = range(2, min(max(max_distance, 2), BITS // PIECE_BITS) + 1)
    layouts = [group_bits(correlation, count) for count in partition_counts]
    distributions = _distance_distributions(
        fingerprints, [bits for layout in layouts for bits in layout]
    )

    def estimate_cost(bits: tuple[int, ...], threshold: int) -> float:
        num_probes = num_rows * sum(
            comb(len(bits), num_flips) for num_flips in range(threshold + 1)
        )
        num_candidates = (
            num_rows * num_rows * distributions[bits][: threshold + 1].sum()
        )
        return PROBE_COST * num_probes + num_candidates

    plans = []
    for layout in layouts:
        costs = [
            [
                estimate_cost(bits, threshold)
                for threshold in range(-1, max_distance + 1)
            ]
            for bits in layout
        ]
        cost, thresholds = allocate_thresholds(costs, max_distance)
        plans.append((cost, list(map(Partition, layout, thresholds))))
    return min(plans)[1]


def bit_correlations(num_rows: int, cooccurrence: np.ndarray) -> np.ndarray:
    """Compute the absolute correlation of each pair of bits from their co-occurrence counts."""
    joint_probs = cooccurrence / max(num_rows, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlation: np.ndarray, num_groups: int) -> list[tuple[int, ...]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each.

    This confines skew to a few partitions, which can then be given low thresholds.
    """
    unassigned, groups = list(range(BITS)), []
    for remaining_groups in range(num_groups, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_groups):
            affinity = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(affinity.argmax()))
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, list[int]]:
    """Find the minimum total cost and its thresholds by dynamic programming.

    ``costs[p][t + 1]`` is the cost of threshold ``t`` for partition ``p``. A pair that exceeds
    threshold ``t`` differs in at least ``t + 1`` bits, and these must sum to ``max_distance + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for partition_costs in costs:
        best = {
            total: min(
                (
                    cost + partition_costs[total - prev_total],
                    [*thresholds, total - prev_total - 1],
                )
                for prev_total, (cost, thresholds) in best.items()
                if prev_total <= total
            )
            for total in range(max_distance + 2)
        }
    return best[max_distance + 1]


def _bit_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the co-occurrence matrix of their set bits."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BITS * BITS + 1)
        for batch in batches:
            bits = bit_matrix(to_unsigned(batch["fingerprint"])).astype(np.float64)
            counts += np.append(bits.T @ bits, len(bits))
        yield pa.record_batch([np.arange(len(counts)), counts], ["cell", "count"])

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_cooccurrences, "cell long, count double"
    )
    counts = np.zeros(BITS * BITS + 1)
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        counts[cell] = count
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def _distance_distributions(
    fingerprints: DataFrame, groups: list[tuple[int, ...]]
) -> dict:
    """Estimate the distribution of pairwise Hamming distances for each group of bits."""
    masks_by_group = {
        bits: [
            signed_mask(bits[i : i + PIECE_BITS])
            for i in range(0, len(bits), PIECE_BITS)
        ]
        for bits in groups
    }
    masks = sorted(
        {mask for group_masks in masks_by_group.values() for mask in group_masks}
    )
    exploded = fingerprints.select(
        "fingerprint", explode(long_array(masks)).alias("mask")
    )
    histograms = defaultdict(dict)
    for mask, value, count in (
        exploded.groupBy("mask", expr("fingerprint & mask")).count().collect()
    ):
        histograms[mask][value] = count

    def compute_distribution(mask: int) -> np.ndarray:
        values = np.array(list(histograms[mask]), np.int64).view(np.uint64)
        counts = np.array(list(histograms[mask].values()), np.float64)
        distances = np.bitwise_count(values[:, None] ^ values)
        pair_counts = np.bincount(
            distances.ravel(), np.outer(counts, counts).ravel(), minlength=1
        )
        return pair_counts / max(pair_counts.sum(), 1)

    return {
        bits: reduce(np.convolve, map(compute_distribution, group_masks))
        for bits, group_masks in masks_by_group.items()
    }


def long_array(values: Sequence[int]) -> Column:
    """Build a literal ``array<long>`` column."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
