"""Link near-duplicate 64-bit fingerprints by Hamming distance, using multi-index hashing.

Each fingerprint is indexed by its bits in each bit partition, and probes the buckets within that
partition's threshold. Skewed buckets are split into tiles, which are hash-partitioned into cells of
bounded size. Each cell returns only a spanning forest of its verified pairs, so the edge count for
a large cluster of near-duplicates is linear rather than quadratic in the cluster size.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm.batches import split_ranges_by_size, concat_ranges
from shelfwise.llm.pigeonhole import Partition, long_array
from shelfwise.operators.joins import lookup, get_shuffle_partitions
from shelfwise.sources.storage import materialize

TILE_ROWS = 1_024
CELL_ROWS = 500_000
CANDIDATE_BATCH_SIZE = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame,
    partitions: Sequence[Partition],
    max_distance: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``low, high`` edges with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have a unique ``fingerprint`` in each row.
    """
    active_partitions = [
        partition for partition in partitions if partition.threshold >= 0
    ]
    entries = reduce(
        DataFrame.union,
        (_bucket_entries(fingerprints, partition) for partition in active_partitions),
    )
    tiled, num_extra_rows = _assign_tiles(entries, tile_rows)
    num_rows = num_extra_rows + fingerprints.count() * sum(
        len(partition.flips()) for partition in active_partitions
    )
    num_cells = max(
        get_shuffle_partitions(fingerprints.sparkSession),
        math.ceil(num_rows / CELL_ROWS),
    )
    return (
        tiled.withColumn("cell", pmod("tile", lit(num_cells)))
        .groupBy("cell")
        .applyInArrow(lambda cell: _forest(cell, max_distance), "low long, high long")
    )


def _bucket_entries(fingerprints: DataFrame, partition: Partition) -> DataFrame:
    """Return a row per fingerprint and probed bucket; ``filed`` marks the bucket it is indexed in.

    For two buckets within the threshold, only rows with the larger key need to probe the other.
    """
    index_key = col("fingerprint").bitwiseAND(partition.mask)
    probe_key = index_key.bitwiseXOR(col("flip"))
    return (
        fingerprints.select(
            "fingerprint", explode(long_array(partition.flips())).alias("flip")
        )
        .filter(probe_key <= index_key)
        .select(
            "fingerprint",
            xxhash64(lit(partition.mask), probe_key).alias("bucket"),
            (col("flip") == 0).alias("filed"),
        )
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> tuple[DataFrame, int]:
    """Assign entries to tiles as ``filed``, ``probing`` or both, and estimate the rows added."""
    band_counts = entries.groupBy("bucket").agg(
        ceil(count_if("filed") / tile_rows).alias("filed_bands"),
        ceil(count("*") / tile_rows).alias("probing_bands"),
    )
    skewed_buckets = materialize(band_counts.filter("probing_bands > 1"), "buckets")
    num_tiles = (
        skewed_buckets.agg(F.sum(expr("filed_bands * probing_bands"))).first()[0] or 0
    )

    def replicate_to_tiles(side: str, other_side: str) -> Column:
        """Hash the entry to one band on ``side`` and pair it with every band on ``other_side``."""

        def build_assignment(band: Column) -> Column:
            bands = {
                side: pmod(xxhash64("fingerprint"), col(f"{side}_bands")),
                other_side: band,
            }
            return struct(
                xxhash64("bucket", bands["filed"], bands["probing"]).alias("tile"),
                lit(side == "filed").alias("filed"),
                lit(side == "probing").alias("probing"),
            )

        num_bands = col(f"{other_side}_bands")
        return transform(
            F.slice(sequence(lit(0), num_bands), 1, num_bands.cast("int")),
            build_assignment,
        )

    single_tile = struct(
        col("bucket").alias("tile"), "filed", lit(True).alias("probing")
    )
    probe_tiles = replicate_to_tiles("probing", "filed")
    index_tiles = replicate_to_tiles("filed", "probing")
    assignments = (
        when(col("probing_bands").isNull(), array(single_tile))
        .when(col("filed"), concat(probe_tiles, index_tiles))
        .otherwise(probe_tiles)
    )
    tiled = lookup(entries, skewed_buckets, ["bucket"], "left").select(
        "fingerprint", inline(assignments)
    )
    return tiled, 2 * tile_rows * num_tiles


def _forest(cell: pa.Table, max_distance: int) -> pa.Table:
    """Verify each tile's candidate pairs and link each fingerprint to its component's minimum."""
    indexed = cell.filter(pc.field("filed")).sort_by("tile")
    probes = cell.filter(pc.field("probing")).sort_by("tile")
    index_tiles = indexed["tile"].to_numpy()
    probe_tiles = probes["tile"].to_numpy()
    tile_starts = np.searchsorted(index_tiles, probe_tiles)
    candidate_counts = np.searchsorted(index_tiles, probe_tiles, "right") - tile_starts
    index_hashes = indexed["fingerprint"].to_numpy()
    probe_hashes = probes["fingerprint"].to_numpy()

    nodes, node_ids = np.unique(
        np.concatenate([index_hashes, probe_hashes]), return_inverse=True
    )
    root = np.arange(len(nodes))
    for start, stop in split_ranges_by_size(candidate_counts, CANDIDATE_BATCH_SIZE):
        left = np.repeat(np.arange(start, stop), candidate_counts[start:stop])
        right = concat_ranges(tile_starts[start:stop], candidate_counts[start:stop])
        is_match = (
            np.bitwise_count((probe_hashes[left] ^ index_hashes[right]).view(np.uint64))
            <= max_distance
        )
        _union_sets(
            root,
            node_ids[len(index_hashes) + left[is_match]],
            node_ids[right[is_match]],
        )
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table({"low": nodes[root[non_roots]], "high": nodes[non_roots]})


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the pairs in place, so ``root`` maps each node to its set's minimum."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent
