"""Sharded lookup tables that scale with the corpus: sorted arrays queried by blocks of texts.

A block requests each key once, so hot keys cause no skew. Keys and values are shuffled as arrays,
one row per block and shard, and no table is ever collected or broadcast. Shards are range
partitions of uniformly distributed keys, so sorted arrays are partitioned by slicing and merged by
concatenation.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfwise.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    finalize_group_result,
    release_memory,
)
from shelfwise.llm.words import find_sorted
from shelfwise.operators.joins import get_shuffle_partitions

SHARD_SCHEMA = "shard int, keys binary, values binary"

KEY_DTYPE = np.dtype(np.uint64)

# Aligning rows to CPU cache lines minimizes memory reads.
_ALIGNMENT = 128

# Number of linear probes before a lookup falls back to binary search.
_PROBES = 3

_LOOKUP_COLUMNS = ["answer_source", "answer_keys", "answer_values"]


@dataclass(frozen=True)
class Excerpt:
    """A subset of a table: sorted keys and their values, plus a final zero row for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dtype: np.dtype, column: str = "values") -> "Excerpt":
        """Merge rows of ``keys`` and ``values``, summing the values of duplicate keys."""
        parts = zip(
            iter_arrays(rows["keys"], KEY_DTYPE), iter_arrays(rows[column], dtype)
        )
        parts = sorted(
            (part for part in parts if len(part[0])), key=lambda part: part[0][0]
        )
        keys = np.concatenate(
            [np.zeros(0, KEY_DTYPE), *(part_keys for part_keys, _ in parts)]
        )
        if parts and (keys[:-1] < keys[1:]).all():
            values = aligned_zeros(len(keys) + 1, dtype)
            np.concatenate([part_values for _, part_values in parts], out=values[:-1])
            return cls(keys, values)
        keys = sorted_distinct([keys])
        values = aligned_zeros(len(keys) + 1, dtype)
        for part_keys, part_values in parts:
            indices = (
                slice(-1)
                if np.array_equal(keys, part_keys)
                else np.searchsorted(keys, part_keys)
            )
            values[indices] += part_values
        return cls(keys, values)

    @cached_property
    def _directory(self) -> tuple[np.uint64, np.ndarray]:
        """Prefix index: the shift that extracts a key's prefix, and each prefix's start offset."""
        prefix_bits = len(self.keys).bit_length() + 1
        shift = np.uint64(64 - prefix_bits)
        sizes = np.bincount(
            (self.keys >> shift).view(np.int64), minlength=1 << prefix_bits
        )
        return shift, sizes_to_offsets(sizes).astype(np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the row for each key. The prefix index resolves most hashes without a search."""
        shift, offsets = self._directory
        indices = offsets.take((keys >> shift).view(np.int64))
        if len(self.keys):
            candidates = self.keys.take(indices, mode="clip")
            pending = np.flatnonzero(candidates < keys)
            for _ in range(_PROBES):
                indices[pending] = probe_indices = indices.take(pending) + 1
                candidates[pending] = probe_keys = self.keys.take(
                    probe_indices, mode="clip"
                )
                pending = pending[probe_keys < keys.take(pending)]
            indices = (indices + 1) * (candidates == keys) - 1
            indices[pending] = find_sorted(self.keys, keys[pending])
        return self.values.take(indices, axis=0)


@dataclass(frozen=True)
class LookupResults:
    """The ``keys`` requested by each ``block``, with their ``values``."""

    rows: DataFrame
    layout: np.dtype


@dataclass(frozen=True)
class ShardedTable:
    """A table with schema ``SHARD_SCHEMA``, partitioned into ``count`` shards.

    ``layout`` is the dtype of one key's values, and ``bits`` is the key width.
    """

    rows: DataFrame
    count: int
    layout: np.dtype
    bits: int = 64

    def ask(
        self,
        blocks: DataFrame,
        key_func: Callable[..., np.ndarray],
        *lookups: LookupResults,
        with_absent: bool = False,
    ) -> LookupResults:
        """Look up the distinct keys that ``key_func`` returns per block; see :func:`map_blocks`.

        Missing keys are omitted, or returned with zero values if ``with_absent`` is set.
        """
        n_shards = self.count
        dtype = self.layout
        bits = self.bits

        def build_requests(rows: pa.Table, *excerpts: Excerpt) -> pa.Table:
            requests = to_shard_rows(n_shards, key_func(rows, *excerpts), bits)
            return requests.append_column(
                "block", pa.repeat(rows["block"][0], len(requests))
            )

        def look_up_keys(requests: pa.Table, rows: pa.Table) -> pa.Table:
            shard = Excerpt.of(rows, dtype)
            results = {"keys": [], "values": []}
            for keys in iter_arrays(requests["keys"], KEY_DTYPE):
                indices = find_sorted(shard.keys, keys)
                selected = np.flatnonzero((indices >= 0) | with_absent)
                results["keys"].append(keys[selected].tobytes())
                results["values"].append(
                    shard.values.take(indices[selected], axis=0).tobytes()
                )
            packed = {
                name: pa.array(buffers, pa.binary())
                for name, buffers in results.items()
            }
            return finalize_group_result(
                pa.table({"block": requests["block"], **packed})
            )

        requests = map_blocks(
            blocks, build_requests, "shard int, keys binary, block int", *lookups
        )
        cogrouped = requests.groupBy("shard").cogroup(
            realias_columns(self.rows).groupBy("shard")
        )
        return LookupResults(
            cogrouped.applyInArrow(
                look_up_keys, "block int, keys binary, values binary"
            ),
            dtype,
        )


def map_blocks(
    blocks: DataFrame,
    func: Callable[..., pa.Table],
    schema: StructType | str,
    *lookups: LookupResults,
) -> DataFrame:
    """Call ``func`` with each ``block``'s rows, followed by its :class:`Excerpt` of each lookup."""
    if not lookups:
        return blocks.groupBy("block").applyInArrow(
            lambda rows: finalize_group_result(func(rows)), schema
        )
    dtypes = [lookup.layout for lookup in lookups]
    columns = blocks.columns

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from finalize_group_result(
            func(*_split_block_inputs(batches, columns, dtypes))
        ).to_batches()

    # Unlike a cogroup, a single row stream allows lookup results to be freed once they are merged.
    tagged = (
        lookup.rows.select("block", lit(i), "keys", "values").toDF(
            "block", *_LOOKUP_COLUMNS
        )
        for i, lookup in enumerate(lookups)
    )
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    lookup_rows = reduce(DataFrame.union, tagged).repartition(n_partitions, "block")
    combined = blocks.unionByName(lookup_rows, allowMissingColumns=True)
    return combined.groupBy("block").applyInArrow(process_block, schema)


def _split_block_inputs(
    batches: Iterator[pa.RecordBatch], columns: list[str], dtypes: list[np.dtype]
) -> list[pa.Table | Excerpt]:
    """Split a block's batches into its input rows, followed by one excerpt per lookup."""
    input_batches = []
    batches_by_lookup = [[] for _ in dtypes]
    for batch in batches:
        lookup_rows = batch.select(_LOOKUP_COLUMNS).rename_columns(
            ["source", "keys", "values"]
        )
        sources = lookup_rows["source"].fill_null(-1).to_numpy()
        input_batches.append(_filter_batch(batch.select(columns), sources < 0))
        for i, lookup_batches in enumerate(batches_by_lookup):
            lookup_batches.append(_filter_batch(lookup_rows, sources == i))
    excerpts = []
    for lookup_batches, dtype in zip(batches_by_lookup, dtypes):
        excerpts.append(Excerpt.of(pa.Table.from_batches(lookup_batches), dtype))
        lookup_batches.clear()
    release_memory()
    return [pa.Table.from_batches(input_batches), *excerpts]


def _filter_batch(batch: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    """Filter a batch by ``mask``, avoiding a copy when every row is selected."""
    return batch if mask.all() else batch.take(np.flatnonzero(mask))


def merge_shards(rows: DataFrame, n_shards: int, dtype: np.dtype) -> DataFrame:
    """Merge ``SHARD_SCHEMA`` rows into one sorted row per shard, summing values by key."""

    def merge(parts: pa.Table) -> pa.Table:
        shard = Excerpt.of(parts, dtype)
        return to_shard_rows(n_shards, shard.keys, values=shard.values[:-1])

    return rows.groupBy("shard").applyInArrow(merge, SHARD_SCHEMA)


def realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguity when both sides of a cogroup share lineage."""
    return df.select(*(col(name).alias(name) for name in df.columns))


def aligned_zeros(n_rows: int, dtype: np.dtype) -> np.ndarray:
    """Allocate a zero-filled array, aligned to a cache line for fast random access."""
    n_bytes = n_rows * dtype.itemsize
    buffer = np.zeros(n_bytes + _ALIGNMENT, np.uint8)
    start = -buffer.ctypes.data % _ALIGNMENT
    return (
        buffer[start : start + n_bytes].view(dtype.base).reshape(n_rows, *dtype.shape)
    )


def assign_shards(n_shards: int, keys: np.ndarray, bits: int = 64) -> np.ndarray:
    """Return each key's shard id, range partitioning ``bits``-bit keys into ``n_shards`` shards."""
    dropped_bits = max(bits - 32, 0)
    shard_ids = keys >> np.uint64(dropped_bits)
    shard_ids *= np.uint64(n_shards)
    shard_ids >>= np.uint64(bits - dropped_bits)
    return shard_ids.astype(np.min_scalar_type(n_shards))


def to_shard_rows(
    n_shards: int, keys: np.ndarray, bits: int = 64, **columns: np.ndarray
) -> pa.Table:
    """Pack distinct keys and their parallel arrays into one row per non-empty shard.

    Arrays that are already sorted by shard are not copied.
    """
    shard_ids, columns = assign_shards(n_shards, keys, bits), {"keys": keys, **columns}
    if (shard_ids[:-1] > shard_ids[1:]).any():
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids.take(order)
        columns = {name: array.take(order, axis=0) for name, array in columns.items()}
    sizes = np.diff(
        np.searchsorted(shard_ids, np.arange(n_shards + 1, dtype=shard_ids.dtype))
    )
    non_empty = np.flatnonzero(sizes)
    packed = {
        name: binary_array(
            array.ravel(), sizes_to_offsets(sizes[non_empty]) * array[:1].size
        )
        for name, array in columns.items()
    }
    return pa.table({"shard": pa.array(non_empty, pa.int32()), **packed})


def iter_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield a zero-copy NumPy view of each value in a binary column."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk):
            data, bounds = flatten_bytes(chunk)
            yield from (
                np.frombuffer(data[start:stop], dtype)
                for start, stop in pairwise(bounds)
            )


def sorted_distinct(key_arrays: list[np.ndarray]) -> np.ndarray:
    """Return the sorted, distinct keys across all arrays."""
    merged = np.concatenate([np.zeros(0, KEY_DTYPE), *key_arrays])
    merged.sort()
    return merged.take(run_starts(merged))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)
