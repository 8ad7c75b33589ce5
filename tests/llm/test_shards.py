"""Test that a block holds one copy of its lookup results and sharding sorted arrays is zero-copy."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfwise.llm import shards

ENTRY_DTYPE = np.dtype((np.float32, (16,)))


def generate_sorted_table(size):
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(1 << 64, size=size, dtype=np.uint64))
    return keys, rng.random((len(keys), *ENTRY_DTYPE.shape), np.float32)


def test_sharding_sorted_rows_is_zero_copy():
    keys, values = generate_sorted_table(1000)
    shard_rows = shards.to_shard_rows(7, keys, values=values)
    assert shard_rows["shard"].to_pylist() == list(range(7))
    assert all(
        np.shares_memory(chunk, values)
        for chunk in shards.iter_arrays(shard_rows["values"], ENTRY_DTYPE)
    )


def test_lookup_batches_are_released_before_block_processing():
    keys, values = generate_sorted_table(100_000)

    def generate_batches():
        null_binary = pa.nulls(1, pa.binary())
        for row in reversed(
            shards.to_shard_rows(7, keys, values=values.copy()).to_batches(1)
        ):
            yield pa.record_batch(
                [[3], [0], *row.columns[1:]], ["block", *shards._LOOKUP_COLUMNS]
            )
        data_row = [[3], pa.nulls(1, pa.int64()), null_binary, null_binary]
        yield pa.record_batch(data_row, ["block", *shards._LOOKUP_COLUMNS])

    shards._split_block_inputs(generate_batches(), ["block"], [ENTRY_DTYPE])
    tracemalloc.start()
    try:
        rows, lookup_table = shards._split_block_inputs(
            generate_batches(), ["block"], [ENTRY_DTYPE]
        )
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 1.25 * values.nbytes
    assert rows.to_pylist() == [{"block": 3}]
    assert (lookup_table.get(keys) == values).all()


def test_lookup_is_exact_for_clustered_and_missing_keys():
    keys = np.arange(10, 500, 2, dtype=np.uint64)
    lookup_table = shards.Excerpt(keys, np.append(keys, 0))
    query_keys = np.arange(600, dtype=np.uint64)
    assert (
        lookup_table.get(query_keys) == query_keys * np.isin(query_keys, keys)
    ).all()
