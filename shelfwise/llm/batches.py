"""Utilities for processing text with NumPy in size-bounded Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.operators.joins import get_shuffle_partitions
from shelfwise.session import default_setting

# Intermediate arrays use about 30x the memory of the input text. Counting benefits from larger
# slices because it pre-aggregates duplicates within each slice; row-wise operations do not.
ROW_SLICE_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

# The JVM buffers each of a task's input and output batches in full, in off-heap memory.
RESULT_BATCH_BYTES = 2 << 20

# Each wave runs its own Spark jobs, so inputs below this size use proportionally fewer waves.
ALL_WAVES_BYTES = 768 << 20

Results = Mapping[str, np.ndarray | pa.Array | list]


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that exceed ``limit`` by at most their last item."""
    range_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``limit`` bytes of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Results],
    result_ddl: str,
    column: str = "text",
) -> DataFrame:
    """Replace the text column with the columns that ``func`` computes for each row.

    ``result_ddl`` is the DDL schema of those columns. Each task gets its own copy of ``func``.
    """
    passthrough_schema = rows.drop(column).schema
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, ROW_SLICE_BYTES):
            result = pa.RecordBatch.from_pydict(func(batch), arrow_schema)
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + result.columns,
                passthrough_cols + arrow_schema.names,
            )

    return rows.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )


def release_memory() -> None:
    """Return unused memory to the OS. Allocators otherwise retain it for the worker's lifetime."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def finalize_group_result(result: pa.Table) -> pa.Table:
    """Release unused memory and rechunk a group's result into small batches."""
    release_memory()
    rows_per_batch = max(1, len(result) * RESULT_BATCH_BYTES // max(result.nbytes, 1))
    return pa.Table.from_batches(result.to_batches(rows_per_batch), result.schema)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark sends large groups to workers in small Arrow batches."""
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", RESULT_BATCH_BYTES
    )


def partition_into_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Hash-partition documents into blocks of about ``block_bytes`` of text.

    Returns the partitioned DataFrame and the block count. Each block looks up a key in a
    corpus-wide table only once, however often it occurs, so hot keys cause no skew. The ``block``
    column depends only on the row, so it is stable across retries, and all uses of the result
    within one query share a single shuffle.
    """
    return _partition_by_hash(docs, estimate_text_bytes(docs), block_bytes)


def partition_into_waves(
    docs: DataFrame, max_waves: int, block_bytes: int = BLOCK_BYTES
) -> tuple[list[DataFrame], int]:
    """Like :func:`partition_into_blocks`, but split rows into up to ``max_waves`` DataFrames.

    Each row belongs to exactly one wave. Processing waves sequentially limits shuffle disk usage
    to one wave's share. A row's wave depends only on the row. With multiple waves, its block also
    depends on its input partition, which is stable across retries, because co-located texts tend
    to look up the same keys. Returns the waves and the number of blocks that the text fills,
    regardless of the number of shuffle partitions.
    """
    partition_bytes = dict(
        docs.groupBy(spark_partition_id()).agg(_text_bytes()).collect()
    )
    sizes = [
        partition_bytes.get(i, 0) for i in range(max(partition_bytes, default=0) + 1)
    ]
    num_waves = wave_count(sum(sizes), max_waves)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(sum(sizes) / num_waves / block_bytes))
    if num_waves == 1:
        return [_partition_by_hash(docs, sum(sizes), block_bytes)[0]], num_blocks

    bounds = expr(
        f"array({', '.join(f'{bound}L' for bound in sizes_to_offsets(sizes))})"
    )
    start, stop = (bounds[spark_partition_id() % len(sizes) + i] for i in (0, 1))
    row_hash = xxhash64("doc_id", "text")
    offset = start + pmod(shiftright(row_hash, 16), greatest(stop - start, lit(1)))
    block = (offset / sum(sizes) * num_blocks).cast("int")
    wave_dfs = (
        docs.where(pmod(row_hash, lit(num_waves)) == wave) for wave in range(num_waves)
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = [
        df.withColumn("block", block).repartition(num_partitions, "block")
        for df in wave_dfs
    ]
    return partitioned, num_waves * num_blocks


def wave_count(size: int, max_waves: int) -> int:
    """Return the number of waves to use for ``size`` bytes of text."""
    return max(1, min(max_waves, math.ceil(max_waves * size / ALL_WAVES_BYTES)))


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes, including a small per-row overhead."""
    return docs.agg(_text_bytes()).first()[0] or 0


def _text_bytes() -> Column:
    return F.sum(coalesce(octet_length("text"), lit(0)) + 16)


def _partition_by_hash(
    docs: DataFrame, total: int, block_bytes: int
) -> tuple[DataFrame, int]:
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_blocks = max(num_partitions, math.ceil(total / block_bytes))
    block = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
    return (
        docs.withColumn("block", block).repartition(num_partitions, "block"),
        num_blocks,
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the slices ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[bounds])
