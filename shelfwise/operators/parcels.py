"""Joins and aggregations for the largest tables, using a compressed columnar shuffle.

A narrow row takes two or three times as many bytes in a shuffle as in Parquet, and the overhead
grows with the partition count. Each task therefore serializes the rows for a target partition into
a Parquet *shuffle block*, and Spark shuffles those blocks. The partition count scales with the
table size, which avoids sorting and spilling in Spark.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shelfwise.operators.joins import (
    MAX_TASK_ROWS,
    MIN_TASK_ROWS,
    bloom_filter,
    estimate_task_count,
)

# Approximate bytes that a task serializes or deserializes at a time. Does not affect results.
CHUNK_BYTES = 32 << 20

# A Bloom filter pays off once the input has this many times as many rows as the lookup table.
BLOOM_FILTER_THRESHOLD = 8

SHUFFLE_BLOCK_SCHEMA = "_task int, side int, rows binary"

_BATCH_ROWS = 4_096
_JOIN_BATCH_ROWS = 16 * _BATCH_ROWS

Keys = Sequence[Column | str]


def spread(
    df: DataFrame, row_count: int, *keys: str, order_by: str | None = None
) -> DataFrame:
    """Repartition about ``row_count`` rows by key, sorting partitions by ``order_by`` if given."""

    def sort_partition(tables: Iterator[pa.Table]) -> list[pa.Table]:
        return [pa.concat_tables(tables).sort_by(order_by)]

    n_tasks = estimate_task_count(df, row_count)
    partition_fn = sort_partition if order_by else iter
    return _shuffle_and_apply(
        [df.withColumn("_task", _hash_bucket(keys, n_tasks))],
        n_tasks,
        partition_fn,
        df.schema,
    )


def add_up(
    df: DataFrame, measures: Collection[str], row_count: int, partition_by: Keys = ()
) -> DataFrame:
    """Sum ``measures`` over about ``row_count`` rows, grouping by all other columns.

    Output rows with the same ``partition_by`` values are colocated in one partition.
    """
    group_keys = [name for name in df.columns if name not in measures]
    n_tasks = estimate_task_count(df, row_count)

    def sum_by_key(table: pa.Table) -> pa.Table:
        group_cols = [name for name in table.column_names if name not in measures]
        sums = table.group_by(group_cols, use_threads=False).aggregate(
            [(m, "sum") for m in measures]
        )
        sums = sums.rename_columns({f"{name}_sum": name for name in measures})
        return sums.select(table.column_names).cast(table.schema)

    def pre_aggregate(table: pa.Table) -> pa.Table:
        # Make equal sums adjacent so that they compress well.
        sums = sum_by_key(table)
        return sums.take(
            np.argsort(
                _factorize_keys(sums, sums[:0], list(measures))[0], kind="stable"
            )
        )

    def aggregate_partition(tables: Iterator[pa.Table]) -> list[pa.Table]:
        return [sum_by_key(pa.concat_tables(tables))]

    bucketed = df.withColumn("_task", _hash_bucket(partition_by or group_keys, n_tasks))
    return _shuffle_and_apply(
        [bucketed], n_tasks, aggregate_partition, df.schema, merge=pre_aggregate
    )


def take_within_budget(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order_by: Sequence[tuple[str, str]],
    budget: int,
) -> DataFrame:
    """Keep the first rows of each key whose cumulative ``cost`` is at most ``budget``.

    Costs are positive doubles, and their running total is added as ``spent``. ``row_count`` is the
    approximate input size. ``order_by`` holds pairs of a column and ``ascending`` or
    ``descending``. Map-side pruning means that even a hot key shuffles few rows per task.
    """

    def take_prefix(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        codes, _ = _factorize_keys(table, table[:0], keys)
        keyed = table.append_column("_key", pa.array(codes))
        sort_indices = pc.sort_indices(
            keyed, [("_key", "ascending"), *order_by]
        ).to_numpy()
        codes = codes[sort_indices]
        costs = table["cost"].to_numpy()[sort_indices]
        prior_cost = np.cumsum(costs) - costs
        prior_cost -= prior_cost[np.searchsorted(codes, codes)]
        # Keep the row that crosses the budget, since it excludes later rows from other tasks.
        in_prefix = prior_cost < budget
        return table.take(sort_indices[in_prefix]), (prior_cost + costs)[in_prefix]

    def add_running_cost(tables: Iterator[pa.Table]) -> list[pa.Table]:
        table, running_cost = take_prefix(pa.concat_tables(tables))
        return [table.append_column("spent", pa.array(running_cost))]

    n_tasks = estimate_task_count(df, row_count)
    bucketed = df.withColumn("_task", _hash_bucket(keys, n_tasks))
    schema = StructType([*df.schema, StructField("spent", DoubleType())])
    result = _shuffle_and_apply(
        [bucketed],
        n_tasks,
        add_running_cost,
        schema,
        merge=lambda table: take_prefix(table)[0],
    )
    return result.where(col("spent") <= budget)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    partition_by: Keys = (),
    selective: bool = False,
) -> DataFrame:
    """Join to a materialized lookup table with unique keys: ``inner``, ``left`` or ``left_semi``.

    The join is null-safe. Join keys are counted first to handle skew, so either ``df`` should also
    be materialized, or ``like`` should be a materialized table with a similar key distribution.

    ``partition_by`` must derive from the join keys. Rows that match on it share a shuffle block and
    so compress better. If ``selective`` is set, which ``left_semi`` implies, a Bloom filter can
    drop most unmatched rows before the shuffle.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"unknown kind of lookup: {how}")
    lookup_df = lookup_df.select(*keys) if how == "left_semi" else lookup_df

    def join_chunk(chunk: pa.Table, build_table: pa.Table) -> Iterator[pa.Table]:
        build_codes, probe_codes = _factorize_keys(build_table, chunk, keys)
        match_indices = pc.index_in(probe_codes, pa.array(build_codes))
        if how != "left":
            chunk = chunk.filter(match_indices.is_valid())
            match_indices = match_indices.drop_null()
        for name in build_table.drop_columns(keys).column_names:
            chunk = chunk.append_column(name, build_table[name].take(match_indices))
        yield chunk

    added_fields = [
        StructField(field.name, field.dataType)
        for field in lookup_df.drop(*keys).schema
    ]
    like = df if like is None else like
    selective = selective or how == "left_semi"
    return _map_copartitioned(
        df, lookup_df, keys, like, join_chunk, added_fields, partition_by, selective
    )


def collect(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join`, collecting each key's few matches in an array (null if none)."""

    def join_chunk(chunk: pa.Table, build_table: pa.Table) -> Iterator[pa.Table]:
        build_codes, probe_codes = _factorize_keys(build_table, chunk, keys)
        unique_codes, counts = np.unique(build_codes, return_counts=True)
        values = build_table.drop_columns(keys).take(
            np.argsort(build_codes, kind="stable")
        )
        columns = [column.combine_chunks() for column in values.columns]
        lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32),
            pa.StructArray.from_arrays(columns, fields=list(values.schema)),
        )
        yield chunk.append_column(
            output_col, lists.take(pc.index_in(probe_codes, pa.array(unique_codes)))
        )

    added_fields = [StructField(output_col, ArrayType(lookup_df.drop(*keys).schema))]
    return _map_copartitioned(
        df, lookup_df, keys, df if like is None else like, join_chunk, added_fields
    )


def join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join like :func:`lookup_join`, allowing up to a few hundred lookup rows per key."""

    def join_chunk(chunk: pa.Table, build_table: pa.Table) -> Iterator[pa.Table]:
        build_codes, probe_codes = _factorize_keys(build_table, chunk, keys)
        sort_indices = np.argsort(build_codes, kind="stable")
        starts, stops = (
            np.searchsorted(build_codes[sort_indices], probe_codes, side)
            for side in ("left", "right")
        )
        values = build_table.drop_columns(keys)
        end_offsets = np.cumsum(stops - starts)
        for batch_start in range(0, end_offsets[-1], _JOIN_BATCH_ROWS):
            output_indices = np.arange(
                batch_start, min(batch_start + _JOIN_BATCH_ROWS, end_offsets[-1])
            )
            probe_indices = np.searchsorted(end_offsets, output_indices, "right")
            matched = values.take(
                sort_indices[
                    stops[probe_indices] - end_offsets[probe_indices] + output_indices
                ]
            )
            names = chunk.column_names + matched.column_names
            yield pa.table(chunk.take(probe_indices).columns + matched.columns, names)

    return _map_copartitioned(
        df, lookup_df, keys, df, join_chunk, lookup_df.drop(*keys).schema.fields
    )


def pack(table: pa.Table, side: int = 0) -> Iterator[pa.RecordBatch]:
    """Serialize the table into one ``SHUFFLE_BLOCK_SCHEMA`` row per distinct ``_task``."""
    if not len(table):
        return
    task_ids = table["_task"].to_numpy()
    table = table.drop_columns("_task").take(np.argsort(task_ids, kind="stable"))
    plain_sizes, dict_sizes = (
        _compressed_column_sizes(_serialize_parquet(table[:_BATCH_ROWS], use_dict))
        for use_dict in (False, True)
    )
    dict_columns = [
        column for column, size in dict_sizes.items() if size < plain_sizes[column]
    ]
    task_ids, counts = np.unique(task_ids, return_counts=True)
    partitions = map(table.slice, np.cumsum(counts) - counts, counts)
    payloads = pa.array(
        [
            _serialize_parquet(partition, dict_columns).to_pybytes()
            for partition in partitions
        ]
    )
    sides = np.full(len(task_ids), side, np.int32)
    yield pa.record_batch(
        {"_task": task_ids.astype(np.int32), "side": sides, "rows": payloads}
    )


def unpack(
    blocks: Sequence[pa.RecordBatch], side: int, fields: pa.Schema
) -> Iterator[pa.Table]:
    """Deserialize one side's shuffle blocks into chunks of bounded size, yielding at least one."""
    payloads = [
        payload
        for batch in blocks
        for payload in batch["rows"].filter(pc.equal(batch["side"], side))
    ]
    if not payloads:
        yield fields.empty_table()
    tables = (
        pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
        for payload in payloads
    )
    for chunk in chunks(batch for table in tables for batch in table.to_batches()):
        yield chunk.cast(fields)


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce record batches into tables of about ``CHUNK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            chunk = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _serialize_parquet(table: pa.Table, use_dictionary: bool | list[str]) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    options = {"store_schema": False, "write_statistics": False}
    pq.write_table(
        table, sink, compression="zstd", use_dictionary=use_dictionary, **options
    )
    return sink.getvalue()


def _compressed_column_sizes(parquet_buffer: pa.Buffer) -> dict[str, int]:
    row_group = pq.ParquetFile(parquet_buffer).metadata.row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    return {column.path_in_schema: column.total_compressed_size for column in columns}


def _hash_bucket(keys: Keys, n_buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def _factorize_keys(
    left: pa.Table, right: pa.Table, keys: Sequence[str]
) -> list[np.ndarray]:
    """Encode the keys of both tables as integer codes that are equal exactly when the keys are."""
    codes = np.zeros(len(left) + len(right), np.int64)
    for key in keys:
        if codes.max(initial=0) > len(codes):
            codes = np.unique(codes, return_inverse=True)[1]
        key_values = pa.chunked_array(
            left[key].chunks + right[key].chunks, left[key].type
        )
        encoded = key_values.combine_chunks().dictionary_encode("encode")
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    return np.split(codes, [len(left)])


def _map_copartitioned(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    like: DataFrame,
    join_chunk: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    added_fields: list[StructField],
    partition_by: Keys = (),
    selective: bool = False,
) -> DataFrame:
    """Call ``join_chunk`` on each chunk of ``df`` and the matching partition of ``lookup_df``."""
    source_flags = like.selectExpr("false AS in_table").union(
        lookup_df.selectExpr("true")
    )
    total_count, lookup_count = source_flags.agg(
        count("*"), count_if("in_table")
    ).first()
    if (
        selective
        and total_count > MIN_TASK_ROWS + BLOOM_FILTER_THRESHOLD * lookup_count
    ):
        df = bloom_filter(df, lookup_df, keys)
    n_buckets = estimate_task_count(df, total_count)
    bucket = _hash_bucket(partition_by or keys, n_buckets)
    max_rows = 2 * MAX_TASK_ROWS
    bucket_sizes = (
        dict(like.groupBy(bucket).count().collect()) if total_count > max_rows else {}
    )
    # Split each skewed bucket across several tasks and replicate its lookup rows to all of them.
    task_offsets = [
        0,
        *accumulate(
            math.ceil(bucket_sizes.get(i, 1) / max_rows) for i in range(n_buckets)
        ),
    ]
    start, stop = (
        expr(f"array({', '.join(map(str, task_offsets))})")[bucket + delta]
        for delta in (0, 1)
    )
    inputs = [
        df.withColumn("_task", start + spark_partition_id() % (stop - start)),
        lookup_df.withColumn("_task", explode(sequence(start, stop - 1))),
    ]

    def join_partition(
        probe_chunks: Iterator[pa.Table], build_chunks: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        build_table = pa.concat_tables(build_chunks).combine_chunks()
        return (
            joined
            for chunk in probe_chunks
            if len(chunk)
            for joined in join_chunk(chunk, build_table)
        )

    return _shuffle_and_apply(
        inputs,
        task_offsets[-1],
        join_partition,
        StructType(df.schema.fields + added_fields),
    )


def _shuffle_and_apply(
    inputs: Sequence[DataFrame],
    n_tasks: int,
    partition_fn: Callable[..., Iterable[pa.Table]],
    schema: StructType,
    merge: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> DataFrame:
    """Shuffle by ``_task`` and call ``partition_fn`` per partition with the chunks of each input.

    ``merge`` is a map-side combiner, applied to each chunk before the shuffle.
    """
    input_schemas = [to_arrow_schema(df.drop("_task").schema) for df in inputs]
    output_schema = to_arrow_schema(schema)

    def write_blocks(
        side: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield from pack(merge(chunk), side)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := list(batches):
            for result in partition_fn(
                *(unpack(blocks, *side) for side in enumerate(input_schemas))
            ):
                yield from result.cast(output_schema).to_batches(_BATCH_ROWS)

    serialized = (
        df.mapInArrow(partial(write_blocks, side), SHUFFLE_BLOCK_SCHEMA)
        for side, df in enumerate(inputs)
    )
    shuffled = reduce(DataFrame.union, serialized).repartitionById(
        n_tasks, col("_task")
    )
    return shuffled.mapInArrow(process_blocks, schema)
