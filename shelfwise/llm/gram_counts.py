"""Compute exact n-gram statistics for a corpus without storing all of its n-grams on disk at once.

There are nearly as many distinct n-grams as tokens, and each is several times the size of a word,
so they are counted in multiple passes, hash-partitioned by last symbol. Within a pass, n-grams are
sharded by their last two symbols, so each shard can compute final counts for orders two and up.
A shard emits its frequent n-grams and, for the rest, only the aggregates needed for smoothing.

Languages and symbols are shuffled as 32-bit ids in compressed arrays.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.batches import finalize_group_result, segment_sums
from shelfwise.llm.shards import (
    KEY_DTYPE,
    iter_arrays,
    map_blocks,
    run_starts,
    to_shard_rows,
    sorted_distinct,
)
from shelfwise.llm.tokens import END, TokenArrays
from shelfwise.llm.words import combine
from shelfwise.operators.grouping import sum_measures
from shelfwise.operators.joins import get_shuffle_partitions
from shelfwise.sources.storage import Folder, releasing_shuffles

# Values of :attr:`Sums.role`.
GRAM, CONTEXT, SPECTRUM = range(3)

# Discounts are estimated from the counts of counts for adjusted counts up to this value.
MAX_TRACKED_COUNT = 4

# N-grams that a task pre-aggregates per batch before sharding, and sub-partitions per shard.
# Both bound task memory usage and never affect the counts.
NGRAM_BATCH_SIZE = 1 << 19
PARTS_PER_SHARD = 4

ID_DTYPE = np.dtype(np.uint32)

_SUMS_SCHEMA = "block int, role int, length int, width int, size long, values binary"

Views = Callable[[dict], Iterator[tuple[int, TokenArrays]]]


@dataclass(frozen=True)
class Sums:
    """Columnar statistics for the n-grams of one ``length``.

    Below the highest order, the ``adjusted`` count is the number of distinct preceding symbols.
    ``role`` is one of:

    - ``GRAM``: the ``count`` and ``adjusted`` count of the n-gram ``symbols``. Includes all
      unigrams, and longer n-grams that meet the minimum count.
    - ``CONTEXT``: the total ``adjusted`` count of the continuations of ``symbols``. Present for the
      context of every included n-gram; the empty context has a partial sum in each block.
    - ``SPECTRUM``: a partial ``count`` of the n-grams whose adjusted count is ``symbols[0]``.
    """

    role: int
    length: int
    language: np.ndarray
    count: np.ndarray
    adjusted: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, role: int, length: int, columns: Sequence[np.ndarray]) -> "Sums":
        """Aggregate language, count, adjusted count and symbol columns into a ``Sums``."""
        columns = np.ascontiguousarray(_aggregate_sums(columns)[1].T)
        return cls(role, length, *columns[:3], columns[3:].view(KEY_DTYPE))


def ngram_keys(language: int | np.ndarray, symbols: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram together with its language."""
    languages = np.array(language, np.int64, ndmin=1).view(np.uint64)
    return reduce(combine, symbols, combine(np.ones_like(languages), languages))


def count_ngrams(
    corpus: DataFrame,
    iter_views: Views,
    order: int,
    min_count: int,
    num_shards: int,
    num_passes: int,
    num_blocks: int,
    folder: Folder,
) -> DataFrame:
    """Count n-grams in the (language, tokens) pairs that ``iter_views`` yields for each row.

    ``iter_views`` must encode both as ``ID_DTYPE`` ids, with ``END`` as 0. The result is split into
    ``num_blocks`` blocks, which can be read with :func:`iter_block_sums`.
    """
    num_shards = max(
        math.ceil(num_shards / num_passes),
        corpus.sparkSession.sparkContext.defaultParallelism,
    )
    # Each pass does little work per row, so startup overhead would dominate with one task per file.
    corpus = corpus.coalesce(num_shards)

    def run_pass(pass_id: int) -> DataFrame:
        def extract_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[list[np.ndarray]]:
            for batch in batches:
                for i in range(len(batch)):
                    for language, tokens in iter_views(
                        batch.slice(i, 1).to_pylist()[0]
                    ):
                        pass_ids = (
                            ngram_keys(language, [tokens.keys]) >> np.uint64(32)
                        ) % num_passes
                        ngrams = _ngrams_ending_in(pass_ids == pass_id, tokens, order)
                        yield [np.full(len(ngrams[0]), language, ID_DTYPE), *ngrams]

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for language, *ngrams in _rebatch(extract_ngrams(batches)):
                for sharded in _shard_ngrams(
                    language, ngrams, num_shards * PARTS_PER_SHARD
                ):
                    records = iter_arrays(
                        sharded["values"], np.dtype((ID_DTYPE, (order + 2,)))
                    )
                    yield pa.record_batch(
                        {"shard": sharded["shard"], **_compress_records(records)}
                    )

        partial_counts = corpus.mapInArrow(
            pre_aggregate, "shard int, size long, values binary"
        ).groupBy("shard")
        shard_sums = partial_counts.applyInArrow(
            lambda shard: _aggregate_shard(shard, order, min_count, num_blocks),
            _SUMS_SCHEMA,
        )
        with releasing_shuffles(folder.spark):
            return (folder / str(pass_id)).write(
                map_blocks(shard_sums, merge_block, _SUMS_SCHEMA)
            )

    def merge_block(sums: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _partition_sums(num_blocks, *group)
            for group in _group_by_role_and_length(sums)
        )

    sums = reduce(DataFrame.union, map(run_pass, range(num_passes)))
    return sums.repartition(get_shuffle_partitions(folder.spark), "block")


def iter_block_sums(block: pa.Table, order: int) -> Iterator[Sums]:
    """Yield the stored and derived statistics for one block of :func:`count_ngrams` output."""
    for role, length, columns in _group_by_role_and_length(block):
        yield (sums := Sums.of(role, length, columns))
        if role == GRAM and length == order - 1:
            # Every token except END has a successor, so each occurrence of these is also a context.
            is_context = sums.symbols[-1] != END
            columns = (
                sums.language,
                sums.count,
                sums.count,
                *sums.symbols.view(np.int64),
            )
            yield Sums.of(CONTEXT, order, [col[is_context] for col in columns])
        if role == GRAM and length == 1:
            yield Sums.of(CONTEXT, 1, [sums.language, sums.count, sums.adjusted])
            yield Sums.of(
                SPECTRUM, 1, _adjusted_count_histogram(sums.language, sums.adjusted)
            )


def distinct_block_ids(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct language ids and symbol ids in a block of :func:`count_ngrams` output."""
    groups = [
        columns.view(KEY_DTYPE) for _, _, columns in _group_by_role_and_length(block)
    ]
    languages = [group[0] for group in groups]
    symbols = [group[3:].ravel() for group in groups]
    return sorted_distinct(languages), sorted_distinct(symbols)


def counts_of_counts(counts: DataFrame, order: int) -> DataFrame:
    """Count n-grams by ``language``, ``length`` and ``adjusted``, up to ``MAX_TRACKED_COUNT``."""

    def extract_histogram(block: pa.Table) -> pa.Table:
        parts = [np.zeros((4, 0), np.int64)]
        for sums in iter_block_sums(block, order):
            if sums.role == SPECTRUM:
                lengths = np.full_like(sums.count, sums.length)
                parts.append(
                    [sums.language, lengths, sums.symbols[0].view(np.int64), sums.count]
                )
        return pa.table(
            list(np.hstack(parts)), ["language", "length", "adjusted", "count"]
        )

    histograms = map_blocks(
        counts,
        extract_histogram,
        "language long, length long, adjusted long, count long",
    )
    return sum_measures(histograms, ["count"])


def _ngrams_ending_in(
    key_mask: np.ndarray, tokens: TokenArrays, order: int
) -> list[np.ndarray]:
    """Return n-grams ending in a selected key, one array per position, padded with ``END`` (0)."""
    ends = np.flatnonzero(key_mask.take(tokens.index))
    offsets = ends - np.repeat(
        tokens.bounds[:-1], np.diff(np.searchsorted(ends, tokens.bounds))
    )
    return [
        tokens.keys.take(tokens.index.take(ends - lag, mode="clip")) * (offsets >= lag)
        for lag in reversed(range(order))
    ]


def _sum_by_key(keys: np.ndarray, *measures: np.ndarray) -> list[np.ndarray]:
    """Return a representative row index for each distinct key, then each measure's per-key sums."""
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    sort_order = keys & ~index_mask
    sort_order |= np.arange(len(keys), dtype=KEY_DTYPE)
    sort_order.sort()
    sort_order &= index_mask
    sort_order = sort_order.view(np.int64)
    keys = keys.take(sort_order)
    if (keys[:-1] > keys[1:]).any():
        correction = np.argsort(keys, kind="stable")
        keys, sort_order = keys.take(correction), sort_order.take(correction)
    starts = run_starts(keys)
    bounds = np.append(starts, len(keys))
    return [
        sort_order.take(starts),
        *(segment_sums(col.take(sort_order), bounds) for col in measures),
    ]


def _rebatch(chunks: Iterable[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Concatenate column chunks into non-empty batches of about ``NGRAM_BATCH_SIZE`` rows."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= NGRAM_BATCH_SIZE:
            batch = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            num_rows = 0
            yield batch
    if num_rows:
        yield list(map(np.concatenate, zip(*buffer)))


def _shard_ngrams(
    language: np.ndarray, ngrams: list[np.ndarray], num_shards: int
) -> list[pa.RecordBatch]:
    """Aggregate n-grams into (language, symbols, count) records, sharded by last two symbols."""
    suffix_keys = ngram_keys(language, ngrams[-2:])
    indices, count = _sum_by_key(
        reduce(combine, ngrams[:-2], suffix_keys), np.ones(len(language), np.uint8)
    )
    columns = [col.take(indices) for col in (language, *ngrams)]
    records = np.column_stack([*columns, count.astype(language.dtype)])
    return (
        to_shard_rows(num_shards, suffix_keys.take(indices), values=records)
        .drop_columns("keys")
        .to_batches()
    )


def _compress_records(record_arrays: Iterable[np.ndarray]) -> dict[str, pa.Array]:
    """Compress record arrays into ``size`` and ``values``, byte-shuffling for a better ratio."""
    sizes, values, codec = [], [], pa.Codec("zstd")
    for records in record_arrays:
        sizes.append(records.nbytes)
        values.append(
            codec.compress(np.ascontiguousarray(records.view(np.uint8).T), asbytes=True)
        )
    return {
        "size": pa.array(sizes, pa.int64()),
        "values": pa.array(values, pa.binary()),
    }


def _decompress_columns(table: pa.Table, dtype: np.dtype, width: int) -> np.ndarray:
    """Decompress rows produced by :func:`_compress_records` and return the records as columns."""
    codec = pa.Codec("zstd")
    sizes = table["size"].to_pylist()
    buffers = (
        codec.decompress(blob.as_buffer(), size)
        for blob, size in zip(table["values"], sizes)
    )
    planes = [
        np.frombuffer(buf, np.uint8).reshape(width, dtype.itemsize, -1)
        for buf in buffers
    ]
    planes = np.concatenate(planes, axis=2).swapaxes(0, 1)
    return np.stack(list(planes), axis=2).view(dtype)[:, :, 0]


def _aggregate_shard(
    shard: pa.Table, order: int, min_count: int, num_blocks: int
) -> pa.Table:
    """Aggregate one shard's partial counts into statistics rows for :func:`count_ngrams`."""
    language, *symbols, count = _decompress_columns(shard, ID_DTYPE, order + 2)
    tables = []

    def emit(role: int, length: int, mask: np.ndarray, *columns: np.ndarray) -> None:
        indices = np.flatnonzero(mask)
        tables.append(
            _partition_sums(
                num_blocks, role, length, [col.take(indices) for col in columns]
            )
        )

    for length in range(order, 0, -1):
        measures = (
            [count] if length == order else [count, np.ones(len(count), np.uint8)]
        )
        indices, *sums = _sum_by_key(ngram_keys(language, symbols[-length:]), *measures)
        count, adjusted = sums[0], sums[-1]
        language, symbols = language.take(indices), [
            col.take(indices) for col in symbols[-length:]
        ]
        emit(
            GRAM,
            length,
            (count >= min_count) | (length == 1),
            language,
            count,
            adjusted,
            *symbols,
        )
        if length > 1:
            mask = (symbols[-2] == END) | (length < order)
            emit(
                CONTEXT,
                length,
                mask,
                language,
                np.zeros_like(language),
                adjusted,
                *symbols[:-1],
            )
            tables.append(
                _partition_sums(
                    num_blocks,
                    SPECTRUM,
                    length,
                    _adjusted_count_histogram(language, adjusted),
                )
            )
    return finalize_group_result(pa.concat_tables(tables))


def _adjusted_count_histogram(
    language: np.ndarray, adjusted: np.ndarray
) -> list[np.ndarray]:
    """Count n-grams per language and tracked adjusted count, as columns for :class:`Sums`."""
    bins = language.astype(np.int64) * (MAX_TRACKED_COUNT + 1) + adjusted
    bins, count = np.unique(bins[adjusted <= MAX_TRACKED_COUNT], return_counts=True)
    language, adjusted = np.divmod(bins, MAX_TRACKED_COUNT + 1)
    return [language, count, np.zeros_like(count), adjusted]


def _aggregate_sums(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate (language, count, adjusted, symbols) columns by n-gram; return keys and records."""
    language, count, adjusted, *symbols = columns
    keys = ngram_keys(language, [col.astype(KEY_DTYPE) for col in symbols])
    indices, count, adjusted = _sum_by_key(keys, count, adjusted)
    language, *symbols = (col.take(indices) for col in (language, *symbols))
    return keys.take(indices), np.column_stack([language, count, adjusted, *symbols])


def _partition_sums(
    num_blocks: int, role: int, length: int, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Build ``_SUMS_SCHEMA`` rows, partitioned so that all partial sums for a key share a block."""
    keys, records = _aggregate_sums(columns)
    sharded = to_shard_rows(num_blocks, keys, values=records)
    width = records.shape[1]
    metadata = {"role": role, "length": length, "width": width}
    metadata = {
        name: np.full(len(sharded), value, np.int32) for name, value in metadata.items()
    }
    values = _compress_records(
        iter_arrays(sharded["values"], np.dtype((np.int64, (width,))))
    )
    return pa.table({"block": sharded["shard"], **metadata, **values})


def _group_by_role_and_length(sums: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    """Group ``_SUMS_SCHEMA`` rows and yield each group's role, length and decompressed columns."""
    groups = defaultdict(list)
    for i, key in enumerate(
        zip(*sums.select(["role", "length", "width"]).to_pydict().values())
    ):
        groups[key].append(i)
    for (role, length, width), indices in sorted(groups.items()):
        yield role, length, _decompress_columns(
            sums.take(indices), np.dtype(np.int64), width
        )
