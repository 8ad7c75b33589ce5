"""Generate entry pairs inside the task that aggregates them, so pairs are never shuffled.

A *shelf* is one reader's entries. Each pair is *owned* by the item that sorts first, and items are
hashed to buckets. Each bucket receives one compressed copy of the entries its items pair with, so
it sees all common readers of its pairs. This is Gustavson's row-wise sparse matrix multiplication
(TOMS 1978).

A popular item would skew most shelves into one bucket, so the other item owns its pairs instead.
Pairs of two popular items are generated in the reader's partition: there are few distinct ones, so
partial aggregation is effective.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.operators import parcels
from shelfwise.operators.joins import estimate_task_count

MOMENTS = ("n", "total", "squares")

# Bit flags for an entry's ``passive`` column. Two entries that share a flag are not paired.
HELD_BACK, UNCHANGED = 1, 2

# These limits bound per-task memory usage. They never affect results.
PAIRS_PER_BUCKET = 2_000_000
PAIR_BATCH_SIZE = 200_000
MAX_SHELF = 100_000

# Entries are counted by item in ITEM_SLOTS hash slots. A slot's items are popular if its count
# exceeds twice the mean by more than POPULAR_FROM.
ITEM_SLOTS = 1 << 16
POPULAR_FROM = 10_000

# Number of hash slots used to estimate shelf sizes from the slot counts' deviation from the mean.
SHELF_SLOTS = 1 << 12

_NUMPY_DTYPES = {"int": np.int32, "bigint": np.int64, "double": np.float64}
_FLAG_FIELDS = [
    ("passive", np.uint8),
    ("popular", bool),
    ("owner", bool),
    ("starts_shelf", bool),
]
_SHUFFLE_BLOCK_SCHEMA = (
    "bucket int, size int, kinds int, records binary, codes binary, names binary"
)

# Takes the two entries of each co-occurrence, sorted by item pair, and each pair's start offset.
# Returns the index of a representative co-occurrence for each output row, and the output columns.
PairReducer = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, Mapping[str, np.ndarray]]
]


@dataclass(frozen=True)
class Shelves:
    """A materialized table of ``size`` entries that generate an estimated ``pairs`` pairs."""

    entries: DataFrame
    item: str
    within: tuple[str, ...]
    size: int
    pairs: float
    longest: int
    popular_slots: tuple[int, ...]

    @classmethod
    def of(
        cls, entries: DataFrame, item: str = "isbn", within: tuple[str, ...] = ()
    ) -> "Shelves":
        """Collect size and skew statistics for entries grouped by ``within`` columns and reader."""
        keys = [*within, "user_id", item]
        passive = "passive" if "passive" in entries.columns else lit(0).alias("passive")
        entries = entries.select(*keys, *MOMENTS, passive).dropna(subset=keys)
        shelf_slot_counts = entries.groupBy(
            pmod(xxhash64(*within, "user_id"), lit(SHELF_SLOTS))
        ).count()
        stats = shelf_slot_counts.agg(
            F.sum("count"), F.sum(F.pow("count", 2)), F.max("count")
        ).first()
        size, sum_squares, max_count = (value or 0 for value in stats)
        pairs = (sum_squares - size**2 / SHELF_SLOTS) / 2
        longest = max_count - size // SHELF_SLOTS
        item_slot_counts = entries.groupBy(expr(_slot(item))).count()
        popular_slots = item_slot_counts.where(
            col("count") > POPULAR_FROM + 2 * size / ITEM_SLOTS
        )
        popular_rows = popular_slots.collect() if size > POPULAR_FROM else []
        return cls(
            entries,
            item,
            within,
            size,
            pairs,
            longest,
            tuple(slot for slot, _ in popular_rows),
        )

    @property
    def can_travel(self) -> bool:
        """Whether every shelf fits in a task and has string items and supported numeric types."""
        types = dict(self.entries.dtypes)
        has_numpy_dtypes = all(
            types[name] in _NUMPY_DTYPES for name in (*self.within, *MOMENTS)
        )
        return (
            has_numpy_dtypes
            and types[self.item] == "string"
            and self.longest <= MAX_SHELF
        )

    def is_popular(self) -> Column:
        """Return a predicate matching rows whose item hashes to a popular slot."""
        slots = ", ".join(map(str, self.popular_slots))
        return expr(f"{_slot(self.item)} IN ({slots})") if slots else lit(False)

    def meet(
        self, summary: PairReducer, schema: StructType, held: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate each reader's entry pairs, unless both are deferred (``held``) or both popular.

        ``schema`` lists the ``within`` columns, the two items in ascending order, then the results.
        """
        num_buckets = max(
            estimate_task_count(self.entries, self.size),
            math.ceil(self.pairs / PAIRS_PER_BUCKET),
        )
        bucket = pmod(xxhash64(self.item), lit(num_buckets))
        map_step, reduce_step = self._steps(summary, schema)
        return (
            self._by_reader(held, lit(True))
            .withColumns({"bucket": bucket, "popular": self.is_popular()})
            .mapInArrow(map_step, _SHUFFLE_BLOCK_SCHEMA)
            .repartitionById(num_buckets, col("bucket"))
            .mapInArrow(reduce_step, schema)
        )

    def meet_popular(
        self, summary: PairReducer, schema: StructType, held: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate pairs of popular items like :meth:`meet`, with partial results per task."""
        map_step, reduce_step = self._steps(summary, schema)
        df = self._by_reader(held, self.is_popular())
        df = df.withColumns({"bucket": lit(0), "popular": lit(False)})
        return df.mapInArrow(lambda batches: reduce_step(map_step(batches)), schema)

    def _by_reader(self, held: DataFrame | None, predicate: Column) -> DataFrame:
        """Add marker rows for deferred entries, filter by ``predicate`` and partition by reader."""
        df = self.entries.withColumn("is_mark", lit(False))
        if held is not None:
            markers = held.select(
                *self.within, "user_id", self.item, lit(True).alias("is_mark")
            )
            df = df.unionByName(markers, allowMissingColumns=True)
        return parcels.spread(df.where(predicate), self.size, "user_id")

    def _steps(
        self, summary: PairReducer, schema: StructType
    ) -> tuple[Callable, Callable]:
        types = dict(self.entries.dtypes)
        numeric_fields = [
            (name, _NUMPY_DTYPES[types[name]]) for name in (*self.within, *MOMENTS)
        ]
        layout = np.dtype([*numeric_fields, ("length", np.int32), *_FLAG_FIELDS])
        map_step = partial(_partition_into_blocks, self.item, self.within, layout)
        return map_step, partial(
            _reduce_bucket_pairs, self.within, layout, summary, to_arrow_schema(schema)
        )


def _slot(item: str) -> str:
    return f"pmod(hash(`{item}`), {ITEM_SLOTS})"


class _PartnerIndex:
    """Index of each entry's partners: later entries on its shelf that share no ``passive`` flag.

    Entries must be sorted by shelf.
    """

    def __init__(self, shelf_ids: np.ndarray, passive: np.ndarray):
        ends = np.searchsorted(shelf_ids, shelf_ids, "right")
        self._pool = np.zeros(0, np.int64)
        self._starts, self.counts = np.zeros((2, len(shelf_ids)), np.int64)
        for flags in np.unique(passive):
            indices = np.flatnonzero(passive == flags)
            is_eligible = (passive & flags) == 0
            eligible_before = np.append(0, np.cumsum(is_eligible))
            self._starts[indices] = len(self._pool) + eligible_before[indices + 1]
            self.counts[indices] = (
                eligible_before[ends[indices]] - eligible_before[indices + 1]
            )
            self._pool = np.append(self._pool, np.flatnonzero(is_eligible))

    def of(self, entry_indices: np.ndarray) -> np.ndarray:
        """Return the concatenated partner indices of the given entries."""
        counts = self.counts[entry_indices]
        offsets = self._starts[entry_indices] - (np.cumsum(counts) - counts)
        return self._pool[np.arange(counts.sum()) + np.repeat(offsets, counts)]


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _factorize_rows(*columns: pa.Array) -> np.ndarray:
    """Encode each distinct row as a unique integer."""
    codes = np.zeros(len(columns[0]), np.int64)
    for encoded in map(pc.dictionary_encode, columns):
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    return codes


def _partition_into_blocks(
    item: str,
    within: tuple[str, ...],
    layout: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one shuffle block per bucket from complete shelves and their deferred-entry markers."""
    if not (batches := list(batches)):
        return
    rows = pa.concat_batches(batches)
    names = rows[item].dictionary_encode()
    rank = (
        pc.rank(names.dictionary).to_numpy().astype(np.int64)[names.indices.to_numpy()]
        - 1
    )
    shelf_ids = _factorize_rows(*rows.select([*within, "user_id"]).columns)
    sort_keys = (2 * shelf_ids + np.asarray(rows["popular"])) * len(rows) + rank
    is_marker = np.asarray(rows["is_mark"])
    order = np.argsort(sort_keys)
    order = order[~is_marker[order]]
    rows = rows.take(order)
    shelf_ids = shelf_ids[order]
    is_deferred = np.isin(sort_keys[order], sort_keys[is_marker])

    records = np.zeros(len(rows), layout)
    passive = (np.asarray(rows["passive"]) | HELD_BACK * is_deferred).astype(np.uint8)
    records["passive"], records["length"] = passive, np.asarray(
        pc.binary_length(rows[item])
    )
    for name in (*within, *MOMENTS, "popular"):
        records[name] = np.asarray(rows[name])
    partners = _PartnerIndex(shelf_ids, passive)
    bucket = rows["bucket"].to_numpy()
    owners = np.flatnonzero(~records["popular"] & (partners.counts > 0))
    owners = owners[np.argsort(bucket[owners], kind="stable")]
    for bucket_owners in np.split(owners, _run_starts(bucket[owners]))[1:]:
        # Among a shelf's owners with the same flags, the first one's partners include all the rest's.
        _, first_indices = np.unique(
            shelf_ids[bucket_owners] << 8 | passive[bucket_owners], return_index=True
        )
        block_indices = np.sort(
            np.append(bucket_owners, partners.of(bucket_owners[first_indices]))
        )
        block_indices = block_indices[_run_starts(block_indices)]
        block_records = records.take(block_indices)
        block_records["owner"][np.searchsorted(block_indices, bucket_owners)] = True
        block_records["starts_shelf"][_run_starts(shelf_ids[block_indices])] = True
        yield _encode_block(
            bucket[bucket_owners[0]], block_records, rows[item].take(block_indices)
        )


def _encode_block(bucket: int, records: np.ndarray, names: pa.Array) -> pa.RecordBatch:
    """Build a compressed shuffle block, dictionary-encoding the low-cardinality records."""
    buffers = [None, pa.py_buffer(records.view(np.uint8))]
    binary_records = pa.Array.from_buffers(
        pa.binary(records.itemsize), len(records), buffers
    )
    encoded = binary_records.dictionary_encode()
    dictionary_size = len(encoded.dictionary)
    header = {"bucket": bucket, "size": len(records), "kinds": dictionary_size}
    payload = {
        "records": encoded.dictionary.buffers()[1][
            : dictionary_size * records.itemsize
        ],
        "codes": encoded.indices.to_numpy()
        .astype(np.min_scalar_type(dictionary_size))
        .tobytes(),
        "names": names.buffers()[2][: int(records["length"].sum())],
    }
    return pa.record_batch(
        {name: np.array([value], np.int32) for name, value in header.items()}
        | {
            name: [pa.compress(data, "zstd", asbytes=True)]
            for name, data in payload.items()
        }
    )


def _decompress_array(data: bytes, size: int, layout: np.dtype) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * layout.itemsize, "zstd"), layout)


def _open(
    batches: Iterator[pa.RecordBatch], layout: np.dtype
) -> tuple[np.ndarray, pa.Array]:
    """Decode shuffle blocks into entry records and their item names."""
    records, name_bytes = bytearray(), bytearray()
    for block in (row for batch in batches for row in batch.to_pylist()):
        dictionary = _decompress_array(block["records"], block["kinds"], layout)
        codes = _decompress_array(
            block["codes"], block["size"], np.min_scalar_type(len(dictionary))
        )
        block_records = dictionary.take(codes)
        records += block_records.tobytes()
        name_bytes += pa.decompress(
            block["names"], int(block_records["length"].sum()), "zstd"
        )
    records = np.frombuffer(records, layout)
    offsets = pa.py_buffer(np.append(0, np.cumsum(records["length"], dtype=np.int64)))
    return records, pa.LargeStringArray.from_buffers(
        len(records), offsets, pa.py_buffer(name_bytes)
    )


def _reduce_bucket_pairs(
    within: tuple[str, ...],
    layout: np.dtype,
    summary: PairReducer,
    fields: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a bucket's pairs in batches, keeping all pairs owned by an item in one batch."""
    records, names = _open(batches, layout)
    if not len(records):
        return
    codes = _factorize_rows(*(pa.array(records[name].copy()) for name in within), names)
    partners = _PartnerIndex(np.cumsum(records["starts_shelf"]), records["passive"])
    owners = np.flatnonzero(records["owner"])
    radix = codes.max() + 1
    owners = owners[np.argsort(codes[owners])]
    counts = partners.counts[owners]
    item_starts = _run_starts(codes[owners])
    batch_ids = (np.cumsum(counts) - counts)[item_starts] // PAIR_BATCH_SIZE
    for batch_owners in np.split(owners, item_starts[_run_starts(batch_ids)])[1:]:
        first, second = np.repeat(
            batch_owners, partners.counts[batch_owners]
        ), partners.of(batch_owners)
        pair_codes = codes[first] * radix + codes[second]
        order = np.argsort(pair_codes)
        order = order[(codes[first] != codes[second])[order]]
        first, second = first[order], second[order]
        swap = np.flatnonzero(records["popular"][second])
        swap = swap[
            np.asarray(pc.greater(names.take(first[swap]), names.take(second[swap])))
        ]
        first[swap], second[swap] = second[swap], first[swap]

        indices, results = summary(
            records.take(first), records.take(second), _run_starts(pair_codes[order])
        )
        key_columns = [records[name][first[indices]] for name in within]
        key_columns += [names.take(side[indices]) for side in (first, second)]
        yield pa.RecordBatch.from_pydict(
            {**dict(zip(fields.names, key_columns)), **results}, fields
        )
