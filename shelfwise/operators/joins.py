"""Join and partitioning helpers for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

# Target number of rows from each side of the join in one tile.
TILE_ROWS = 256

# Keys are hashed into slots, and all keys in a slot use the band count of its largest key. This
# splits every hot key while bounding the size of the broadcast table.
KEY_SLOTS = 1 << 20

# Caps the replication factor of a row.
MAX_BANDS = 16_384

# Approximate upper and lower bounds on the rows per task in :func:`spread`.
MAX_TASK_ROWS = 1_000_000
MIN_TASK_ROWS = 10_000

_LOAD_SLOTS = 4_096
_TILE = ("_left_band", "_right_band")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before adaptive query execution (AQE) adjusts it."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, size: int) -> int:
    """Estimate how many tasks ``size`` rows need to use the available cores and keep tasks small."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        min(parallelism, 1 + size // MIN_TASK_ROWS), math.ceil(size / MAX_TASK_ROWS)
    )


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition about ``size`` rows by key, scaling the partition count to bound task size.

    Downstream aggregations and windows that include the keys need no further shuffle.
    """
    return rows.repartition(estimate_task_count(rows, size), *keys)


def measure_key_load(rows: DataFrame, key: str) -> tuple[int, bool]:
    """Return the number of rows with a non-null key and whether every key fits in one task."""
    slot_counts = (
        rows.dropna(subset=key).groupBy(pmod(F.hash(key), lit(_LOAD_SLOTS))).count()
    )
    total_rows, max_slot_rows = (
        value or 0 for value in slot_counts.agg(F.sum("count"), F.max("count")).first()
    )
    return total_rows, max_slot_rows <= MAX_TASK_ROWS + total_rows / _LOAD_SLOTS


def choose_partition_keys(
    rows: DataFrame, key: str, secondary_key: str
) -> tuple[int, list[Column]]:
    """Return the row count and partition expressions: ``key``, plus ``secondary_key`` for hot keys."""
    slot = pmod(F.hash(key), lit(_LOAD_SLOTS))
    slot_counts = dict(rows.groupBy(slot).count().collect())
    total_rows = sum(slot_counts.values())
    hot_slots = [
        slot_id
        for slot_id, n in slot_counts.items()
        if n > MIN_TASK_ROWS + 2 * total_rows / _LOAD_SLOTS
    ]
    return total_rows, [col(key), when(slot.isin(hot_slots), col(secondary_key))]


def repartition_unless_skewed(
    rows: DataFrame, key: str, source: DataFrame, fanout: int = 1
) -> DataFrame:
    """Repartition with :func:`spread`, assuming about ``fanout`` rows per row of ``source``.

    If any key is too large for one task, ``rows`` is returned unchanged and downstream
    aggregations shuffle as usual.
    """
    source_count, fits_in_task = measure_key_load(source, key)
    return spread(rows, fanout * source_count, key) if fits_in_task else rows


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    AQE broadcasts the table if its runtime size allows, and otherwise splits skewed partitions.
    However, it only splits a join that has its own shuffles, not one that shares partitioning with
    an upstream or downstream aggregation on the same key, as most lookups do. Null-safe equality
    partitions by expressions other than the bare key, so this join only shares partitioning with
    a directly adjacent lookup on the same keys, which callers should avoid. It also means that
    null keys match each other.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def bloom_filter(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose keys are in ``table``, plus a few false positives, without shuffling ``rows``.

    Uses a single-hash Bloom filter, broadcast as at most ``KEY_SLOTS`` 64-bit words. The keys must
    have the same types on both sides. Null keys match each other.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(KEY_SLOTS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitset = table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (bit_get("_bits", bit_index) == 1)
    return rows.join(broadcast(bitset), might_contain, "left_semi")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides.

    Such keys have small inputs but huge outputs, so AQE does not detect the skew. Each side is
    salted into bands, and every pair of left and right bands is joined as a separate tile. Both
    inputs are read twice, so they should be materialized or cheap to recompute.
    """
    left = left.dropna(subset=list(keys))
    right = right.dropna(subset=list(keys))
    tagged_keys = left.selectExpr(*keys, "false AS is_right").union(
        right.selectExpr(*keys, "true")
    )
    grids = _plan_tile_grids(tagged_keys, keys, col("is_right"), tile_rows)

    def salt_and_replicate(
        df: DataFrame, band_col: str, other_band_col: str
    ) -> DataFrame:
        # The partition ID separates exact duplicates and, unlike rand(), is stable across task retries.
        salt = xxhash64(*df.columns, spark_partition_id())
        tiles = (
            _with_band_counts(df, keys, grids)
            .withColumn(band_col, pmod(salt, col(f"{band_col}s")).cast("int"))
            .withColumn(
                other_band_col, explode(sequence(lit(0), col(f"{other_band_col}s") - 1))
            )
        )
        return tiles.drop("_left_bands", "_right_bands")

    left_tiles = salt_and_replicate(left, "_left_band", "_right_band")
    return _join_tiles(
        left_tiles, salt_and_replicate(right, "_right_band", "_left_band"), keys
    ).drop(*_TILE)


def tiled_self_join(
    rows: DataFrame,
    keys: Sequence[str],
    item_col: str,
    passive: Column | bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each unordered pair of rows that share a key and differ in ``item_col``.

    Pairs of two ``passive`` rows are excluded. Non-key columns appear twice, with suffix 1 for the
    row with the smaller item and suffix 2 for the other. Hot keys are salted into bands as in
    :func:`tiled_join`, but only the upper triangle of tiles is built, skipping tiles in which both
    bands are passive.
    """
    rows, passive = rows.dropna(subset=list(keys)), lit(passive)
    value_cols = [name for name in rows.columns if name not in keys]
    active_bands = col("_left_bands")
    passive_bands = col("_right_bands")
    salt = xxhash64(*rows.columns)
    band = when(passive, active_bands + pmod(salt, passive_bands))
    band = band.otherwise(pmod(salt, active_bands)).cast("int")
    # A key that is not split keeps its active and passive rows in a single tile.
    band = when(col("_split"), band).otherwise(0)
    grids = _plan_tile_grids(rows, keys, passive, tile_rows).withColumn(
        "_split", lit(True)
    )
    banded = _with_band_counts(rows, keys, grids)
    last_band = when(col("_split"), active_bands + passive_bands - 1).otherwise(0)

    left = banded.filter(~passive).select(
        *keys,
        *(col(name).alias(f"{name}1") for name in value_cols),
        band.alias("_left_band"),
        explode(sequence(band, last_band)).alias("_right_band"),
    )
    right = banded.select(
        *keys,
        *(col(name).alias(f"{name}2") for name in value_cols),
        passive.alias("_passive"),
        explode(sequence(lit(0), least(band, active_bands - 1))).alias("_left_band"),
        band.alias("_right_band"),
    )
    left_item = col(f"{item_col}1")
    right_item = col(f"{item_col}2")
    is_emitted_once = col("_passive") | (col("_left_band") != col("_right_band"))
    pair_filter = when(is_emitted_once, left_item != right_item).otherwise(
        left_item < right_item
    )
    pairs = _join_tiles(left, right, keys).filter(pair_filter)
    ordered_cols = [
        expr(f"if(_ascending, {name}{suffix}, {name}{other_suffix})").alias(
            name + suffix
        )
        for suffix, other_suffix in ("12", "21")
        for name in value_cols
    ]
    return pairs.withColumn("_ascending", left_item < right_item).select(
        *keys, *ordered_cols
    )


def _slot(keys: Sequence[str]) -> Column:
    # Cast to string so equal keys hash the same even if the two sides use different type widths.
    return pmod(xxhash64(*(col(key).cast("string") for key in keys)), lit(KEY_SLOTS))


def _plan_tile_grids(
    rows: DataFrame, keys: Sequence[str], is_right: Column, tile_rows: int
) -> DataFrame:
    """Return the left and right band counts for each slot that has a key larger than one tile."""
    key_counts = rows.groupBy(*keys).agg(
        count_if(~is_right).alias("left"), count_if(is_right).alias("right")
    )

    def count_bands(side: str) -> Column:
        required_bands = greatest(ceil(F.max(side) / tile_rows), lit(1))
        return least(required_bands, lit(MAX_BANDS)).cast("int").alias(f"_{side}_bands")

    hot_keys = key_counts.filter(greatest("left", "right") > tile_rows)
    return hot_keys.groupBy(_slot(keys).alias("_slot")).agg(
        count_bands("left"), count_bands("right")
    )


def _with_band_counts(
    rows: DataFrame, keys: Sequence[str], grids: DataFrame
) -> DataFrame:
    joined = rows.join(broadcast(grids), _slot(keys) == col("_slot"), "left")
    return joined.drop("_slot").fillna(1, ["_left_bands", "_right_bands"])


def _join_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Tile inputs are small, so set the partition count explicitly to stop AQE from coalescing them.
    join_keys = [*keys, *_TILE]
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (side.repartition(n_partitions, *join_keys) for side in (left, right))
    return left.join(right.hint("merge"), join_keys)
