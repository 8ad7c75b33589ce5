"""Exact aggregates over the rating pairs that two items received from the same readers.

A self-join of a reader's ratings is quadratic, and nearly all of the resulting pairs occur once or
twice and are then filtered out. Three optimizations limit that cost, and none of them changes the
result:

* Duplicates are pre-aggregated. An *entry* holds the moments of one reader's ratings of one item:
  the count ``n``, the sum ``total`` and the sum of squares ``squares``. The sums over all rating
  pairs of two entries are products of those moments.
* Each item *defers* the entries of its most active readers (flagged as ``held``), as long as the
  sum of their squared counts stays within a budget. Pair generation skips pairs of two deferred
  entries. By the Cauchy-Schwarz inequality, the number of pairs skipped for any two items is at
  most that budget, so an item pair can reach ``min_pairs`` only if its partial count is within the
  budget of it. Deferred entries are compared only for those candidates. A reader who rated every
  book therefore costs linear rather than quadratic work. This is prefix filtering with an l2-norm
  bound, following Anastasiu and Karypis, "L2AP" (ICDE 2014).
* The remaining pairs are generated in the task that aggregates them; see
  :mod:`shelfwise.operators.shelves`. If a reader has too many entries for that, a tiled self-join
  distributes the work across tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    ceil,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfwise.operators import parcels
from shelfwise.operators.grouping import sum_measures
from shelfwise.operators.joins import measure_key_load, tiled_join, tiled_self_join
from shelfwise.operators.shelves import MOMENTS, Shelves
from shelfwise.sources.storage import materialize_and_clean_up, materialize

# Maps each sum over rating pairs (x, y) to the two entry moments whose product contributes to it.
PAIR_SUMS = {
    "pairs_num": ("n", "n"),
    "sum_x": ("total", "n"),
    "sum_y": ("n", "total"),
    "sum_xx": ("squares", "n"),
    "sum_yy": ("n", "squares"),
    "sum_xy": ("total", "total"),
}

# The sums needed to compute cosine similarity.
COSINE_SUMS = ("pairs_num", "sum_xx", "sum_yy", "sum_xy")

# Readers with fewer entries generate too few pairs to be worth deferring.
ACTIVE_READER_THRESHOLD = 16

# Caps the deferred entries per item, since they are collected into a single array value.
MAX_DEFERRAL_BUDGET = 64


def to_entries(ratings: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate ratings into one entry per reader and book. Each rating counts ``weight`` times."""
    score = F.col("book_rating").cast("double")
    weight = lit(weight)
    return ratings.groupBy("user_id", "isbn").agg(
        F.sum(weight).alias("n"),
        F.sum(weight * score).alias("total"),
        F.sum(weight * score * score).alias("squares"),
    )


def entries_by_reader(
    ratings: DataFrame, source: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Aggregate like :func:`to_entries`, using a columnar shuffle.

    The result is partitioned by reader if every reader fits in a single partition. ``source`` is
    the materialized table that the ratings were derived from.
    """
    score = F.col("book_rating").cast("double")
    weight = lit(weight).cast("long")
    moments = ratings.select(
        "user_id", "isbn", weight, weight * score, weight * score * score
    )
    moments = moments.toDF("user_id", "isbn", *MOMENTS)
    row_count, fits_partition = measure_key_load(source, "user_id")
    return parcels.add_up(
        moments, MOMENTS, row_count, ["user_id"] if fits_partition else []
    )


def best_score_entries(ratings: DataFrame, item: str = "isbn") -> DataFrame:
    """Return one entry per reader and item, using only the highest rating."""
    max_score = F.max("book_rating").cast("double")
    return ratings.groupBy("user_id", item).agg(
        lit(1).cast("long").alias("n"),
        max_score.alias("total"),
        (max_score * max_score).alias("squares"),
    )


def presence_entries(df: DataFrame) -> DataFrame:
    """Convert distinct reader-item rows to unit entries, for when only pair counts matter."""
    return df.withColumns({moment: lit(1).cast("long") for moment in MOMENTS})


def scale_entries(entries: DataFrame, factor: Column | int) -> DataFrame:
    """Scale the moments as if each rating occurred ``factor`` times."""
    return entries.withColumns({moment: F.col(moment) * factor for moment in MOMENTS})


def materialize_entries(entries: DataFrame) -> DataFrame:
    """Materialize entries, sorting each partition by reader to improve downstream compression."""
    return materialize_and_clean_up(entries.sortWithinPartitions("user_id"), "entries")


def find_active_readers(
    entries: DataFrame, reader_keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the readers eligible for deferral, with their entry count as ``activity``."""
    counts = entries.groupBy(*reader_keys).agg(count("*").alias("activity"))
    return counts.filter(F.col("activity") >= ACTIVE_READER_THRESHOLD)


def pair_sum_aggregates(first: Column, second: Column) -> list[Column]:
    """Build an aggregate expression for each pair sum from the moment structs of two entries."""
    return [
        F.sum(first[x] * second[y]).alias(name) for name, (x, y) in PAIR_SUMS.items()
    ]


def pair_products() -> dict[str, Column]:
    """Return the contribution of two entries to each pair sum, from moments suffixed 1 and 2."""
    return {name: F.col(f"{x}1") * F.col(f"{y}2") for name, (x, y) in PAIR_SUMS.items()}


def entry_products(
    first: np.ndarray, second: np.ndarray, names: Sequence[str] = tuple(PAIR_SUMS)
) -> dict[str, np.ndarray]:
    """Compute the equivalent of :func:`pair_products` for two NumPy arrays of entries."""
    return {
        name: first[x] * second[y]
        for name, (x, y) in PAIR_SUMS.items()
        if name in names
    }


def _aggregate_pair_sums(
    names: Sequence[str],
    least: float,
    first: np.ndarray,
    second: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the group offsets and sums of item pairs with at least ``least`` rating pairs."""
    products = entry_products(first, second, names)
    sums = {name: np.add.reduceat(terms, starts) for name, terms in products.items()}
    meets_threshold = sums["pairs_num"] >= least
    return starts[meets_threshold], {
        name: values[meets_threshold] for name, values in sums.items()
    }


@dataclass(frozen=True)
class PairAggregator:
    """Computes sums for the item pairs that have at least ``min_pairs`` rating pairs.

    Output pairs are ordered so that ``<item>1`` is less than ``<item>2``. Entries are paired only
    if they match on the ``within`` columns, so independent groups can be processed together. Only
    the sums listed in ``measures``, which must include ``pairs_num``, are computed and stored.
    """

    min_pairs: int = 1
    item: str = "isbn"
    within: tuple[str, ...] = ()
    reserve: bool = True
    measures: tuple[str, ...] = tuple(PAIR_SUMS)

    @property
    def budget(self) -> int:
        """The maximum number of rating pairs that may be skipped for any item pair.

        ``reserve`` leaves a quarter of ``min_pairs`` out of the budget, which prunes most chance
        co-occurrences before deferred entries are compared.
        """
        max_skipped = self.min_pairs * 3 // 4 if self.reserve else self.min_pairs - 1
        return min(max(max_skipped, 0), MAX_DEFERRAL_BUDGET)

    @property
    def least_formed(self) -> int:
        """The minimum partial count that can reach ``min_pairs`` once skipped pairs are added."""
        return max(self.min_pairs - self.budget, 1)

    @property
    def key(self) -> list[str]:
        """The columns that identify a pair."""
        return [*self.within, f"{self.item}1", f"{self.item}2"]

    def sums(self, entries: DataFrame) -> DataFrame:
        """Compute exact sums for every item pair that reaches ``min_pairs``.

        The entries are read several times, so they should be materialized.
        """
        if not self.budget:
            return self._formed_sums(entries, entries.limit(0))
        without_reserve = replace(self, reserve=False)
        deferred = without_reserve._spend(
            self.offers(entries), "activity", entries.count()
        )
        deferred = materialize_and_clean_up(deferred, "held")
        aggregator = without_reserve if self._reserve_is_costly(deferred) else self
        deferred = deferred.filter(F.col("spent") <= aggregator.budget)
        candidates = aggregator.candidates(aggregator._formed_sums(entries, deferred))
        return aggregator.settle(
            materialize_and_clean_up(candidates, "candidates"), deferred
        )

    def offers(self, entries: DataFrame) -> DataFrame:
        """Filter materialized entries to those eligible for deferral, adding ``activity``."""
        reader_keys = [*self.within, "user_id"]
        active_readers = materialize_and_clean_up(
            find_active_readers(entries, reader_keys), "readers"
        )
        return parcels.lookup_join(entries, active_readers, reader_keys, selective=True)

    def _formed_sums(self, entries: DataFrame, deferred: DataFrame) -> DataFrame:
        """Compute sums like :meth:`own_sums`, possibly omitting non-candidate pairs."""
        shelves = Shelves.of(entries, self.item, self.within)
        if not shelves.can_travel:
            return self.own_sums(
                materialize_and_clean_up(self.mark_held(entries, deferred), "marked")
            )
        return self.shelf_sums(shelves, deferred, self.least_formed)

    def shelf_sums(
        self,
        shelves: Shelves,
        deferred: DataFrame | None = None,
        least: float = -math.inf,
    ) -> DataFrame:
        """Compute pair sums from per-reader entry lists that are small enough to shuffle.

        Item pairs with fewer than ``least`` rating pairs may be omitted.
        """
        item_cols = (F.col(self.item).alias(name) for name in self.key[-2:])
        entry = struct(*MOMENTS)
        template_df = shelves.entries.groupBy(*self.within, *item_cols).agg(
            *pair_sum_aggregates(entry, entry)
        )
        schema = template_df.select(*self.key, *self.measures).schema
        sums = shelves.meet(
            partial(_aggregate_pair_sums, self.measures, least), schema, deferred
        )
        if not shelves.popular_slots:
            return sums
        partial_sums = shelves.meet_popular(
            partial(_aggregate_pair_sums, self.measures, -math.inf), schema, deferred
        )
        return sums.union(sum_measures(partial_sums, self.measures))

    def _reserve_is_costly(self, deferred: DataFrame) -> bool:
        """Check whether disabling the reserve would cut active readers' pairs by over 90%.

        This takes, for example, one very active reader listed three times, or eight such readers.
        """
        if self.budget == replace(self, reserve=False).budget:
            return False
        reader_counts = deferred.groupBy(*self.within, "user_id", "activity").agg(
            count_if(F.col("spent") <= self.budget).alias("fewer"),
            count("*").alias("more"),
        )
        cost_with_reserve, cost_without_reserve = (
            F.sum(F.pow("activity", 2) - F.pow(col, 2)) for col in ("fewer", "more")
        )
        return bool(
            reader_counts.agg(cost_with_reserve > 10 * cost_without_reserve).first()[0]
        )

    def hold_back(
        self,
        eligible: DataFrame,
        priority_col: str = "activity",
        row_count: int | None = None,
    ) -> DataFrame:
        """Select the entries to defer within each item's budget, highest ``priority_col`` first.

        ``row_count`` estimates the number of eligible entries. If omitted, they are counted first.
        """
        row_count = eligible.count() if row_count is None else row_count
        return self._spend(eligible, priority_col, row_count).select(*eligible.columns)

    def _spend(
        self, eligible: DataFrame, priority_col: str, row_count: int
    ) -> DataFrame:
        item_keys = [*self.within, self.item]
        order_by = [(priority_col, "descending"), ("user_id", "ascending")]
        with_cost = eligible.withColumn("cost", F.pow("n", 2)).filter(
            F.col("cost") <= self.budget
        )
        return parcels.take_within_budget(
            with_cost, row_count, item_keys, order_by, self.budget
        ).drop("cost")

    def mark_held(self, entries: DataFrame, deferred: DataFrame) -> DataFrame:
        """Add a boolean ``held`` column that flags the deferred entries."""
        join_keys = [*self.within, "user_id", self.item]
        flags = deferred.select(*join_keys, lit(True).alias("held"))
        return entries.join(flags, join_keys, "left").fillna({"held": False})

    def own_sums(self, flagged_entries: DataFrame) -> DataFrame:
        """Compute pair sums with a self-join on reader, skipping pairs of two deferred entries."""
        reader_keys = [*self.within, "user_id"]
        entries = flagged_entries.select(*reader_keys, self.item, *MOMENTS, "held")
        pairs = tiled_self_join(entries, reader_keys, self.item, passive=F.col("held"))
        sums = [F.sum(product).alias(name) for name, product in pair_products().items()]
        return pairs.groupBy(*self.key).agg(*sums).select(*self.key, *self.measures)

    def partial_sums(
        self, left: DataFrame, right: DataFrame, extra_join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Compute pair sums across two inputs; equals :meth:`own_sums` if they are the same.

        The result is linear in each input, so stored sums can be updated incrementally from deltas.
        """
        join_keys = [*self.within, "user_id", *extra_join_keys]
        left_item = F.col("own_item")
        right_item = F.col("other_item")
        left_entries = left.filter(~F.col("held")).select(
            *join_keys, F.col(self.item).alias("own_item"), *_prefix_moments("own")
        )
        right_entries = right.select(
            *join_keys,
            F.col(self.item).alias("other_item"),
            *_prefix_moments("other"),
            "held",
        )
        pairs = tiled_join(left_entries, right_entries, join_keys)
        pairs = pairs.filter(
            (left_item < right_item) | (F.col("held") & (left_item != right_item))
        )
        is_ascending = F.col("ascending")

        def choose_by_order(forward: Column, backward: Column) -> Column:
            return when(is_ascending, forward).otherwise(backward)

        def multiply_moments(x: str, y: str) -> Column:
            return F.col(f"own_{x}") * F.col(f"other_{y}")

        first, second = self.key[-2:]
        sums = [
            F.sum(
                choose_by_order(multiply_moments(x, y), multiply_moments(y, x))
            ).alias(name)
            for name, (x, y) in PAIR_SUMS.items()
        ]
        return (
            pairs.withColumn("ascending", left_item < right_item)
            .withColumns(
                {
                    first: choose_by_order(left_item, right_item),
                    second: choose_by_order(right_item, left_item),
                }
            )
            .groupBy(*self.key)
            .agg(*sums)
            .select(*self.key, *self.measures)
        )

    def candidates(self, partial_sums: DataFrame) -> DataFrame:
        """Keep the pairs that could still reach ``min_pairs`` once deferred entries are added."""
        return partial_sums.filter(F.col("pairs_num") >= self.least_formed)

    def settle(self, candidates: DataFrame, deferred: DataFrame) -> DataFrame:
        """Add the contributions of both items' deferred entries, then filter by ``min_pairs``.

        Both inputs are read several times, so they should be materialized.
        """
        names = [name for name in PAIR_SUMS if name in candidates.columns]

        def join_deferred(df: DataFrame, side: int) -> DataFrame:
            join_keys = [*self.within, f"{self.item}{side}"]
            output_col = f"held{side}"
            lookup_df = deferred.select(
                *self.within, self.item, "user_id", struct(*MOMENTS)
            )
            lookup_df = lookup_df.toDF(*join_keys, "user_id", "entry")
            return parcels.collect(
                df, lookup_df, join_keys, output_col, like=candidates
            )

        # An item that has not used its full budget gives a tighter upper bound on the pair count.
        budget_used = expr(
            "aggregate(held1.entry.n, 0D, (so_far, n) -> so_far + n * n)"
        )
        upper_bound = F.col("pairs_num") + sqrt(self.budget * zeroifnull(budget_used))
        joined = join_deferred(
            join_deferred(candidates, 1).filter(upper_bound >= self.min_pairs), 2
        )
        joined = joined.withColumns(
            {col: map_from_entries(col) for col in ("held1", "held2")}
        )
        first, second = F.col("held1"), F.col("held2")

        def finalize_sum(name: str) -> Column:
            x, y = PAIR_SUMS[name]
            total = aggregate(
                "shared",
                F.col(name),
                lambda acc, user_id: acc + first[user_id][x] * second[user_id][y],
            )
            return coalesce(total, F.col(name)).alias(name)

        shared_readers = array_intersect(map_keys(first), map_keys(second))
        return (
            joined.withColumn("shared", shared_readers)
            .select(*self.key, *map(finalize_sum, names))
            .filter(F.col("pairs_num") >= self.min_pairs)
        )


def _prefix_moments(prefix: str) -> list[Column]:
    return [F.col(moment).alias(f"{prefix}_{moment}") for moment in MOMENTS]


def generate_rating_pairs(ratings: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Generate all pairs of a reader's ratings of different books, with ``isbn1 < isbn2``.

    Each rating counts ``weight`` times. The output is quadratic in a reader's rating count and is
    distributed with a tiled join. To score book pairs, use :class:`PairAggregator`, which avoids
    generating it.
    """
    columns = ["user_id", "isbn", "book_rating"]
    counts = ratings.groupBy(*columns).agg(F.sum(lit(weight)).alias("n"))
    # Salt n duplicates into sqrt(n) buckets: enough to parallelize without a quadratic join.
    n_buckets = ceil(sqrt("n"))
    salted = counts.withColumn("bundle", explode(sequence(lit(0), n_buckets - 1)))
    copies = floor((F.col("n") + F.col("bundle")) / n_buckets).alias("copies")
    materialized = materialize(salted.select(*columns, "bundle", copies), "ratings")
    pairs = tiled_self_join(
        materialized.withColumnRenamed("book_rating", "rating"), ["user_id"], "isbn"
    )
    for side in "12":
        pairs = pairs.withColumn(
            f"copy{side}", explode(sequence(lit(1), f"copies{side}"))
        )
    return pairs.select("isbn1", "isbn2", "rating1", "rating2", "user_id")


def count_pairs_per_reader(entries: DataFrame) -> DataFrame:
    """Compute each reader's rating pair count and share of the total, without generating pairs."""
    n = F.col("n").cast("decimal(18, 0)")
    n_pairs = (F.sum(n) * F.sum(n) - F.sum(n * n)) / 2
    reader_stats = entries.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        count("*").alias("n_books"),
        n_pairs.cast("long").alias("n_pairs"),
    )
    reader_stats = materialize(reader_stats, "readers")
    total_pairs = reader_stats.agg(F.sum(F.col("n_pairs").cast("double"))).scalar()
    return reader_stats.withColumn("pair_share", try_divide("n_pairs", total_pairs))
