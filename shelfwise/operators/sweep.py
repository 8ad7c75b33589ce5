"""Count links for each combination of the two thresholds without enumerating most pairs.

Nearly all book pairs have a single common reader, so their score depends only on that reader's two
entries. A reader's entries have few distinct moments, so those pairs are counted in groups of equal
moments, treating every reader as the only common one. Only pairs that may have multiple common
readers are enumerated, to replace their single-reader contributions with their exact score.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from shelfwise.operators.joins import lookup, tiled_join, tiled_self_join
from shelfwise.operators.pairs import MOMENTS, entry_products, pair_products
from shelfwise.operators.shelves import Shelves
from shelfwise.operators.similarity import symmetrize_pairs, cosine_similarity
from shelfwise.sources.storage import materialize

SIMILARITY_THRESHOLDS = (0.9, 0.95, 0.98, 0.99)
PAIR_COUNT_THRESHOLDS = (1, 2, 5, 10, 20)

# Above this ratio, a few very active readers generate most pairs, so early pruning is worthwhile.
MAX_PAIRS_PER_ENTRY = 100

_PAIR_KEYS = ["isbn1", "isbn2"]
_PAIR_MOMENT_COLUMNS = [f"{moment}{side}" for side in "12" for moment in MOMENTS]


def threshold_sweep(
    entries: DataFrame,
    similarity_thresholds: Sequence[float] = SIMILARITY_THRESHOLDS,
    pair_count_thresholds: Sequence[int] = PAIR_COUNT_THRESHOLDS,
) -> DataFrame:
    """Count links and linked books for each combination of the two thresholds.

    ``entries`` must be materialized and contain only ratings above 0.
    """
    corrections = symmetrize_pairs(_compute_corrections(entries)).drop("seed_isbn")
    link_counts = cosine_similarity(
        _count_links_by_moments(entries).unionByName(corrections)
    )

    def count_links(min_similarity: float, min_pairs: int) -> Column:
        meets_thresholds = (col("similarity") >= min_similarity) & (
            col("pairs_num") >= min_pairs
        )
        return F.sum(when(meets_thresholds, col("links")))

    threshold_grid = list(product(similarity_thresholds, pair_count_thresholds))
    degrees = link_counts.groupBy("isbn").agg(
        *(
            count_links(*thresholds).alias(f"links{i}")
            for i, thresholds in enumerate(threshold_grid)
        )
    )
    results = [
        struct(
            lit(float(min_similarity)).alias("min_similarity"),
            lit(min_pairs).alias("min_pairs"),
            expr(f"coalesce(sum(links{i}), 0) div 2").alias("n_links"),
            count_if(col(f"links{i}") > 0).alias("n_books"),
        )
        for i, (min_similarity, min_pairs) in enumerate(threshold_grid)
    ]
    return degrees.agg(array(*results).alias("outcomes")).select(inline("outcomes"))


def _compute_corrections(entries: DataFrame) -> DataFrame:
    """Compute ``links`` deltas per book pair: +1 for its exact sums, -1 for each reader's sums."""
    shelves = Shelves.of(entries)
    use_arrow = (
        shelves.can_travel and shelves.pairs <= MAX_PAIRS_PER_ENTRY * shelves.size
    )
    entries_to_join = entries.filter(shelves.is_popular()) if use_arrow else entries
    cooccurrences = materialize(count_shared_readers(entries_to_join), "meetings")
    sums = [
        F.sum(col("readers") * term).alias(name)
        for name, term in pair_products().items()
    ]
    exact_sums = cooccurrences.groupBy(*_PAIR_KEYS).agg(lit(1).alias("links"), *sums)
    corrections = exact_sums.unionByName(
        _single_reader_sums(
            cooccurrences.withColumn("links", -col("readers")), *_PAIR_KEYS
        )
    )
    return (
        corrections.union(shelves.meet(_reduce_corrections, corrections.schema))
        if use_arrow
        else corrections
    )


def _reduce_corrections(
    first: np.ndarray, second: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Reduce co-occurrences to :func:`_compute_corrections` rows for multi-reader pairs."""
    reader_counts = np.diff(starts, append=len(first))
    indices = np.flatnonzero(np.repeat(reader_counts > 1, reader_counts))
    reader_counts = reader_counts[reader_counts > 1]
    sides, starts = (first[indices], second[indices]), np.cumsum(
        reader_counts
    ) - reader_counts
    exact_sums = {
        name: np.add.reduceat(terms, starts)
        for name, terms in entry_products(*sides).items()
    }
    for side in sides:
        all_equal = side["total"] * side["total"] == side["n"] * side["squares"]
        side["total"][all_equal] = side["squares"][all_equal] = side["n"][all_equal]
    sums = {
        name: np.append(exact_sums[name], reader_terms)
        for name, reader_terms in entry_products(*sides).items()
    }
    link_deltas = np.repeat([1, -1], [len(starts), len(indices)])
    return np.append(indices[starts], indices), {"links": link_deltas, **sums}


def count_shared_readers(entries: DataFrame) -> DataFrame:
    """Count common ``readers`` per book pair and combination of entry moments.

    Includes every pair with at least two common readers, with complete counts, and a few pairs
    with only one. A book's ``leader`` is its most active reader. When two books share a leader,
    that reader's entry pair is skipped in the self-join and added afterwards. Each book also has
    a 64-bit sketch of its hashed readers, and a pair is kept only if the two sketches indicate a
    possible second common reader.
    """
    activity = entries.groupBy("user_id").agg(count("*").alias("activity"))
    reader_bit = expr("shiftleft(1L, pmod(hash(user_id), 64))").alias("bit")
    top_reader = F.max(struct("activity", "user_id", *MOMENTS)).alias("leader")
    grouped_by_bit = lookup(entries, activity, ["user_id"]).groupBy("isbn", reader_bit)
    books = grouped_by_bit.agg(count("*").alias("readers"), top_reader).groupBy("isbn")
    books = books.agg(
        bit_or("bit").alias("once"),
        expr("bit_or(if(readers > 1, bit, 0))").alias("twice"),
        F.max("leader").alias("leader"),
    )
    books = materialize(books.filter("bit_count(once) > 1 OR twice != 0"), "books")
    sketched = lookup(entries, books, ["isbn"])
    sketched = sketched.withColumn("leads", expr("user_id = leader.user_id")).drop(
        "leader"
    )

    cooccurrences = tiled_self_join(
        materialize(sketched, "entries"), ["user_id"], "isbn", col("leads")
    )
    cooccurrences = cooccurrences.filter(
        "bit_count(once1 & once2) > 1 OR (twice1 & twice2) != 0"
    )
    cooccurrences = cooccurrences.groupBy(*_PAIR_KEYS, *_PAIR_MOMENT_COLUMNS).agg(
        count("*").alias("readers")
    )
    cooccurrences = materialize(cooccurrences, "meetings")

    top_reader_pairs = cooccurrences.select(*_PAIR_KEYS).distinct()
    for side in "12":
        top_readers = books.select("isbn", "leader.*").drop("activity")
        top_readers = top_readers.toDF(*(name + side for name in top_readers.columns))
        top_reader_pairs = lookup(top_reader_pairs, top_readers, [f"isbn{side}"])
    return cooccurrences.union(
        top_reader_pairs.filter("user_id1 = user_id2").select(
            *_PAIR_KEYS, *_PAIR_MOMENT_COLUMNS, lit(1)
        )
    )


def _normalize_moments(suffix: str = "") -> dict[str, Column]:
    """Rescale an entry's moments to ratings of 1 if all are equal, which preserves the cosine."""
    n, total, squares = (col(moment + suffix) for moment in MOMENTS)
    all_equal = total * total == n * squares
    return {
        f"total{suffix}": when(all_equal, n).otherwise(total),
        f"squares{suffix}": when(all_equal, n).otherwise(squares),
    }


def _single_reader_sums(pairs: DataFrame, *keys: str) -> DataFrame:
    """Compute the sums for each entry pair as if its reader were the only common reader."""
    sums = [term.alias(name) for name, term in pair_products().items()]
    return pairs.withColumns(_normalize_moments("1") | _normalize_moments("2")).select(
        *keys, "links", *sums
    )


def _count_links_by_moments(entries: DataFrame) -> DataFrame:
    """Compute each entry's ``links`` and sums against its reader's entries, grouped by moments."""
    entries = entries.withColumns(_normalize_moments()).select(
        "user_id", *MOMENTS, "isbn"
    )
    moment_counts = entries.groupBy("user_id", *MOMENTS).count()
    pairs = tiled_join(
        entries.toDF("user_id", *_PAIR_MOMENT_COLUMNS[:3], "isbn"),
        moment_counts.toDF("user_id", *_PAIR_MOMENT_COLUMNS[3:], "entries"),
        ["user_id"],
    )
    self_pair_count = expr("int(n1 = n2 AND total1 = total2 AND squares1 = squares2)")
    return _single_reader_sums(
        pairs.withColumn("links", col("entries") - self_pair_count), "isbn"
    )
