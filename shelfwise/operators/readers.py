"""Jaccard similarity join over readers' sets of liked books."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
)

from shelfwise.operators.joins import measure_key_load, lookup, spread, tiled_join
from shelfwise.operators.ranking import with_row_number
from shelfwise.sources.storage import materialize


def _jaccard_similarity(n_shared: Column, size1: Column, size2: Column) -> Column:
    return n_shared / (size1 + size2 - n_shared)


def find_similar_readers(
    likes: DataFrame, min_overlap: float = 0.5, min_books: int = 5
) -> DataFrame:
    """Find all reader pairs whose liked books have a Jaccard similarity of at least ``min_overlap``.

    Uses prefix filtering: with each reader's books sorted rarest first, two similar readers must
    share a book in both prefixes (Bayardo, Ma and Srikant, "Scaling up all pairs similarity
    search", WWW 2007). Only prefixes are joined, and popular books use a composite join key with a
    second shared book. Candidates are then verified against the full sets, so the result is exact.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError(
            f"the least overlap must be above 0 and at most 1, got {min_overlap}"
        )
    likes = materialize(likes, "likes")
    prefix_index = build_prefix_index(likes, min_overlap, min_books)
    candidates = materialize(
        _generate_candidate_pairs(prefix_index, min_overlap), "candidates"
    )
    probes = tiled_join(
        candidates, likes.withColumnRenamed("user_id", "user_id1"), ["user_id1"]
    )
    user2_likes = likes.withColumnRenamed("user_id", "user_id2")
    return (
        lookup(probes, user2_likes, ["user_id2", "isbn"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .select(
            least("user_id1", "user_id2").alias("user_id1"),
            greatest("user_id1", "user_id2").alias("user_id2"),
            "n_shared",
            _jaccard_similarity(col("n_shared"), col("size1"), col("size2")).alias(
                "overlap"
            ),
        )
        .filter(col("overlap") >= min_overlap)
    )


def build_prefix_index(
    likes: DataFrame, min_overlap: float, min_books: int
) -> DataFrame:
    """Index each reader by every ``isbn`` that can be the first shared book of a matching pair.

    A book is a hot key if it would generate more reader pairs than it has successors in those
    readers' sorted lists. Hot keys get one row for each possible ``second`` shared book. For other
    books, ``second`` is an empty string.
    """
    extended_prefix = _get_prefix_books(likes, min_overlap, min_books)
    prefix = extended_prefix.filter(col("rest") / col("size") >= min_overlap)
    if min_overlap <= 1 / (2 * max(min_books, 1) - 1):
        # A single shared book can be enough to meet the threshold.
        return prefix.withColumn("second", lit(""))
    n_successors = col("rest") + 1 - col("size") * min_overlap
    is_hot_key = (count("*") * count("*") > 2 * F.sum(n_successors)).alias("crowded")
    prefix = materialize(
        lookup(prefix, prefix.groupBy("isbn").agg(is_hot_key), ["isbn"]), "early"
    )
    second_books = extended_prefix.selectExpr(
        "user_id", "isbn AS second", "rest AS second_rest"
    )
    composite_keys = tiled_join(
        prefix.filter("crowded"), second_books, ["user_id"]
    ).filter("second_rest < rest")
    composite_keys = composite_keys.withColumn("rest", col("second_rest") + 1).drop(
        "second_rest"
    )
    single_keys = prefix.filter("NOT crowded").withColumn("second", lit(""))
    return materialize(
        single_keys.unionByName(composite_keys).drop("crowded"), "points"
    )


def _get_prefix_books(
    likes: DataFrame, min_overlap: float, min_books: int
) -> DataFrame:
    """Return each reader's books that can be the first or second shared book of a matching pair.

    ``rest`` is the suffix length in rarest-first order, including the book itself. ``sketch`` is a
    64-bit signature in which each book the reader likes sets one bit.
    """
    aggregates = {
        "size": count("*"),
        "sketch": bit_or(expr("shiftleft(1L, pmod(hash(isbn), 64))")),
    }
    with_popularity = lookup(
        likes, likes.groupBy("isbn").agg(count("*").alias("fans")), ["isbn"]
    )
    order_by, (row_count, fits_partition) = [desc("fans"), "isbn"], measure_key_load(
        likes, "user_id"
    )
    if fits_partition:
        reader_window = Window.partitionBy("user_id").orderBy(*order_by)
        full_window = reader_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {name: agg.over(full_window) for name, agg in aggregates.items()}
        columns["rest"] = row_number().over(reader_window).cast("long")
        ranked = spread(with_popularity, row_count, "user_id").withColumns(columns)
    else:
        reader_stats = likes.groupBy("user_id").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        ranked = with_row_number(
            lookup(with_popularity, reader_stats, ["user_id"]),
            order_by,
            "rest",
            ["user_id"],
        )
    ranked = ranked.filter(col("size") >= min_books)
    extended_prefix = ranked.filter((col("rest") + 1) / col("size") >= min_overlap)
    return materialize(
        extended_prefix.select("isbn", "user_id", "size", "rest", "sketch"), "front"
    )


def _generate_candidate_pairs(prefix_index: DataFrame, min_overlap: float) -> DataFrame:
    """Generate reader pairs, smaller set first, pruned by upper bounds on the intersection size."""
    size = col("size")
    join_keys = ["isbn", "second"]
    short_prefix = prefix_index.filter(
        _jaccard_similarity(col("rest"), size, size) >= min_overlap
    )
    sides = [
        side.toDF(
            *(
                name if name in join_keys else f"{name}{suffix}"
                for name in prefix_index.columns
            )
        )
        for suffix, side in enumerate((short_prefix, prefix_index), start=1)
    ]
    size1, size2 = col("size1"), col("size2")
    hamming_distance = bit_count(col("sketch1").bitwiseXOR(col("sketch2")))
    max_shared = least("rest1", "rest2", floor((size1 + size2 - hamming_distance) / 2))
    return (
        tiled_join(*sides, join_keys)
        .filter("size1 < size2 OR (size1 = size2 AND user_id1 < user_id2)")
        .filter(_jaccard_similarity(max_shared, size1, size2) >= min_overlap)
        .select("user_id1", "user_id2", "size1", "size2")
        .distinct()
    )
