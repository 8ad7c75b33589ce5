"""Market basket analysis of liked books: association rules and frequent itemsets.

Both take ``likes``, a DataFrame with one row per ``user_id`` and ``isbn``.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    posexplode,
    size,
    sort_array,
    struct,
)

from shelfwise.operators.grouping import with_group_size
from shelfwise.operators.joins import lookup, tiled_join
from shelfwise.operators.pairs import PairAggregator, presence_entries
from shelfwise.sources.storage import materialize


def _filter_frequent_items(likes: DataFrame, min_support: int) -> DataFrame:
    """Materialize the likes of books whose support count (``fans``) is at least ``min_support``."""
    with_support = with_group_size(likes, "isbn", "fans")
    return materialize(with_support.filter(col("fans") >= min_support), "popular")


def _find_frequent_pairs(frequent_likes: DataFrame, min_support: int) -> DataFrame:
    """Return frequent book pairs with their support count, ``n_users``.

    ``book1`` and ``book2`` are ``(fans, isbn)`` structs.
    """
    sums = PairAggregator(min_support).sums(
        presence_entries(frequent_likes.drop("fans"))
    )
    pairs = sums.select("isbn1", "isbn2", col("pairs_num").alias("n_users"))
    books = (
        frequent_likes.select("isbn", "fans")
        .distinct()
        .select("isbn", struct("fans", "isbn"))
    )
    for side in "12":
        pairs = lookup(pairs, books.toDF(f"isbn{side}", f"book{side}"), [f"isbn{side}"])
    return pairs.select("book1", "book2", "n_users")


def mine_association_rules(likes: DataFrame, min_readers: int = 10) -> DataFrame:
    """Return ``seed_isbn`` -> ``isbn`` rules with their support count, confidence and lift."""
    likes = materialize(likes, "likes")
    directions = [
        struct(col(antecedent).alias("seed"), col(consequent).alias("other"))
        for antecedent, consequent in (("book1", "book2"), ("book2", "book1"))
    ]
    pairs = _find_frequent_pairs(
        _filter_frequent_items(likes, min_readers), min_readers
    )
    rules = pairs.select("n_users", inline(array(*directions)))
    confidence = col("n_users") / col("seed.fans")
    base_rate = col("other.fans") / likes.agg(count_distinct("user_id")).scalar()
    return rules.select(
        col("seed.isbn").alias("seed_isbn"),
        "other.isbn",
        "n_users",
        confidence.alias("confidence"),
        (confidence / base_rate).alias("lift"),
    )


def mine_frequent_itemsets(
    likes: DataFrame, min_readers: int = 20, min_share: float = 0.0001
) -> DataFrame:
    """Return all sets of two or more books liked by at least ``min_readers`` and ``min_share`` of users.

    Itemsets are grown from their least frequent book. A user's full basket is never collected:
    each book can only be extended by more frequent books with which it forms a frequent pair. There
    are few of those even for a user who likes every book, and none for the most frequent book.
    """
    likes = materialize(likes, "likes")
    n_users = likes.select("user_id").distinct().count()
    min_support = max(min_readers, math.ceil(n_users * Fraction(str(min_share))))
    frequent_likes = _filter_frequent_items(likes, min_support)
    pairs = _find_frequent_pairs(frequent_likes, min_support).select(
        least("book1", "book2")["isbn"].alias("rarest"),
        greatest("book1", "book2")["isbn"].alias("isbn"),
        "n_users",
    )
    pairs = materialize(pairs, "pairs")
    prefixes = frequent_likes.select("user_id", col("isbn").alias("rarest"))
    candidates = tiled_join(prefixes, pairs.drop("n_users"), ["rarest"])
    projections = (
        lookup(candidates, frequent_likes, ["user_id", "isbn"], "left_semi")
        .groupBy("user_id", "rarest")
        .agg(sort_array(collect_list("isbn")).alias("followers"))
        .filter(size("followers") > 1)
        .groupBy(array("rarest").alias("members"), "followers")
        .agg(count("*").alias("n_users"))
    )
    pair_itemsets = pairs.select(array("rarest", "isbn").alias("members"), "n_users")
    itemsets = reduce(
        DataFrame.unionByName,
        _mine_larger_itemsets(_extend_prefixes(projections), min_support),
        pair_itemsets,
    )
    return itemsets.select(
        array_join(sort_array("members"), "|").alias("isbns"),
        size("members").alias("n_books"),
        "n_users",
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix (``members``) by each suffix item, keeping later items as the new suffix."""
    exploded = projections.select(
        "*", posexplode("followers").alias("position", "isbn")
    )
    return exploded.groupBy(
        concat("members", array("isbn")).alias("members"),
        F.slice("followers", col("position") + 2, size("followers")).alias("followers"),
    ).agg(F.sum("n_users").alias("n_users"))


def _mine_larger_itemsets(
    projections: DataFrame, min_support: int
) -> Iterator[DataFrame]:
    """Repeatedly extend the prefixes, yielding one DataFrame of frequent itemsets per size."""
    while not (
        extended := materialize(_extend_prefixes(projections), "branches")
    ).isEmpty():
        counts = extended.groupBy("members").agg(F.sum("n_users").alias("n_users"))
        frequent = counts.filter(col("n_users") >= min_support)
        yield frequent
        projections = lookup(
            extended, frequent.select("members"), ["members"], "left_semi"
        )
