"""How alike two books are, judged by the readers who rated both.

The similarity is the cosine of the two books' ratings over all pairs of ratings that share a
reader. Ratings are not centred, and readers of only one of the books do not enter the norms.
Limits are inclusive and apply to the similarity after it is rounded to four places.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
)

from shelfwise.functions.numbers import round_ratio
from shelfwise.operators import catalog, parcels
from shelfwise.operators.joins import repartition_unless_skewed, lookup
from shelfwise.operators.pairs import (
    COSINE_SUMS,
    MOMENTS,
    PAIR_SUMS,
    PairAggregator,
    best_score_entries,
    entries_by_reader,
    materialize_entries,
    pair_sum_aggregates,
    scale_entries,
    to_entries,
)
from shelfwise.operators.ratings import (
    DEFAULTS,
    Settings,
    filter_by_cohort,
    filter_positive_ratings,
    filter_explicit_ratings,
    with_cohort_weights,
)
from shelfwise.sources.storage import materialize

SIMILARITY_DECIMALS = 4
CORRELATION_DECIMALS = 6


def cosine_similarity(sums: DataFrame) -> DataFrame:
    """Turn pair sums into ``similarity`` and ``pairs_num``; the former is null if a norm is 0."""
    ratio = try_divide("sum_xy", sqrt("sum_xx") * sqrt("sum_yy"))
    key = [name for name in sums.columns if name not in PAIR_SUMS]
    return sums.select(
        *key, round_ratio(ratio, SIMILARITY_DECIMALS).alias("similarity"), "pairs_num"
    )


def filter_by_thresholds(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The scored pairs that reach both limits."""
    alike = col("similarity") >= settings.min_similarity
    return scored.filter(alike & (col("pairs_num") >= settings.min_pairs))


def build_cohort_entries(
    ratings: DataFrame, users: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """The entries of the positive ratings that the readers of one age range gave, stored."""

    def in_parcels(rows: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
        return parcels.lookup_join(rows, materialize(members, "readers"), keys)

    weighted = filter_by_cohort(
        filter_positive_ratings(ratings, settings),
        users,
        settings.age_range,
        in_parcels,
    )
    return materialize_entries(entries_by_reader(weighted, ratings, col("n_matches")))


def score_all_pairs(
    ratings: DataFrame, users: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """The similarity of every two books with a common reader; the two limits do not apply."""
    return cosine_similarity(
        PairAggregator().sums(build_cohort_entries(ratings, users, settings))
    )


def find_links(
    ratings: DataFrame, users: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """The pairs of books that reach both limits, each once, with ``isbn1`` before ``isbn2``."""
    pairing = PairAggregator(settings.min_pairs, measures=COSINE_SUMS)
    return filter_by_thresholds(
        cosine_similarity(pairing.sums(build_cohort_entries(ratings, users, settings))),
        settings,
    )


def find_links_by_age_range(
    ratings: DataFrame, users: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """:func:`links` for all readers and for each age range, from one pass over the ratings."""
    kept = repartition_unless_skewed(
        filter_positive_ratings(ratings, settings), "user_id", ratings
    )
    entries = with_cohort_weights(to_entries(kept), users)
    entries = materialize_entries(
        scale_entries(entries, col("n_matches")).drop("n_matches")
    )
    pairing = PairAggregator(settings.min_pairs, within=("age_range",))
    return filter_by_thresholds(cosine_similarity(pairing.sums(entries)), settings)


def symmetrize_pairs(
    pairs: DataFrame, source: str = "seed_isbn", target: str = "isbn"
) -> DataFrame:
    """Each pair of books once from either end."""
    ends = [
        struct(col(start).alias(source), col(end).alias(target))
        for start, end in (("isbn1", "isbn2"), ("isbn2", "isbn1"))
    ]
    return pairs.select(inline(array(*ends)), "*").drop("isbn1", "isbn2")


def single_rating_moments(score: Column) -> Column:
    """The moments of an entry that holds just this one rating."""
    score = score.cast("double")
    return struct(
        lit(1).alias("n"), score.alias("total"), (score * score).alias("squares")
    )


def find_neighbours(
    ratings: DataFrame,
    users: DataFrame | None,
    isbn: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The books that reach both limits with one given book.

    Each reader of that book has one entry for it, which is looked up for their other ratings. The
    work is therefore linear in the ratings, and no other pairs are formed.
    """
    kept = filter_positive_ratings(ratings, settings)
    seed = filter_by_cohort(kept.filter(col("isbn") == isbn), users, settings.age_range)
    # A reader who is listed twice has both ratings of every pair twice.
    seed = to_entries(seed, col("n_matches") * col("n_matches")).drop("isbn")
    # Once stored its size is known, so for most books the ratings need not be shuffled at all.
    seed = materialize(seed, "seed")
    sums = (
        lookup(kept.filter(col("isbn") != isbn), seed, ["user_id"])
        .groupBy("isbn")
        .agg(
            *pair_sum_aggregates(
                struct(*MOMENTS), single_rating_moments(col("book_rating"))
            )
        )
    )
    return filter_by_thresholds(cosine_similarity(sums), settings)


def neighbours_to_pairs(found: DataFrame, isbn: str) -> DataFrame:
    """The result of :func:`neighbours` in the shape of :func:`links`."""
    ends = col("isbn"), lit(isbn)
    return found.select(
        least(*ends).alias("isbn1"),
        greatest(*ends).alias("isbn2"),
        "similarity",
        "pairs_num",
    )


def score_author_pairs(
    ratings: DataFrame, books: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The similarity of authors with ``min_pairs`` common readers, by each reader's best rating."""
    rated = lookup(
        filter_positive_ratings(ratings, settings),
        catalog.normalize_authors(books),
        ["isbn"],
    )
    entries = materialize_entries(
        best_score_entries(
            repartition_unless_skewed(rated, "user_id", ratings), "author"
        )
    )
    sums = PairAggregator(settings.min_pairs, "author").sums(entries)
    return cosine_similarity(sums).withColumnRenamed("pairs_num", "n_users")


def compute_correlations(ratings: DataFrame, min_readers: int = 5) -> DataFrame:
    """The Pearson correlation of two books' real scores among their common readers.

    Positive ratings all point the same way, so their cosine stays near 1; centring separates
    tastes. The correlation is null if either book got the same score from all of those readers.
    """
    entries = materialize(
        best_score_entries(filter_explicit_ratings(ratings)), "entries"
    )
    sums = PairAggregator(min_readers).sums(entries)

    def scatter(a: str, b: str) -> Column:
        return col("pairs_num") * col(f"sum_{a}{b}") - col(f"sum_{a}") * col(f"sum_{b}")

    pearson = try_divide(scatter("x", "y"), sqrt(scatter("x", "x") * scatter("y", "y")))
    return sums.select(
        "isbn1",
        "isbn2",
        col("pairs_num").alias("n_users"),
        round_ratio(pearson, CORRELATION_DECIMALS).alias("correlation"),
    )
