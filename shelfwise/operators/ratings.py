"""Rating preprocessing: imputing zeros, filtering to positive ratings and assigning age cohorts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from shelfwise.functions.hashing import DEFAULT_SEED
from shelfwise.functions.ratings import (
    AGE_RANGES,
    ALL_AGES,
    MAX_SCORE,
    MIN_SCORE,
    fill_unscored,
    hashed_score,
    in_age_range,
    is_valid_score,
)
from shelfwise.operators.joins import lookup
from shelfwise.sources.tables import RATING_COLUMNS, require_columns

# The book to use when a request does not specify one.
DEFAULT_ISBN = "0704135266"

HAS_READER_AND_BOOK = "user_id IS NOT NULL AND isbn IS NOT NULL"


@dataclass(frozen=True)
class Settings:
    """Rating filters and similarity thresholds for book recommendations."""

    fill_value: int = 7
    min_rating: int = 4
    age_range: int = 2
    min_similarity: float = 0.98
    min_pairs: int = 10


DEFAULTS = Settings()
ANY_AGE = Settings(age_range=ALL_AGES)


def fill_zeros_constant(
    ratings: DataFrame, value: int = DEFAULTS.fill_value
) -> DataFrame:
    """Replace every zero rating with a constant score."""
    if value not in range(MIN_SCORE, MAX_SCORE + 1):
        raise ValueError(
            f"the fill value must be {MIN_SCORE} to {MAX_SCORE}, got {value!r}"
        )
    require_columns(ratings, RATING_COLUMNS, "ratings")
    return ratings.withColumn(
        "book_rating", fill_unscored(col("book_rating"), int(value))
    )


def fill_zeros_random(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``filled_rating``, imputing zeros deterministically from a hash of reader and book."""
    imputed_score = hashed_score("user_id", "isbn", seed=seed)
    return ratings.withColumn(
        "filled_rating", fill_unscored(col("book_rating"), imputed_score)
    )


def filter_positive_ratings(
    ratings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill zeros, then keep ratings of at least ``min_rating`` with a non-null reader and book."""
    filled = fill_zeros_constant(ratings, settings.fill_value).filter(
        HAS_READER_AND_BOOK
    )
    return filled.filter(col("book_rating") >= settings.min_rating)


def get_likes(ratings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the distinct reader-book pairs with a positive rating."""
    return (
        filter_positive_ratings(ratings, settings).select("user_id", "isbn").distinct()
    )


def filter_explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings with a non-null reader and book and a valid explicit score."""
    return ratings.filter(HAS_READER_AND_BOOK).filter(
        is_valid_score(col("book_rating"))
    )


def assign_age_ranges(
    users: DataFrame, age_ranges: Iterable[int] = AGE_RANGES
) -> DataFrame:
    """Return ``user_id, age_range`` for each row of ``users`` and each range containing its age."""
    require_columns(users, ["user_id", "age"], "users")
    matches = [
        when(in_age_range(col("age"), range_id), range_id) for range_id in age_ranges
    ]
    return users.select("user_id", explode(array(*matches)).alias("age_range")).dropna()


def cohort_weights(
    users: DataFrame, age_ranges: Iterable[int] = AGE_RANGES
) -> DataFrame:
    """Count the ``users`` rows per reader and age range, as the rating weight ``n_matches``."""
    members = assign_age_ranges(users, age_ranges)
    return members.groupBy("user_id", "age_range").agg(count("*").alias("n_matches"))


def filter_by_cohort(
    ratings: DataFrame,
    users: DataFrame | None,
    age_range: int,
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = lookup,
) -> DataFrame:
    """Filter ratings to one age range, weighted by ``n_matches``, the matching ``users`` row count.

    Readers missing from ``users`` are dropped. An ``age_range`` outside ``AGE_RANGES`` keeps every
    rating with weight 1 and does not require ``users``. ``join_fn`` joins ratings to the cohort.
    """
    if age_range not in AGE_RANGES:
        return ratings.withColumn("n_matches", lit(1).cast("long"))
    if users is None:
        raise ValueError(f"age range {age_range} needs the table of readers")
    return join_fn(
        ratings, cohort_weights(users, [age_range]).drop("age_range"), ["user_id"]
    )


def expand_to_all_cohorts(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Union the ratings of every age range with the unfiltered ratings, labeled as range 0."""
    all_ages = ratings.select(lit(ALL_AGES).alias("age_range"), "*")
    return all_ages.unionByName(lookup(ratings, assign_age_ranges(users), ["user_id"]))


def with_cohort_weights(
    df: DataFrame, users: DataFrame, join_fn: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Explode rows over range 0 and their reader's ranges, adding ``age_range`` and ``n_matches``.

    Unlike :func:`expand_to_all_cohorts`, this scans the input once and represents duplicate users
    as weights instead of extra rows. ``join_fn`` replaces :func:`lookup` for the join on reader,
    and may add columns.
    """
    user_weights = (
        cohort_weights(users)
        .groupBy("user_id")
        .pivot("age_range", list(AGE_RANGES))
        .agg(F.max("n_matches"))
    )
    weights = {ALL_AGES: lit(1).cast("long")} | {n: col(str(n)) for n in AGE_RANGES}
    cohort_structs = [
        struct(lit(range_id).alias("age_range"), weight.alias("n_matches"))
        for range_id, weight in weights.items()
    ]
    return (
        join_fn(df, user_weights, ["user_id"], "left")
        .select("*", inline(array(*cohort_structs)))
        .drop(*map(str, AGE_RANGES))
        .dropna(subset="n_matches")
    )
