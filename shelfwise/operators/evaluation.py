"""Sensitivity analysis and holdout evaluation for the recommender."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
)

from shelfwise.functions.hashing import in_training_split
from shelfwise.functions.ratings import MAX_SCORE, MIN_SCORE, fill_unscored
from shelfwise.operators import similarity
from shelfwise.operators.joins import repartition_unless_skewed, lookup
from shelfwise.operators.pairs import PairAggregator
from shelfwise.operators.ratings import (
    ANY_AGE,
    DEFAULT_ISBN,
    DEFAULTS,
    HAS_READER_AND_BOOK,
    Settings,
    filter_by_cohort,
    get_likes,
)
from shelfwise.operators.recommend import LIST_WEIGHT, top_neighbours
from shelfwise.sources.storage import materialize


def fill_sensitivity(
    ratings: DataFrame,
    users: DataFrame,
    isbn: str = DEFAULT_ISBN,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a book's neighbours for every fill value, and how many fill values yield each one.

    Ratings are paired once, before imputation, and counted by their pair of values. Only these
    counts are replicated across the ten fill values.
    """
    valid_ratings = ratings.filter(HAS_READER_AND_BOOK)
    seed_ratings = (
        filter_by_cohort(
            valid_ratings.filter(col("isbn") == isbn), users, settings.age_range
        )
        .groupBy("user_id", col("book_rating").alias("seed_rating"))
        .agg(F.sum(col("n_matches") * col("n_matches")).alias("n"))
    )
    pair_counts = (
        lookup(
            valid_ratings.filter(col("isbn") != isbn),
            materialize(seed_ratings, "seed"),
            ["user_id"],
        )
        .groupBy("isbn", "seed_rating", "book_rating")
        .agg(F.sum("n").alias("n"))
    )
    fill_values = explode(sequence(lit(MIN_SCORE), lit(MAX_SCORE)))
    x, y = (
        fill_unscored(col(name), col("fill_value")).cast("double")
        for name in ("seed_rating", "book_rating")
    )
    n = col("n")
    sums = (
        pair_counts.withColumn("fill_value", fill_values)
        .filter((x >= settings.min_rating) & (y >= settings.min_rating))
        .groupBy("fill_value", "isbn")
        .agg(
            F.sum(n).alias("pairs_num"),
            F.sum(n * x * x).alias("sum_xx"),
            F.sum(n * y * y).alias("sum_yy"),
            F.sum(n * x * y).alias("sum_xy"),
        )
    )
    neighbours = similarity.filter_by_thresholds(
        similarity.cosine_similarity(sums), settings
    )
    return neighbours.withColumn("n_fills", count("*").over(Window.partitionBy("isbn")))


def evaluate_holdout(ratings: DataFrame, settings: Settings = ANY_AGE) -> DataFrame:
    """Hold out 20% of likes and flag those that are top neighbours of the user's training books.

    ``n_known`` counts the user's training books, and ``n_sources`` counts those that have the
    held-out book as a neighbour.
    """
    is_train = in_training_split("user_id", "isbn")
    train = similarity.build_cohort_entries(ratings.filter(is_train), None, settings)
    scored_pairs = similarity.cosine_similarity(
        PairAggregator(settings.min_pairs).sums(train)
    )
    neighbour_lists = top_neighbours(
        similarity.filter_by_thresholds(scored_pairs, settings)
    ).groupBy("seed_isbn")
    neighbour_lists = neighbour_lists.agg(collect_list("isbn").alias("isbns"))
    candidates = lookup(
        train.selectExpr("user_id", "isbn AS seed_isbn"), neighbour_lists, ["seed_isbn"]
    )
    holdout = get_likes(ratings.filter(~is_train), settings).selectExpr(
        "user_id", "array(isbn)", "true"
    )
    combined = candidates.selectExpr("user_id", "isbns", "false AS hidden").union(
        holdout
    )
    # Explode after repartitioning by user, so a bestseller's lists aren't all expanded in one task.
    source_counts = (
        repartition_unless_skewed(combined, "user_id", ratings, LIST_WEIGHT)
        .select("user_id", explode("isbns").alias("isbn"), "hidden")
        .groupBy("user_id", "isbn")
        .agg(
            count_if(~col("hidden")).alias("n_sources"), F.max("hidden").alias("hidden")
        )
        .filter("hidden")
    )
    train_counts = train.groupBy("user_id").agg(count("*").alias("n_known"))
    return (
        lookup(source_counts, train_counts, ["user_id"], "left")
        .fillna(0, ["n_known"])
        .select(
            "user_id",
            "isbn",
            "n_known",
            "n_sources",
            (col("n_sources") > 0).alias("hit"),
        )
    )


def compute_hit_rate(hits: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`evaluate_holdout` into one row with the overall hit rate."""
    return hits.agg(
        count("*").alias("n_hidden"), count_if("hit").alias("n_hits")
    ).withColumn("hit_rate", try_divide("n_hits", "n_hidden"))
