"""Data quality checks and profiling for the sales, rating and catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import audits, catalog, pairs, sketches
from shelfwise.operators.joins import repartition_unless_skewed
from shelfwise.operators.ratings import filter_positive_ratings
from shelfwise.sources.storage import output_folder
from shelfwise.sources.tables import read_table, read_tables


def sales_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing labels or sales, invalid years and duplicates of earlier listings."""
    return audits.find_sales_issues(read_table(spark, data_dir, "game_sales"))


def rating_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that fail each integrity check."""
    tables = read_tables(spark, data_dir, "book_ratings", "book_users", "books")
    return audits.check_rating_integrity(*tables)


def rating_isbn_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated ISBNs missing from the catalog and flag those that match after normalization."""
    return audits.suggest_isbn_repairs(
        *read_tables(spark, data_dir, "book_ratings", "books")
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rating values before zeros are imputed."""
    return audits.rating_distribution(read_table(spark, data_dir, "book_ratings"))


def user_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating pairs each user contributes to the similarity computation."""
    ratings_df = read_table(spark, data_dir, "book_ratings")
    return pairs.count_pairs_per_reader(
        pairs.to_entries(
            repartition_unless_skewed(
                filter_positive_ratings(ratings_df), "user_id", ratings_df
            )
        )
    )


def book_catalog_resolved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the catalog by ISBN and write the result."""
    deduplicated_df = catalog.deduplicate_books(read_table(spark, data_dir, "books"))
    return (output_folder(spark, output_dir) / "catalog").write(deduplicated_df)


def approx_readers_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per book publisher."""
    return sketches.estimate_readers_per_publisher(
        *read_tables(spark, data_dir, "book_ratings", "books")
    )


def approx_most_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the books with at least 0.2% of all ratings."""
    return sketches.estimate_most_rated_books(
        read_table(spark, data_dir, "book_ratings")
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of listing sales for each genre."""
    return sketches.estimate_sales_quantiles(read_table(spark, data_dir, "game_sales"))
