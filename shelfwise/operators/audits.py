"""Data quality checks for rows that reports and recommendations would drop, misclassify or double-count."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from shelfwise.functions import isbn
from shelfwise.functions.nulls import all_not_null
from shelfwise.functions.ratings import MAX_SCORE, UNSCORED
from shelfwise.functions.sales import ATTRIBUTES, REGIONS, calendar_year
from shelfwise.operators.joins import lookup

# Inclusive range of release years that the sales dataset is expected to cover.
VALID_YEAR_RANGE = (1980, 2016)


def find_sales_issues(
    sales: DataFrame, year_range: tuple[int, int] = VALID_YEAR_RANGE
) -> DataFrame:
    """Return one row per listing and failed check. Valid listings produce no rows."""
    listing_key = ["game_name", "platform", "release_year"]
    duplicates = (
        sales.filter(all_not_null(*listing_key))
        .groupBy(*listing_key)
        .agg(F.min("sales_rank").alias("first_rank"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    year = calendar_year(col("release_year"))
    checks = {
        "missing_label": ~all_not_null(*ATTRIBUTES),
        "missing_sales": ~all_not_null(*REGIONS),
        "unknown_year": isnotnull("release_year") & year.isNull(),
        "year_out_of_range": ~year.between(*year_range),
        "repeated_listing": col("sales_rank") > col("first_rank"),
    }
    issue = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    checked = lookup(sales, duplicates, listing_key, "left").select(
        "sales_rank", issue.alias("issue")
    )
    return checked.dropna(subset="issue")


def check_rating_integrity(
    ratings: DataFrame, users: DataFrame, books: DataFrame
) -> DataFrame:
    """Count ratings that are incomplete, duplicated, out of range or refer to an unknown user or book.

    Ratings are pre-aggregated by user and by book before being joined to ``users`` and ``books``.
    """
    n = col("count")
    has_user = isnotnull("user_id")
    has_isbn = isnotnull("isbn")
    user_row_counts = users.groupBy("user_id").agg(count("*").alias("listings"))
    catalog = books.select("isbn", lit(True).alias("listed")).distinct()
    value_checks = _aggregate_checks(
        ratings.groupBy("book_rating").count(),
        all_rows=n,
        no_rating=when(isnull("book_rating"), n),
        out_of_scale=when(~col("book_rating").between(UNSCORED, MAX_SCORE), n),
    )
    user_checks = _aggregate_checks(
        ratings.groupBy("user_id").count().join(user_row_counts, "user_id", "left"),
        no_user=when(~has_user, n),
        unknown_user=when(has_user & isnull("listings"), n),
        ambiguous_user=when(col("listings") > 1, n),
    )
    book_checks = _aggregate_checks(
        ratings.groupBy("isbn").count().join(catalog, "isbn", "left"),
        no_isbn=when(~has_isbn, n),
        malformed_isbn=when(~isbn.is_well_formed_isbn(col("isbn")), n),
        unknown_book=when(has_isbn & isnull("listed"), n),
    )
    duplicate_checks = _aggregate_checks(
        ratings.filter(has_user & has_isbn).groupBy("user_id", "isbn").count(),
        repeated_rating=n - 1,
    )
    return reduce(
        DataFrame.unionByName,
        [value_checks, user_checks, book_checks, duplicate_checks],
    )


def _aggregate_checks(group_counts: DataFrame, **checks: Column) -> DataFrame:
    """Sum each check expression over all groups and return one row per check."""
    totals = [
        coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in checks.items()
    ]
    return group_counts.agg(*totals).unpivot([], list(checks), "check_name", "n_found")


def suggest_isbn_repairs(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Return rated ISBNs missing from the catalog, and whether each matches once repaired."""
    catalog = books.filter(all_not_null("isbn")).select("isbn").distinct()
    counts = (
        ratings.filter(all_not_null("isbn"))
        .groupBy("isbn")
        .agg(count("*").alias("n_ratings"))
    )
    unmatched = counts.join(catalog, "isbn", "left_anti")
    repaired = unmatched.withColumn("repaired_isbn", isbn.repair(col("isbn")))
    catalog_keys = catalog.select(
        col("isbn").alias("repaired_isbn"), lit(True).alias("listed")
    )
    return lookup(repaired, catalog_keys, ["repaired_isbn"], "left").select(
        "isbn", "repaired_isbn", isnotnull("listed").alias("in_catalog"), "n_ratings"
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count, share, and number of distinct users and books for each rating value."""
    counts = ratings.groupBy("book_rating").agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("isbn").alias("n_books"),
    )
    return counts.withColumn(
        "share", col("n_ratings") / ratings.agg(count("*")).scalar()
    )
