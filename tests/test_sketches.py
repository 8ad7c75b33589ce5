"""Test that estimates stay within their error bounds on inputs that exceed sketch capacity."""

import numpy as np
from pyspark.sql.functions import col, count, count_distinct

from shelfwise.operators import sketches
from shelfwise.plans import quality
from tests.support import assert_matches_sql, create_df


def test_reader_estimates_are_within_tolerance_for_all_publisher_sizes(spark):
    ratings = spark.range(1, 2**19).selectExpr(
        "string(id div 2) AS user_id", "string(floor(log2(id))) AS isbn"
    )
    book_rows = [(str(i), f"House {i}") for i in range(19)]
    books = create_df(
        spark, "isbn string, publisher string", [*book_rows * 2, ("3", None)]
    )
    exact_counts = (
        ratings.groupBy("isbn").agg(count("*"), count_distinct("user_id")).collect()
    )
    estimates = {
        row.publisher: row
        for row in sketches.estimate_readers_per_publisher(ratings, books).collect()
    }
    assert len(estimates) == len(exact_counts)
    for isbn, n_ratings, n_readers in exact_counts:
        assert estimates[f"House {isbn}"].n_ratings == n_ratings
        assert abs(estimates[f"House {isbn}"].n_readers - n_readers) <= 0.05 * n_readers


def test_reader_estimates_are_exact_at_low_cardinality(spark, awkward_dir):
    expected_sql = """
        SELECT publisher, count(*) AS n_ratings, count(DISTINCT user_id) AS n_readers
        FROM book_ratings JOIN (SELECT DISTINCT isbn, publisher FROM books) USING (isbn)
        WHERE publisher IS NOT NULL AND user_id IS NOT NULL GROUP BY publisher"""
    assert_matches_sql(
        quality.approx_readers_per_publisher(spark, awkward_dir),
        awkward_dir,
        expected_sql,
    )


def test_finds_most_rated_books_in_long_tailed_data(spark):
    n_rows = 500_000
    isbn_expr = (
        "CASE WHEN id % 2 = 0 THEN -id ELSE floor(pow(5000, id % 1009 / 1009)) END"
    )
    ratings = spark.range(n_rows).selectExpr(f"string({isbn_expr}) AS isbn")
    exact_counts = dict(ratings.groupBy("isbn").count().filter("count > 1").collect())
    estimates = sketches.estimate_most_rated_books(
        ratings.union(spark.sql("SELECT string(NULL)"))
    ).collect()
    assert {row.isbn for row in estimates} >= {
        isbn for isbn in exact_counts if exact_counts[isbn] >= 0.002 * n_rows
    }
    for row in estimates:
        assert row.total_ratings == n_rows
        assert exact_counts[row.isbn] >= 0.001 * n_rows
        assert abs(row.n_ratings - exact_counts[row.isbn]) <= 0.001 * n_rows


def test_quantiles_are_observed_totals_within_rank_error(spark):
    sales = spark.range(200_000).selectExpr(
        "CASE WHEN id = 5 THEN 'Lone' WHEN id % 3 > 0 THEN 'Large' END AS genre",
        "nullif(abs(hash(id)) % 100000, 0) / 100 AS na_sales",
        *(f"0d AS {region}" for region in ("eu_sales", "jp_sales", "other_sales")),
    )
    estimates = sketches.estimate_sales_quantiles(sales).collect()
    assert {row.genre for row in estimates} == {"Lone", "Large", None}
    for row in estimates:
        listings = sales.filter(col("genre").eqNullSafe(row.genre)).dropna(
            subset="na_sales"
        )
        totals = listings.toArrow()["na_sales"].to_numpy()
        assert row.n_listings == len(totals)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in totals
            assert np.sum(totals < row[name]) <= (quantile + 0.001) * len(totals) + 1
            assert np.sum(totals <= row[name]) >= (quantile - 0.001) * len(totals) - 1
