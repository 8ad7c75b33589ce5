"""Approximate aggregations using mergeable sketches, whose size does not grow with row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from shelfwise.functions.nulls import all_not_null
from shelfwise.functions.sales import REGIONS
from shelfwise.operators.joins import lookup
from shelfwise.operators.sales import with_global_sales

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-partition sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def estimate_readers_per_publisher(
    ratings: DataFrame, books: DataFrame, precision: int = 13
) -> DataFrame:
    """Return each publisher's exact rating count and approximate distinct reader count.

    Readers are aggregated into one HyperLogLog sketch per book before joining to the catalog. A
    book with conflicting catalog rows counts towards every publisher listed. A sketch has up to
    ``2 ** precision`` registers; the default gives a relative error of about 1%.
    """
    # The sketch ignores empty strings, so hash the user ID first.
    reader_sketch = hll_sketch_agg(xxhash64("user_id"), precision)
    per_book = (
        ratings.filter(all_not_null("user_id", "isbn"))
        .groupBy("isbn")
        .agg(count("*").alias("n_ratings"), reader_sketch.alias("audience"))
    )
    book_publishers = (
        books.filter(all_not_null("isbn", "publisher"))
        .select("isbn", "publisher")
        .distinct()
    )
    n_ratings = F.sum("n_ratings")
    n_readers = hll_sketch_estimate(hll_union_agg("audience"))
    return (
        lookup(book_publishers, per_book, ["isbn"])
        .groupBy("publisher")
        .agg(
            n_ratings.alias("n_ratings"), least(n_readers, n_ratings).alias("n_readers")
        )
    )


def estimate_most_rated_books(ratings: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every book with at least ``share`` of all ratings, and none with less than half that.

    Builds a frequent-items sketch in a single pass. Its error is at most 3.5 times the row count
    divided by its capacity, which is sized to keep the error under a quarter of ``share``.
    """
    cutoff = 0.75 * share
    capacity = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = (
        ratings.filter(all_not_null("isbn"))
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(isbn, {capacity})").alias("sketch"),
            count("*").alias("n_rows"),
        )
    )
    top_books = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k})"
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        top_books.alias("leaders"), F.sum("n_rows").alias("total_ratings")
    )
    books = merged.select(inline("leaders").alias("isbn", "n_ratings"), "total_ratings")
    return books.filter(col("n_ratings") >= cutoff * col("total_ratings"))


def estimate_sales_quantiles(sales: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of global sales per listing, by genre."""
    accuracy = math.ceil(1 / rank_error)
    estimates = percentile_approx("global_sales", list(QUANTILES.values()), accuracy)
    columns = [estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
    totals = with_global_sales(sales.filter(all_not_null(*REGIONS)))
    return totals.groupBy("genre").agg(count("*").alias("n_listings"), *columns)
