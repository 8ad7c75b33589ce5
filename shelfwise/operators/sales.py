"""Where and when games sell best: years, titles, regions and platforms.

Labels compare exactly, and a null label is a group like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    rank,
)

from shelfwise.functions.nulls import all_not_null
from shelfwise.functions.sales import (
    REGIONS,
    best_region,
    best_sales,
    global_sales,
    sum_sales,
)


def with_global_sales(sales: DataFrame) -> DataFrame:
    """Add ``global_sales`` to every listing, or recompute it."""
    return sales.withColumn("global_sales", global_sales())


def sum_sales_by(sales: DataFrame, *labels: str) -> DataFrame:
    """Worldwide sales per group. A listing that lacks a region adds nothing."""
    totals = sum_sales("global_sales").alias("global_sales")
    return with_global_sales(sales).groupBy(*labels).agg(totals)


def best_year_order(total: str) -> list[Column]:
    """The order of years: largest total first, then the earliest; nulls last in both."""
    return [desc_nulls_last(total), asc_nulls_last("release_year")]


def best_year(sales: DataFrame) -> DataFrame:
    """The year with the largest worldwide sales; no row if that is the null year."""
    years = sum_sales_by(sales, "release_year")
    return (
        years.orderBy(*best_year_order("global_sales"))
        .limit(1)
        .dropna(subset="release_year")
    )


def best_year_top_title(
    sales: DataFrame, ties: Sequence[str] = ("sales_rank",)
) -> DataFrame:
    """The best year and its best-selling listing, whatever order the rows are stored in.

    Of listings that sold the same, the least by the ``ties`` columns wins.
    """
    year = best_year(sales).withColumnRenamed("global_sales", "year_sales")
    # The broadcast side has at most one row.
    listings = sales.join(broadcast(year), "release_year")
    return (
        listings.withColumn("title_sales", global_sales())
        .orderBy(desc_nulls_last("title_sales"), *map(asc_nulls_last, ties))
        .limit(1)
        .select(
            "release_year",
            "year_sales",
            "game_name",
            "platform",
            "publisher",
            "title_sales",
        )
    )


def with_best_region(sums: DataFrame) -> DataFrame:
    """Add the largest regional figure, ``best_sales``, and where it was made, ``best_region``."""
    with_best = sums.withColumn("best_sales", best_sales())
    return with_best.withColumn("best_region", best_region(col("best_sales")))


def find_best_regions(sales: DataFrame, *labels: str) -> DataFrame:
    """Each group's four regional sums and the best of them, compared after rounding."""
    sums = sales.groupBy(*labels).agg(
        *(sum_sales(region).alias(region) for region in REGIONS)
    )
    return with_best_region(sums)


def count_groups(groups: DataFrame) -> DataFrame:
    """One row with ``n_groups``, the number of rows of a grouped table."""
    return groups.agg(count("*").alias("n_groups"))


def find_top_genres_per_platform(cells: DataFrame) -> DataFrame:
    """For each platform, the genre that sold most in a single region. Tied genres all stay.

    ``cells`` is the result of :func:`best_regions` by genre and platform.
    """
    standing = rank().over(Window.partitionBy("platform").orderBy(desc("best_sales")))
    return (
        cells.filter(all_not_null("platform", "best_sales"))
        .withColumn("standing", standing)
        .filter("standing = 1")
        .select("platform", "genre", "best_sales", "best_region")
    )
