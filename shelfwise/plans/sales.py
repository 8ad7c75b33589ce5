"""Reports on the game sales table."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import market, sales, wording
from shelfwise.sources.storage import materialize, output_folder
from shelfwise.sources.tables import read_table


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_sales")


def sales_global_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add global sales to every listing."""
    return sales.with_global_sales(_read_sales(spark, data_dir))


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum global sales by release year."""
    return sales.sum_sales_by(_read_sales(spark, data_dir), "release_year")


def sales_top_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the release year with the highest global sales."""
    return sales.best_year(_read_sales(spark, data_dir))


def best_year_top_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-selling year and its top listing, and add a text summary."""
    return wording.with_summary(sales.best_year_top_title(_read_sales(spark, data_dir)))


def genre_best_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the region where each genre sells best."""
    return sales.find_best_regions(_read_sales(spark, data_dir), "genre")


def genre_platform_best_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each genre's best region on each platform, sorted by genre, and count the groups."""
    best_regions_df = materialize(
        sales.find_best_regions(_read_sales(spark, data_dir), "genre", "platform"),
        "cells",
    )
    with_count_df = best_regions_df.withColumn(
        "n_groups", sales.count_groups(best_regions_df).scalar()
    )
    return with_count_df.orderBy("genre", "platform")


def platform_best_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-selling genre and region for each platform, sorted by platform."""
    best_regions_df = sales.find_best_regions(
        _read_sales(spark, data_dir), "genre", "platform"
    )
    return sales.find_top_genres_per_platform(best_regions_df).orderBy(
        "platform", "genre"
    )


def sales_chart_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the listings ranked by global sales, with each listing's change in rank."""
    ranked_df = market.rank_listings(_read_sales(spark, data_dir))
    return (output_folder(spark, output_dir) / "chart").write(
        ranked_df.orderBy("chart_place")
    )


def top_titles_per_year(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List each year's best-selling titles, with sales summed across platforms."""
    return market.get_top_titles(_read_sales(spark, data_dir), count)


def region_genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the genres within each region, with their market shares."""
    return market.rank_genres(_read_sales(spark, data_dir))


def platform_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's sales, market share and growth by release year."""
    return market.compute_platform_shares(_read_sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum regional sales by genre, platform, year and publisher, with all subtotals."""
    return market.cube(_read_sales(spark, data_dir))
