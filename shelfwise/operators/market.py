"""Rankings, market shares and subtotals of game sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    grouping,
    inline,
    lit,
    min_by,
    rank,
    struct,
    try_divide,
    when,
)

from shelfwise.functions.nulls import all_not_null
from shelfwise.functions.sales import (
    REGIONS,
    calendar_year,
    sum_sales,
    to_millions,
    to_units,
)
from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import with_row_number, top_n_per_group
from shelfwise.operators.sales import (
    find_best_regions,
    sum_sales_by,
    with_best_region,
    with_global_sales,
)

CUBE_DIMENSIONS = ("genre", "platform", "release_year", "publisher")


def rank_listings(sales: DataFrame) -> DataFrame:
    """Rank listings by source rank, by global sales, and by global sales within their release year."""
    sales_order = [desc_nulls_last("global_sales"), "sales_rank"]
    listings = with_global_sales(sales).select(
        "sales_rank", "release_year", "global_sales"
    )
    listings = with_row_number(listings, ["sales_rank"], "listed_place")
    listings = with_row_number(listings, sales_order, "chart_place")
    listings = with_row_number(
        listings, ["chart_place"], "year_place", within=["release_year"]
    )
    return listings.withColumn(
        "places_gained", col("listed_place") - col("chart_place")
    )


def get_top_titles(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` best-selling titles per release year, summing sales across platforms."""
    title_key = ["release_year", "game_name"]
    listings = with_global_sales(sales.filter(all_not_null("game_name", *REGIONS)))
    sort_key = struct((-col("global_sales")).alias("shortfall"), "sales_rank")
    platform_sales = listings.groupBy(*title_key, "platform").agg(
        F.sum(to_units("global_sales")).alias("units"),
        F.min(sort_key).alias("best_listing"),
    )
    title_sales = platform_sales.groupBy(*title_key).agg(
        to_millions(F.sum("units")).alias("global_sales"),
        count("platform").alias("n_platforms"),
        min_by("platform", "best_listing").alias("top_platform"),
    )
    ranked = top_n_per_group(
        title_sales, ["release_year"], [desc("global_sales"), "game_name"], n
    )
    return ranked.select(
        *title_key, "place", "global_sales", "n_platforms", "top_platform"
    )


def rank_genres(sales: DataFrame) -> DataFrame:
    """Return each genre's market share and rank within each region. Ties get the same rank."""
    region_structs = [
        struct(lit(label).alias("sales_region"), col(region).alias("units"))
        for region, label in REGIONS.items()
    ]
    unpivoted = find_best_regions(sales, "genre").select(
        "genre", inline(array(*region_structs))
    )
    region_window = Window.partitionBy("sales_region")
    return unpivoted.dropna(subset="units").select(
        "sales_region",
        "genre",
        "units",
        try_divide(
            to_units("units"), F.sum(to_units("units")).over(region_window)
        ).alias("share"),
        rank().over(region_window.orderBy(desc("units"))).cast("long").alias("place"),
    )


def compute_platform_shares(sales: DataFrame) -> DataFrame:
    """Return sales, market share and year-over-year growth per platform and calendar year."""
    group_cols = ["platform", "release_year"]
    normalized = sales.withColumn("release_year", calendar_year(col("release_year")))
    platform_sales = sum_sales_by(
        normalized.filter(all_not_null(*group_cols, *REGIONS)), *group_cols
    )
    yearly_totals = platform_sales.groupBy("release_year").agg(
        sum_sales("global_sales").alias("market")
    )
    prior_year_window = (
        Window.partitionBy("platform").orderBy("release_year").rangeBetween(-1, -1)
    )
    prior_year_sales = F.max("global_sales").over(prior_year_window)
    return lookup(platform_sales, yearly_totals, ["release_year"]).select(
        "platform",
        "release_year",
        "global_sales",
        try_divide("global_sales", "market").alias("share"),
        try_divide("global_sales", prior_year_sales).alias("growth_factor"),
    )


def cube(sales: DataFrame) -> DataFrame:
    """Return regional totals and the best region for all 16 grouping sets of the four dimensions.

    Listings are pre-aggregated at the finest grain, so only those totals are expanded 16 times.
    ``grouped_by`` names the grouping set, which distinguishes a subtotal from a null dimension value.
    """
    pre_aggregated = sales.groupBy(*CUBE_DIMENSIONS).agg(
        count("*").alias("n_listings"),
        *(F.sum(to_units(region)).alias(region) for region in REGIONS),
    )
    grouping_set = concat_ws(
        ",", *(when(grouping(dim) == 0, dim) for dim in CUBE_DIMENSIONS)
    )
    totals = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by"),
        F.sum("n_listings").alias("n_listings"),
        *(to_millions(F.sum(region)).alias(region) for region in REGIONS),
    )
    return with_best_region(
        totals.select("grouped_by", *CUBE_DIMENSIONS, "n_listings", *REGIONS)
    )
