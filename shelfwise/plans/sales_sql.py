"""DuckDB reference queries for :mod:`shelfwise.plans.sales`."""

SALES_GLOBAL_TOTAL = """
SELECT *, round(na_sales + eu_sales + jp_sales + other_sales, 2) AS global_sales FROM game_sales"""

REGIONAL_SUMS = """
round(sum(na_sales), 2) AS na_sales, round(sum(eu_sales), 2) AS eu_sales,
round(sum(jp_sales), 2) AS jp_sales, round(sum(other_sales), 2) AS other_sales"""

BEST_REGION = """
greatest(na_sales, eu_sales, jp_sales, other_sales) AS best_sales,
CASE best_sales WHEN na_sales THEN 'Na' WHEN eu_sales THEN 'EU' WHEN jp_sales THEN 'JP'
    ELSE 'Other' END AS best_region"""

SALES_BY_YEAR = f"""
SELECT release_year, round(sum(global_sales), 2) AS global_sales
FROM ({SALES_GLOBAL_TOTAL}) GROUP BY release_year"""

SALES_TOP_YEAR = f"""
SELECT * FROM ({SALES_BY_YEAR} ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 1)
WHERE release_year IS NOT NULL"""

TOP_TITLE_OF_BEST_YEAR = f"""
SELECT release_year, best.global_sales AS year_sales, game_name, platform, publisher,
    listing.global_sales AS title_sales
FROM ({SALES_TOP_YEAR}) best JOIN ({SALES_GLOBAL_TOTAL}) listing USING (release_year)
ORDER BY title_sales DESC NULLS LAST, sales_rank LIMIT 1"""

GENRE_BEST_REGION = f"""
SELECT *, {BEST_REGION} FROM (SELECT genre, {REGIONAL_SUMS} FROM game_sales GROUP BY genre)"""

GENRE_PLATFORM_BEST_REGION = f"""
SELECT *, {BEST_REGION}, count(*) OVER () AS n_groups
FROM (SELECT genre, platform, {REGIONAL_SUMS} FROM game_sales GROUP BY genre, platform)"""

PLATFORM_BEST_GENRE = f"""
WITH cells AS ({GENRE_PLATFORM_BEST_REGION})
SELECT platform, genre, best_sales, best_region
FROM cells
JOIN (SELECT platform, max(best_sales) AS best_sales FROM cells GROUP BY platform)
USING (platform, best_sales)"""

SALES_CHART_ORDER = f"""
SELECT sales_rank, release_year, global_sales,
    row_number() OVER (ORDER BY sales_rank) AS listed_place,
    row_number() OVER (ORDER BY global_sales DESC NULLS LAST, sales_rank) AS chart_place,
    row_number() OVER (
        PARTITION BY release_year ORDER BY global_sales DESC NULLS LAST, sales_rank
    ) AS year_place,
    listed_place - chart_place AS places_gained
FROM ({SALES_GLOBAL_TOTAL})"""

TOP_TITLES_PER_YEAR = f"""
WITH titles AS (
    SELECT release_year, game_name, round(sum(global_sales), 2) AS total,
        count(DISTINCT platform) AS n_platforms,
        first(platform ORDER BY global_sales DESC, sales_rank) AS top_platform
    FROM ({SALES_GLOBAL_TOTAL}) WHERE game_name IS NOT NULL AND global_sales IS NOT NULL
    GROUP BY release_year, game_name
)
SELECT release_year, game_name,
    row_number() OVER (PARTITION BY release_year ORDER BY total DESC, game_name) AS place,
    total AS global_sales, n_platforms, top_platform
FROM titles QUALIFY place <= 10"""

REGION_GENRE_RANKING = """
WITH figures AS (
    SELECT genre, unnest(['Na', 'EU', 'JP', 'Other']) AS sales_region,
        unnest([na_sales, eu_sales, jp_sales, other_sales]) AS figure
    FROM game_sales
),
cells AS (
    SELECT sales_region, genre, round(sum(figure), 2) AS units
    FROM figures WHERE figure IS NOT NULL GROUP BY sales_region, genre
)
SELECT *, units / nullif(sum(units) OVER (PARTITION BY sales_region), 0) AS share,
    rank() OVER (PARTITION BY sales_region ORDER BY units DESC) AS place
FROM cells"""

PLATFORM_SHARE_BY_YEAR = f"""
WITH cells AS (
    SELECT platform, TRY_CAST(release_year AS INTEGER) AS release_year,
        round(sum(global_sales), 2) AS global_sales
    FROM ({SALES_GLOBAL_TOTAL})
    WHERE global_sales IS NOT NULL AND platform IS NOT NULL
        AND regexp_full_match(release_year, '[0-9]{{4}}')
    GROUP BY 1, 2
)
SELECT this.*,
    this.global_sales
        / nullif(sum(this.global_sales) OVER (PARTITION BY this.release_year), 0) AS share,
    this.global_sales / nullif(earlier.global_sales, 0) AS growth_factor
FROM cells this LEFT JOIN cells earlier
    ON earlier.platform = this.platform AND earlier.release_year = this.release_year - 1"""

SALES_CUBE = f"""
SELECT *, {BEST_REGION} FROM (
    SELECT coalesce(nullif(concat_ws(',',
            if(grouping(genre) = 0, 'genre', NULL),
            if(grouping(platform) = 0, 'platform', NULL),
            if(grouping(release_year) = 0, 'release_year', NULL),
            if(grouping(publisher) = 0, 'publisher', NULL)
        ), ''), 'all') AS grouped_by,
        genre, platform, release_year, publisher, count(*) AS n_listings, {REGIONAL_SUMS}
    FROM game_sales GROUP BY CUBE (genre, platform, release_year, publisher) HAVING count(*) > 0
)"""
