"""DuckDB batch reference queries for the final results of :mod:`shelfwise.plans.feeds`."""

from shelfwise.plans.sales_sql import BEST_REGION, REGIONAL_SUMS, SALES_GLOBAL_TOTAL
from shelfwise.plans.similarity_sql import (
    LINKS_OF_ALL_AGES,
    READER_AGE_RANGES,
    kept,
    build_similarity_query,
)

MERGE_RATING_FEED = """
WITH winners AS (
    SELECT * FROM rating_feed WHERE user_id IS NOT NULL AND isbn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, event_id DESC) = 1
)
SELECT user_id, isbn, book_rating, event_id FROM winners WHERE NOT withdrawn
UNION ALL
SELECT user_id, isbn, book_rating, NULL FROM book_ratings ANTI JOIN winners USING (user_id, isbn)"""

MERGE_SALES_FEED = """
SELECT *, NULL::BIGINT AS update_id, 'kept' AS change_kind
FROM game_sales ANTI JOIN game_sales_feed USING (sales_rank)
UNION ALL BY NAME
SELECT * EXCLUDE (reported_at, arrived_at),
    if(sales_rank IN (SELECT sales_rank FROM game_sales), 'updated', 'inserted') AS change_kind
FROM game_sales_feed WHERE sales_rank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sales_rank ORDER BY reported_at DESC, update_id DESC) = 1"""

SIMILARITY_INCREMENTAL_REFRESH = f"""
SELECT * FROM ({build_similarity_query(kept(source=f"({MERGE_RATING_FEED})"))}) WHERE pairs_num >= 10"""

STREAM_YEAR_LEADERS = f"""
WITH years AS (
    SELECT release_year, count(*) AS n_listings, round(sum(global_sales), 2) AS year_sales,
        first(sales_rank ORDER BY global_sales DESC NULLS LAST, sales_rank) AS top_rank,
        first(game_name ORDER BY global_sales DESC NULLS LAST, sales_rank) AS top_game_name
    FROM ({SALES_GLOBAL_TOTAL}) GROUP BY release_year
)
SELECT *,
    row_number() OVER (ORDER BY year_sales DESC NULLS LAST, release_year NULLS LAST) = 1 AS is_best
FROM years"""

STREAM_GENRE_BEST_REGION = f"""
SELECT *, {BEST_REGION} FROM (
    SELECT genre, count(*) AS n_listings, {REGIONAL_SUMS} FROM ({MERGE_SALES_FEED}) GROUP BY genre
)"""

STREAM_DAILY_BOOK_RATINGS = """
SELECT isbn, rated_at::DATE AS rating_day, count(*) AS n_events,
    count(*) FILTER (withdrawn) AS n_withdrawn,
    count(*) FILTER (NOT withdrawn AND book_rating = 0) AS n_zero,
    count(*) FILTER (NOT withdrawn AND book_rating BETWEEN 1 AND 10) AS n_scored,
    avg(book_rating) FILTER (NOT withdrawn AND book_rating BETWEEN 1 AND 10) AS mean_rating
FROM (SELECT DISTINCT * FROM rating_feed)
WHERE isbn IS NOT NULL AND arrived_at <= rated_at + INTERVAL 24 HOURS GROUP BY isbn, rating_day"""

STREAM_COHORT_RATINGS = f"""
SELECT event_id, age_range, user_id, isbn, book_rating, count(*) AS n_matches
FROM ({kept(source="(SELECT DISTINCT * FROM rating_feed)")}) JOIN ({READER_AGE_RANGES}) USING (user_id)
WHERE NOT withdrawn GROUP BY ALL"""

STREAM_ITEM_SIMILARITY = LINKS_OF_ALL_AGES
