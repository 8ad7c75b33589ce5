"""DuckDB reference queries for the jobs whose results can be compared exactly."""

from shelfwise.plans.loading_sql import (
    LOAD_BOOK_FILES,
    LOAD_RATING_FILES,
    LOAD_SALES_FILES,
    LOAD_USER_FILES,
)
from shelfwise.plans.quality_sql import BOOK_CATALOG_RESOLVED
from shelfwise.plans.recommendation_sql import BOOK_RECOMMENDATIONS, symmetrize_pairs
from shelfwise.plans.sales_sql import (
    GENRE_BEST_REGION,
    GENRE_PLATFORM_BEST_REGION,
    PLATFORM_BEST_GENRE,
    SALES_GLOBAL_TOTAL,
    SALES_TOP_YEAR,
)
from shelfwise.plans.similarity_sql import ITEM_SIMILARITY, SEED_ISBN

SALES_OVERVIEW = f"""
WITH game_sales AS MATERIALIZED ({LOAD_SALES_FILES}),
sections AS (
    (
        SELECT 'best_year' AS section, release_year, game_name, platform, publisher,
            best.global_sales AS best_sales
        FROM ({SALES_TOP_YEAR}) best JOIN ({SALES_GLOBAL_TOTAL}) listing USING (release_year)
        ORDER BY listing.global_sales DESC NULLS LAST, sales_rank NULLS LAST, file_name, line_no
        LIMIT 1
    )
    UNION ALL BY NAME SELECT 'genre' AS section, * FROM ({GENRE_BEST_REGION})
    UNION ALL BY NAME SELECT 'genre_platform' AS section, * FROM ({GENRE_PLATFORM_BEST_REGION})
    UNION ALL BY NAME SELECT 'platform' AS section, * FROM ({PLATFORM_BEST_GENRE})
)
SELECT section, genre, platform, release_year, game_name, publisher,
    best_sales AS units, best_region
FROM sections"""

RECOMMENDATIONS_FROM_FILES = f"""
WITH book_ratings AS MATERIALIZED (
    SELECT * EXCLUDE (file_name, line_no) FROM ({LOAD_RATING_FILES})
),
books AS MATERIALIZED (SELECT * EXCLUDE (file_name, line_no) FROM ({LOAD_BOOK_FILES})),
book_users AS MATERIALIZED (SELECT * EXCLUDE (file_name, line_no) FROM ({LOAD_USER_FILES}))
{BOOK_RECOMMENDATIONS}"""

SERVED_ANSWERS = f"""
WITH calls AS (
    SELECT request_id, coalesce(args[1], {SEED_ISBN}) AS seed_isbn,
        TRY_CAST(coalesce(args[2], '0.98') AS DOUBLE) AS min_similarity,
        TRY_CAST(coalesce(args[3], '10') AS DOUBLE) AS min_pairs,
        CASE
            WHEN min_similarity ISNULL
                OR NOT regexp_full_match(coalesce(args[3], '10'), '[+-]?[0-9]+')
                OR NOT regexp_full_match(coalesce(args[4], '2'), '[+-]?[0-9]+') THEN 'bad_arguments'
            WHEN TRY_CAST(args[4] AS DOUBLE) <> 2 THEN 'other_age_range'
        END AS refusal
    FROM book_requests
),
matches AS (
    SELECT request_id, isbn, similarity, pairs_num,
        row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, isbn) AS place
    FROM calls JOIN ({symmetrize_pairs(ITEM_SIMILARITY)}) USING (seed_isbn)
    WHERE refusal ISNULL AND similarity >= min_similarity AND pairs_num >= min_pairs
)
SELECT request_id, isbn, seed_isbn,
    coalesce(refusal, if(isbn ISNULL, 'no_match', 'answered')) AS status,
    place, similarity, pairs_num, book_title, book_author, publisher, year_of_publication
FROM calls LEFT JOIN matches USING (request_id) LEFT JOIN ({BOOK_CATALOG_RESOLVED}) USING (isbn)"""
