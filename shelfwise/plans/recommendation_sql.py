"""DuckDB reference queries for the exact results of :mod:`shelfwise.plans.recommendation`."""

from shelfwise.plans.quality_sql import BOOK_CATALOG_RESOLVED
from shelfwise.plans.similarity_sql import (
    ITEM_SIMILARITY,
    LINKS_OF_ALL_AGES,
    RATINGS_BY_AGE_RANGE,
    SEED_ISBN,
    SIMILAR_ITEMS,
    PAIR_CONTAINS_SEED,
    filter_by_default_cohort,
    kept,
    build_similarity_query,
    filter_by_thresholds,
)


def symmetrize_pairs(pairs_sql: str) -> str:
    """Return SQL that emits each book pair in both directions, as ``seed_isbn`` and ``isbn``."""
    return f"""
SELECT unnest([isbn1, isbn2]) AS seed_isbn, unnest([isbn2, isbn1]) AS isbn, * EXCLUDE (isbn1, isbn2)
FROM ({pairs_sql})"""


def _top_neighbours(links_sql: str) -> str:
    return f"""
SELECT seed_isbn, isbn,
    row_number() OVER (PARTITION BY seed_isbn ORDER BY similarity DESC, isbn) AS place,
    similarity, pairs_num
FROM ({symmetrize_pairs(links_sql)}) QUALIFY place <= 10"""


BOOK_RECOMMENDATIONS = f"""
SELECT isbn, row_number() OVER (ORDER BY similarity DESC, isbn) AS place,
    book_title, book_author, publisher, year_of_publication, similarity, pairs_num
FROM ({symmetrize_pairs(SIMILAR_ITEMS)}) LEFT JOIN ({BOOK_CATALOG_RESOLVED}) USING (isbn)
WHERE seed_isbn = {SEED_ISBN}"""

ITEM_LOOKUP = f"""
SELECT * EXCLUDE (n_rows, n_versions) FROM ({BOOK_CATALOG_RESOLVED}) WHERE isbn = {SEED_ISBN}"""

BOOK_LOOKUP = f"""
SELECT request_id, isbn, n_rows IS NOT NULL AS in_catalog,
    book_title, book_author, publisher, year_of_publication
FROM (SELECT request_id, coalesce(args[1], {SEED_ISBN}) AS isbn FROM book_requests)
LEFT JOIN ({BOOK_CATALOG_RESOLVED}) USING (isbn)"""

_POSITIVE_BY_AGE_RANGE = kept(source=f"({RATINGS_BY_AGE_RANGE})")

RECOMMENDATION_REQUESTS = f"""
WITH calls AS (
    SELECT request_id, coalesce(args[1], {SEED_ISBN}) AS seed_isbn,
        TRY_CAST(coalesce(args[2], '0.98') AS DOUBLE) AS min_similarity,
        TRY_CAST(coalesce(args[3], '10') AS DOUBLE) AS min_pairs,
        TRY_CAST(coalesce(args[4], '2') AS DOUBLE) AS asked_range,
        if(asked_range IN (1, 2, 3), asked_range, 0)::INTEGER AS age_range
    FROM book_requests
    WHERE regexp_full_match(coalesce(args[3], '10'), '[+-]?[0-9]+')
        AND regexp_full_match(coalesce(args[4], '2'), '[+-]?[0-9]+')
)
SELECT request_id, isbn, seed_isbn,
    row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, isbn) AS place,
    similarity, pairs_num
FROM calls JOIN ({symmetrize_pairs(build_similarity_query(_POSITIVE_BY_AGE_RANGE, within="age_range"))})
USING (seed_isbn, age_range)
WHERE similarity >= min_similarity AND pairs_num >= min_pairs"""

ALL_BOOKS_TOP_NEIGHBOURS = _top_neighbours(filter_by_thresholds(ITEM_SIMILARITY))

USER_RECOMMENDATIONS = f"""
WITH liked AS (
    SELECT user_id, isbn AS seed_isbn, max(book_rating) AS best FROM ({kept()}) GROUP BY ALL
),
votes AS (
    SELECT user_id, isbn, round(sum(similarity * best), 4) AS score, count(*) AS n_sources
    FROM liked JOIN ({_top_neighbours(LINKS_OF_ALL_AGES)}) USING (seed_isbn) GROUP BY user_id, isbn
)
SELECT user_id, isbn, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, isbn) AS place,
    score, n_sources
FROM votes ANTI JOIN book_ratings USING (user_id, isbn) QUALIFY place <= 5"""

POPULAR_BOOKS_BY_AGE_RANGE = f"""
WITH counts AS (
    SELECT age_range, isbn, count(DISTINCT user_id) AS n_users
    FROM ({_POSITIVE_BY_AGE_RANGE}) GROUP BY age_range, isbn
)
SELECT age_range, isbn,
    row_number() OVER (PARTITION BY age_range ORDER BY n_users DESC, isbn) AS place, n_users
FROM counts QUALIFY place <= 20"""

THRESHOLD_SWEEP = f"""
SELECT min_similarity, min_pairs, count(isbn) // 2 AS n_links, count(DISTINCT isbn) AS n_books
FROM (SELECT unnest([0.9, 0.95, 0.98, 0.99])::DOUBLE AS min_similarity)
CROSS JOIN (SELECT unnest([1, 2, 5, 10, 20]) AS min_pairs)
LEFT JOIN ({symmetrize_pairs(ITEM_SIMILARITY)}) ON similarity >= min_similarity AND pairs_num >= min_pairs
GROUP BY min_similarity, min_pairs"""

_RATINGS_BY_FILL_VALUE = filter_by_default_cohort(
    kept(
        fill="fill_value",
        source="book_ratings, (SELECT unnest(range(1, 11))::INT AS fill_value)",
    )
)

FILL_VALUE_SENSITIVITY = f"""
SELECT fill_value, if(isbn1 = {SEED_ISBN}, isbn2, isbn1) AS isbn, similarity, pairs_num,
    count(*) OVER (PARTITION BY isbn1, isbn2) AS n_fills
FROM ({filter_by_thresholds(build_similarity_query(_RATINGS_BY_FILL_VALUE, within="fill_value", only=PAIR_CONTAINS_SEED))})"""

_IS_TRAIN = "md5('42|' || user_id || '|' || isbn) < 'cccccccd'"
_TRAIN_RATINGS = f"{kept()} AND {_IS_TRAIN}"

RECOMMENDER_HOLDOUT_HITS = f"""
WITH hidden AS (SELECT DISTINCT user_id, isbn FROM ({kept()}) WHERE NOT {_IS_TRAIN}),
known AS (SELECT DISTINCT user_id, isbn AS seed_isbn FROM ({_TRAIN_RATINGS})),
lists AS ({_top_neighbours(filter_by_thresholds(build_similarity_query(_TRAIN_RATINGS)))})
SELECT user_id, hidden.isbn, count(known.seed_isbn) AS n_known, count(place) AS n_sources,
    count(place) > 0 AS hit
FROM hidden LEFT JOIN known USING (user_id) LEFT JOIN lists USING (seed_isbn, isbn)
GROUP BY user_id, hidden.isbn"""
