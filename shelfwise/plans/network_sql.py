"""DuckDB reference queries for the exact results of :mod:`shelfwise.plans.network`."""

from shelfwise.plans.recommendation_sql import symmetrize_pairs
from shelfwise.plans.similarity_sql import LINKS_OF_ALL_AGES, SEED_ISBN

_EDGES_CTE = f"edges AS MATERIALIZED ({symmetrize_pairs(LINKS_OF_ALL_AGES)})"

BOOK_CLUSTERS = f"""
WITH RECURSIVE {_EDGES_CTE},
reach(origin, book) AS (
    SELECT seed_isbn, seed_isbn FROM edges GROUP BY seed_isbn HAVING seed_isbn < min(isbn)
    UNION
    SELECT origin, isbn FROM reach JOIN edges ON seed_isbn = book
),
members AS (SELECT book AS isbn, min(origin) AS cluster_isbn FROM reach GROUP BY book)
SELECT isbn, cluster_isbn, count(*) OVER (PARTITION BY cluster_isbn) AS cluster_size, n_links
FROM members JOIN (SELECT isbn, count(*) AS n_links FROM edges GROUP BY isbn) USING (isbn)"""

RECOMMENDATION_HOPS = f"""
WITH RECURSIVE {_EDGES_CTE},
found(book, hops, via_isbn) USING KEY (book) AS (
    SELECT {SEED_ISBN}, 0, NULL::VARCHAR
    UNION ALL
    SELECT isbn, min(hops) + 1, min(book) FROM found JOIN edges ON seed_isbn = book
    WHERE isbn NOT IN (SELECT book FROM recurring.found) GROUP BY isbn
)
SELECT book AS isbn, hops, via_isbn FROM found"""

RANDOM_WALK_RECOMMENDATIONS = f"""
WITH RECURSIVE {_EDGES_CTE},
moves AS (
    SELECT seed_isbn, isbn, similarity / sum(similarity) OVER (PARTITION BY seed_isbn) AS chance
    FROM edges
),
walk(step, book, score) AS (
    SELECT 0, {SEED_ISBN}, 1::DOUBLE
    UNION ALL
    SELECT step + 1, if(jumps, {SEED_ISBN}, coalesce(isbn, book)),
        sum(score * coalesce(chance, 1) * if(jumps, 0.15, 0.85))
    FROM walk LEFT JOIN moves ON seed_isbn = book CROSS JOIN (VALUES (true), (false)) coin(jumps)
    WHERE step < 20 GROUP BY 1, 2
)
SELECT book AS isbn, score FROM walk WHERE step = 20"""
