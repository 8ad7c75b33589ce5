"""DuckDB reference queries for the exact results of :mod:`shelfwise.plans.quality`."""

from shelfwise.plans.similarity_sql import kept

SALES_QUALITY_AUDIT = """
SELECT sales_rank, 'missing_label' AS issue FROM game_sales
WHERE platform IS NULL OR release_year IS NULL OR genre IS NULL OR publisher IS NULL
UNION ALL
SELECT sales_rank, 'missing_sales' FROM game_sales
WHERE na_sales + eu_sales + jp_sales + other_sales IS NULL
UNION ALL
SELECT sales_rank, 'unknown_year' FROM game_sales
WHERE NOT regexp_full_match(release_year, '[0-9]{4}')
UNION ALL
SELECT sales_rank, 'year_out_of_range' FROM game_sales
WHERE regexp_full_match(release_year, '[0-9]{4}') AND release_year NOT BETWEEN '1980' AND '2016'
UNION ALL
SELECT DISTINCT later.sales_rank, 'repeated_listing'
FROM game_sales later JOIN game_sales earlier USING (game_name, platform, release_year)
WHERE earlier.sales_rank < later.sales_rank"""

RATING_INTEGRITY_AUDIT = """
WITH listings AS (SELECT user_id, count(*) AS n_rows FROM book_users GROUP BY user_id),
tallies AS (
    SELECT count(*) AS all_rows,
        count(*) FILTER (user_id IS NULL) AS no_user,
        count(*) FILTER (isbn IS NULL) AS no_isbn,
        count(*) FILTER (book_rating IS NULL) AS no_rating,
        count(*) FILTER (book_rating < 0 OR book_rating > 10) AS out_of_scale,
        count(*) FILTER (NOT regexp_full_match(isbn, '[0-9]{9}[0-9X]')) AS malformed_isbn,
        count(user_id) FILTER (n_rows IS NULL) AS unknown_user,
        count(isbn) FILTER (listed IS NULL) AS unknown_book,
        count(*) FILTER (n_rows > 1) AS ambiguous_user,
        count(user_id || isbn)
            - count(DISTINCT (user_id, isbn)) FILTER (user_id || isbn NOTNULL) AS repeated_rating
    FROM book_ratings
    LEFT JOIN listings USING (user_id)
    LEFT JOIN (SELECT DISTINCT isbn, true AS listed FROM books) USING (isbn)
)
SELECT * FROM (UNPIVOT tallies ON COLUMNS(*) INTO NAME check_name VALUE n_found)"""

RATING_ISBN_REPAIR = """
WITH missed AS (
    SELECT isbn, replace(regexp_replace(isbn, '[ -]', '', 'g'), 'x', 'X') AS bare, count(*) AS n
    FROM book_ratings ANTI JOIN books USING (isbn) WHERE isbn IS NOT NULL GROUP BY isbn
),
repaired AS (
    SELECT *, if(regexp_full_match(bare, '[0-9]{1,9}[0-9X]'), lpad(bare, 10, '0'), NULL) AS fixed
    FROM missed
)
SELECT isbn, fixed AS repaired_isbn,
    EXISTS (SELECT 1 FROM books WHERE books.isbn = fixed) AS in_catalog, n AS n_ratings
FROM repaired"""

RATING_DISTRIBUTION = """
SELECT book_rating, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT isbn) AS n_books, count(*) / (SELECT count(*) FROM book_ratings) AS share
FROM book_ratings GROUP BY book_rating"""

USER_PAIR_LOAD = f"""
WITH rated AS ({kept()}),
pairs AS (
    SELECT user_id, count(*) FILTER (a.isbn < b.isbn) AS n_pairs
    FROM rated a JOIN rated b USING (user_id) GROUP BY user_id
)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT isbn) AS n_books, n_pairs,
    n_pairs / (SELECT nullif(sum(n_pairs), 0) FROM pairs) AS pair_share
FROM rated JOIN pairs USING (user_id) GROUP BY user_id, n_pairs"""

BOOK_CATALOG_RESOLVED = """
SELECT * EXCLUDE (copies), (sum(copies) OVER book)::BIGINT AS n_rows,
    count(*) OVER book AS n_versions
FROM (SELECT *, count(*) AS copies FROM books WHERE isbn IS NOT NULL GROUP BY ALL)
WINDOW book AS (PARTITION BY isbn)
QUALIFY row_number() OVER (
    book ORDER BY book_title, book_author, year_of_publication, publisher,
        image_url_s, image_url_m, image_url_l
) = 1"""
