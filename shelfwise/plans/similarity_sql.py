"""The results of :mod:`shelfwise.plans.similarity`, stated in DuckDB SQL.

These statements list every pair of ratings, as the definition does. They share none of the
shortcuts that the queries take, and are meant for small tables only.
"""

SEED_ISBN = "'0704135266'"

READER_AGE_RANGES = r"""
SELECT user_id, age_range
FROM book_users, (VALUES (1, 1, 20), (2, 21, 40), (3, 41, 200)) ranges(age_range, youngest, oldest)
WHERE age = 'NULL' OR (
    regexp_full_match(age, ' *[+-]?[0-9]+(\.[0-9]+)? *')
    AND trunc(TRY_CAST(age AS DECIMAL(38, 30))) BETWEEN youngest AND oldest
)"""


def kept(fill: int | str = 7, least: int = 4, source: str = "book_ratings") -> str:
    """The rows with a reader and a book that are rated at least ``least`` once zeros are filled."""
    return f"""
SELECT * FROM (
    SELECT * REPLACE (if(book_rating = 0, {fill}, book_rating) AS book_rating) FROM {source}
) WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating >= {least}"""


def filter_by_default_cohort(ratings: str) -> str:
    """The ratings, each once per row of its reader in the default age range."""
    return f"""
SELECT r.* FROM ({ratings}) r JOIN ({READER_AGE_RANGES}) USING (user_id) WHERE age_range = 2"""


def build_similarity_query(
    ratings: str, within: str | None = None, only: str = "true"
) -> str:
    """The cosine of every two books ``a`` and ``b`` over all pairs of ratings by one reader."""
    scope, same_scope = (
        (f"a.{within},", f"a.{within} = b.{within}") if within else ("", "true")
    )
    return f"""
WITH rated AS (SELECT *, book_rating::DOUBLE AS r FROM ({ratings}))
SELECT {scope} a.isbn AS isbn1, b.isbn AS isbn2,
    round(sum(a.r * b.r) / (sqrt(sum(a.r * a.r)) * sqrt(sum(b.r * b.r))), 4) AS similarity,
    count(*) AS pairs_num
FROM rated a JOIN rated b ON a.user_id = b.user_id AND {same_scope}
WHERE a.isbn < b.isbn AND {only} GROUP BY ALL"""


def filter_by_thresholds(scored: str) -> str:
    """The scored pairs that reach the default limits."""
    return f"SELECT * FROM ({scored}) WHERE similarity >= 0.98 AND pairs_num >= 10"


PAIR_CONTAINS_SEED = f"{SEED_ISBN} IN (a.isbn, b.isbn)"
LIKES = f"SELECT DISTINCT user_id, isbn FROM ({kept()})"
LINKS_OF_ALL_AGES = filter_by_thresholds(build_similarity_query(kept()))

RATINGS_FILL_CONSTANT = """
SELECT user_id, isbn, if(book_rating = 0, 7, book_rating) AS book_rating FROM book_ratings"""

RATINGS_POSITIVE = kept()

RATINGS_BY_AGE_RANGE = f"""
SELECT 0 AS age_range, * FROM ({RATINGS_FILL_CONSTANT})
UNION ALL
SELECT age_range, r.* FROM ({RATINGS_FILL_CONSTANT}) r JOIN ({READER_AGE_RANGES}) USING (user_id)"""

RATING_PAIRS = f"""
WITH rated AS ({filter_by_default_cohort(kept())})
SELECT a.isbn AS isbn1, b.isbn AS isbn2, a.book_rating AS rating1, b.book_rating AS rating2, user_id
FROM rated a JOIN rated b USING (user_id) WHERE a.isbn < b.isbn"""

ITEM_SIMILARITY = build_similarity_query(filter_by_default_cohort(kept()))

ITEM_SIMILARITY_BY_AGE_RANGE = filter_by_thresholds(
    build_similarity_query(kept(source=f"({RATINGS_BY_AGE_RANGE})"), within="age_range")
)

SIMILAR_ITEMS = filter_by_thresholds(
    build_similarity_query(filter_by_default_cohort(kept()), only=PAIR_CONTAINS_SEED)
)

SIMILAR_ITEMS_ALL_AGES = f"""
SELECT *, row_number() OVER (ORDER BY similarity DESC, isbn1, isbn2) AS place
FROM ({build_similarity_query(kept(fill=3, least=6), only=PAIR_CONTAINS_SEED)})
WHERE similarity >= 0.95 AND pairs_num >= 5"""

WELL_SUPPORTED_SIMILARITIES = (
    f"SELECT * FROM ({build_similarity_query(kept())}) WHERE pairs_num >= 20"
)

_AUTHOR_SCORES = f"""
SELECT user_id, author AS isbn, max(book_rating) AS book_rating
FROM ({kept()}) JOIN (
    SELECT isbn, min(nullif(trim(lower(book_author), ' '), '')) AS author FROM books GROUP BY isbn
) USING (isbn)
GROUP BY user_id, author"""

AUTHOR_SIMILARITY = f"""
SELECT isbn1 AS author1, isbn2 AS author2, similarity, pairs_num AS n_users
FROM ({build_similarity_query(_AUTHOR_SCORES)}) WHERE pairs_num >= 10"""

ITEM_CORRELATION = """
WITH scores AS (
    SELECT user_id, isbn, max(book_rating) AS score
    FROM book_ratings WHERE book_rating BETWEEN 1 AND 10 GROUP BY user_id, isbn
)
SELECT a.isbn AS isbn1, b.isbn AS isbn2, count(*) AS n_users,
    CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
        THEN round(corr(a.score, b.score), 6)
    END AS correlation
FROM scores a JOIN scores b USING (user_id) WHERE a.isbn < b.isbn
GROUP BY a.isbn, b.isbn HAVING count(*) >= 5"""

BOOK_ASSOCIATION_RULES = f"""
WITH likes AS (SELECT *, count(*) OVER (PARTITION BY isbn) AS fans FROM ({LIKES}))
SELECT a.isbn AS seed_isbn, b.isbn, count(*) AS n_users, count(*) / a.fans AS confidence,
    count(*) / a.fans / (b.fans / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
FROM likes a JOIN likes b USING (user_id) WHERE a.isbn <> b.isbn
GROUP BY a.isbn, b.isbn, a.fans, b.fans HAVING count(*) >= 10"""

FREQUENT_BOOK_SETS = f"""
WITH RECURSIVE likes AS ({LIKES}),
owned(user_id, isbns, last_isbn, n_books, n_users) AS (
    SELECT user_id, isbn, isbn, 1, count(*) OVER (PARTITION BY isbn) AS fans
    FROM likes QUALIFY fans >= 20
    UNION ALL
    SELECT user_id, isbns || '|' || isbn, isbn, n_books + 1,
        count(*) OVER (PARTITION BY isbns, isbn) AS fans
    FROM owned JOIN likes USING (user_id) WHERE isbn > last_isbn QUALIFY fans >= 20
)
SELECT DISTINCT isbns, n_books, n_users FROM owned
WHERE n_books >= 2 AND n_users * 10000 >= (SELECT count(DISTINCT user_id) FROM likes)"""

SIMILAR_READERS = f"""
WITH shelves AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM ({LIKES}) QUALIFY size >= 5
)
SELECT a.user_id AS user_id1, b.user_id AS user_id2, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM shelves a JOIN shelves b USING (isbn) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING overlap >= 0.5"""
