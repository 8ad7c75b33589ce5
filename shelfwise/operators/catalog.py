"""Deduplication and lookups for a book catalog that may contain duplicate or conflicting rows.

The minimum row per ISBN is selected, comparing column by column with nulls last, so the result
does not depend on row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, lower, struct, trim

from shelfwise.functions.nulls import all_not_null
from shelfwise.operators.joins import lookup
from shelfwise.sources.tables import SCHEMAS, require_columns

# Book attributes included in a recommendation, in display order.
DETAIL_COLUMNS = ("book_title", "book_author", "publisher", "year_of_publication")

_COLUMNS = [name for name in SCHEMAS["books"].names if name != "isbn"]


def _min_row(columns: Sequence[str]) -> Column:
    sort_fields = [
        field for name in columns for field in (isnull(name).alias(f"no_{name}"), name)
    ]
    return F.min(struct(*sort_fields))


def deduplicate_books(books: DataFrame) -> DataFrame:
    """Return one row per ISBN, with its number of source rows and distinct versions."""
    versions = books.filter(all_not_null("isbn")).groupBy("isbn", *_COLUMNS).count()
    deduplicated = versions.groupBy("isbn").agg(
        _min_row(_COLUMNS).alias("least"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
    )
    return deduplicated.select(
        "isbn", *(f"least.{name}" for name in _COLUMNS), "n_rows", "n_versions"
    )


def find(books: DataFrame, isbn: str) -> DataFrame:
    """Return the deduplicated catalog row for ``isbn``, or an empty DataFrame if there is none."""
    return deduplicate_books(books.filter(col("isbn") == isbn)).select(
        "isbn", *_COLUMNS
    )


def _detail_aggregates() -> list[Column]:
    """Build the aggregate expressions for a book's ``in_catalog`` flag and detail columns."""
    min_row = _min_row([name for name in _COLUMNS if name in DETAIL_COLUMNS])
    return [
        (count("*") > 0).alias("in_catalog"),
        *(min_row[name].alias(name) for name in DETAIL_COLUMNS),
    ]


def with_book_details(df: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``in_catalog`` and the book details for each row's ``isbn``, preserving the row count."""
    require_columns(books, ["isbn", *DETAIL_COLUMNS], "books")
    isbns = df.filter(all_not_null("isbn")).select("isbn").distinct()
    details = (
        lookup(books, isbns, ["isbn"], "left_semi")
        .groupBy("isbn")
        .agg(*_detail_aggregates())
    )
    return lookup(df, details, ["isbn"], "left").fillna({"in_catalog": False})


def get_book_details(books: DataFrame, isbn: str) -> DataFrame:
    """Return exactly one row in the :func:`with_book_details` format, even for an unknown ISBN."""
    return books.filter(col("isbn") == isbn).agg(
        lit(isbn).alias("isbn"), *_detail_aggregates()
    )


def normalize_authors(books: DataFrame) -> DataFrame:
    """Return each book's trimmed, lowercased ``author``, taking the minimum if rows conflict."""
    authors = books.select("isbn", trim(lower("book_author")).alias("author"))
    return (
        authors.filter(col("isbn").isNotNull() & (col("author") != ""))
        .groupBy("isbn")
        .agg(F.min("author").alias("author"))
    )
