"""Format query results as human-readable text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    posexplode,
    when,
)


def _format_or_empty(template: str, column: str) -> Column:
    """Format the column with the template, returning null if the column is null."""
    return when(isnotnull(column), format_string(template, column))


def _concat_text(*parts: Column | str) -> Column:
    return concat_ws("", *map(lit, parts))


def _best_year_sentences() -> list[Column]:
    year_sentence = _concat_text(
        _format_or_empty("Sales peaked in %s", "release_year"),
        _format_or_empty(", at %.2f million units worldwide", "year_sales"),
        ".",
    )
    title_sentence = _concat_text(
        "That year's best seller was ",
        coalesce(_format_or_empty('"%s"', "game_name"), lit("an unnamed title")),
        _format_or_empty(" on %s", "platform"),
        _format_or_empty(", from %s", "publisher"),
        ".",
    )
    return [year_sentence, title_sentence]


def with_summary(top_title_df: DataFrame) -> DataFrame:
    """Add a ``summary`` column describing the best-selling year and its top title."""
    return top_title_df.withColumn("summary", concat_ws(" ", *_best_year_sentences()))


def format_sales_lines(top_title_df: DataFrame, group_count_df: DataFrame) -> DataFrame:
    """Return numbered lines for the best year, its top title and the genre-platform group count."""
    sentences = _best_year_sentences()
    best_year_df = top_title_df.select(
        posexplode(array(*sentences)).alias("position", "line_text")
    )
    count_sentence = _format_or_empty(
        "The chart has %d combinations of genre and platform.", "n_groups"
    )
    lines_df = best_year_df.union(
        group_count_df.select(lit(len(sentences)), count_sentence)
    )
    return lines_df.select(
        (col("position") + 1).cast("long").alias("line_no"), "line_text"
    )


def _format_book_name() -> Column:
    return _concat_text(
        coalesce(_format_or_empty('"%s"', "book_title"), lit("Unknown title")),
        _format_or_empty(" by %s", "book_author"),
        _format_or_empty(" (ISBN %s)", "isbn"),
    )


def format_recommendation_lines(
    seed_df: DataFrame, recommendations_df: DataFrame
) -> DataFrame:
    """Return a heading describing the seed book as line 0, plus one line per recommendation."""
    not_in_catalog_note = when(~col("in_catalog"), ", which is not in the catalog")
    heading = _concat_text("Books like ", _format_book_name(), not_in_catalog_note, ":")
    entry = _concat_text(
        _format_or_empty("%d. ", "place"),
        _format_book_name(),
        _format_or_empty(", %s", "publisher"),
        _format_or_empty(", %d", "year_of_publication"),
        _format_or_empty(": similarity %.4f", "similarity"),
        _format_or_empty(", pairs of ratings %d", "pairs_num"),
    )
    entries_df = recommendations_df.select(
        col("place").alias("line_no"), "isbn", entry.alias("line_text")
    )
    return entries_df.union(seed_df.select(lit(0), "isbn", heading))
