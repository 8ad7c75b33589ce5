"""Remove boilerplate lines shared by many documents, such as notices, menus and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
)

from shelfwise.llm.columns import (
    ascii_lower,
    null_to_empty,
    pack,
    row_key,
    strip,
    unpack,
)
from shelfwise.operators.joins import lookup
from shelfwise.sources.storage import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, counts: bool = True
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents from every ``text``.

    Lines are split on ``\\n`` and compared after trimming whitespace and lowercasing ASCII letters.
    Lines with fewer than ``min_chars`` code points after trimming are always kept.

    Returns every row with all its columns and the cleaned ``text``. If ``counts`` is true, adds
    ``n_lines`` (before cleaning) and ``n_dropped``, overwriting any columns with those names. Null
    or empty text counts as one empty line and is returned as an empty string. Rows with the same
    ``doc_id`` and ``text`` count as one document, even if the ID is null, and are cleaned
    identically. Texts may have any length, and empty input produces no rows.

    Finding common lines shuffles only digests and positions; texts are shuffled at most once.
    """
    lines = materialize(_line_digests(docs, min_chars), "lines")
    doc_frequencies = (
        lines.select("digest", "row_key").distinct().groupBy("digest").count()
    )
    common_digests = doc_frequencies.filter(col("count") >= min_documents).select(
        "digest"
    )
    drop_positions = (
        lookup(lines, common_digests, ["digest"], "left_semi")
        .groupBy("row_key")
        .agg(collect_set("position").alias("dropped"))
    )
    joined_df = lookup(
        pack(docs, row_key("text")), drop_positions, ["row_key"], "left"
    ).select(
        "row",
        _split_lines("row.text").alias("lines"),
        coalesce("dropped", array().cast("array<int>")).alias("dropped"),
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    text = array_join(
        transform(keep_positions, lambda position: col("lines")[position]), "\n"
    )
    count_cols = {
        f"n_{name}": size(name).cast("long") for name in ("lines", "dropped") if counts
    }
    return unpack(joined_df, text=text, **count_cols)


def _split_lines(text_col: str) -> Column:
    return split(null_to_empty(text_col), "\n")


def _line_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the row key, position and 128-bit digest of each line that reaches ``min_chars``."""
    digest = unhex(substring(sha2(ascii_lower(col("line")), 256), 1, 32))
    return (
        docs.select(row_key("text"), "text")
        .select("row_key", posexplode(_split_lines("text")).alias("position", "line"))
        .withColumn("line", strip(col("line")))
        .filter(length(substring("line", 1, min_chars)) >= min_chars)
        .select("row_key", "position", digest.alias("digest"))
    )
