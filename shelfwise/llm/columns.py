"""Text column expressions, and helpers for passing input columns through an operator."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)

# Only these six ASCII whitespace characters delimit words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("long")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key(*content_cols: str) -> Column:
    """Build a join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64(*content_cols).alias("contents")).alias("row_key")


def pack(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with the working columns."""
    return df.select(struct("*").alias("row"), *working_cols)


def unpack(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns and add the results, which replace columns of the same name."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns |= {name: result.alias(name) for name, result in results.items()}
    return packed_df.select(*columns.values())
