"""ISBN-10 format validation and normalization. Check digits are not verified."""

from pyspark.sql import Column
from pyspark.sql.functions import lpad, translate, when


def is_well_formed_isbn(isbn: Column) -> Column:
    """Return true if the ISBN is nine digits followed by a digit or ``X``."""
    return isbn.rlike(r"\A[0-9]{9}[0-9X]\z")


def repair(isbn: Column) -> Column:
    """Strip hyphens and spaces, uppercase ``x`` and zero-pad; return null if still malformed."""
    cleaned = translate(isbn, "x -", "X")
    return when(cleaned.rlike(r"\A[0-9]{1,9}[0-9X]\z"), lpad(cleaned, 10, "0"))
