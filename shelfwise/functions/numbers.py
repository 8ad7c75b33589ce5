"""Strict numeric parsing and fast rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, type_name: str) -> Column:
    """Parse a string as ``int``, ``bigint`` or ``double``; null if malformed or out of range.

    Accepts only a sign, digits and, for doubles, a fractional part. A plain cast would also accept
    spaces, exponents and literals such as ``NaN``.
    """
    pattern = DECIMAL_PATTERN if type_name == "double" else INTEGER_PATTERN
    return when(matches(text, pattern), text.try_cast(type_name))


def round_ratio(ratio: Column, places: int) -> Column:
    """Round a small-magnitude value like ``F.round``, with ties away from zero.

    ``F.round`` converts every value to a decimal via a string, which dominates the cost of scoring
    all book pairs. It is only needed near a tie, where floating-point error from scaling could
    change the result.
    """
    scale = float(10**places)
    nearest = floor(ratio * scale + 0.5)
    is_near_tie = F.abs(ratio * scale - nearest) > 0.4999
    return when(is_near_tie, F.round(ratio, places)).otherwise(nearest / scale)
