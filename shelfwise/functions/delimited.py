r"""Column expressions for parsing delimited lines.

A double-quoted field may contain the separator and quotes escaped as ``\"``.
``F.from_csv`` needs a fixed schema and does not expose a line's field count, so it can neither
handle headers that vary between files nor distinguish missing fields from empty ones.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid a stack overflow on long fields.
_QUOTED_FIELD = r'"(?:[^"\\]++|\\"?+)*+"'


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of unquoted fields. The separator must be a single character."""
    sep_pattern = re.escape(separator)
    field_pattern = f"({_QUOTED_FIELD}|[^{sep_pattern}]*+){sep_pattern}"
    raw_fields = regexp_extract_all(concat(line, lit(separator)), lit(field_pattern), 1)
    unquoted = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, sep_pattern, -1))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('\\"'), lit('"'))).otherwise(field)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return ltrim(line) == ""
