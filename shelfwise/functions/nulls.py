"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    """Return true if all ``columns`` are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
