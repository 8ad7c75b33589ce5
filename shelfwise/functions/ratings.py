"""Helpers for imputing unscored ratings and assigning users to age ranges."""

import random

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    pmod,
    substring_index,
    trim,
    when,
    xxhash64,
)

from shelfwise.functions.numbers import DECIMAL_PATTERN, matches

# A rating of 0 means that the book was read but not scored; explicit scores range from 1 to 10.
UNSCORED = 0
MIN_SCORE = 1
MAX_SCORE = 10

# Age range id -> inclusive (min, max) age. Any other id selects all users.
AGE_RANGES = {1: (1, 20), 2: (21, 40), 3: (41, 200)}
ALL_AGES = 0

# Sentinel for an unknown age. These users are included in every age range.
UNKNOWN_AGE = "NULL"


def is_valid_score(rating: Column) -> Column:
    """Return true for an explicit score, and false for an unscored or out-of-range rating."""
    return rating.between(MIN_SCORE, MAX_SCORE)


def fill_unscored(rating: Column, value: Column | int) -> Column:
    """Replace ratings of 0 with ``value``, preserving nulls."""
    return when(rating == UNSCORED, value).otherwise(rating)


def random_score(seed: int) -> int:
    """Sample a score uniformly from the rating scale. Deterministic for a given seed."""
    return random.Random(seed).randint(MIN_SCORE, MAX_SCORE)


def hashed_score(*keys: str, seed: int) -> Column:
    """Hash the key columns, including nulls, to a uniformly distributed score."""
    hash_inputs = [expr for key in keys for expr in (isnull(key), col(key))]
    bucket = pmod(xxhash64(lit(seed), *hash_inputs), lit(MAX_SCORE - MIN_SCORE + 1))
    return (bucket + MIN_SCORE).cast("int")


def age_in_years(age: Column) -> Column:
    """Parse an age string as whole years; return null if the trimmed value is not numeric."""
    text = trim(age)
    return when(
        matches(text, DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def in_age_range(age: Column, age_range: int) -> Column:
    """Return true if the age is in the given range or equals ``UNKNOWN_AGE``."""
    return (age == UNKNOWN_AGE) | age_in_years(age).between(*AGE_RANGES[age_range])
