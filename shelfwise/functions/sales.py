"""Column expressions for sales totals and the top region. Sales are in millions of units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, rint, when

# Regional sales columns and their labels, in tie-breaking order.
REGIONS = {"na_sales": "Na", "eu_sales": "EU", "jp_sales": "JP", "other_sales": "Other"}

# Categorical columns of a listing, in feature vector order.
ATTRIBUTES = ("platform", "release_year", "genre", "publisher")

MILLION = 1e6


def global_sales() -> Column:
    """Sum a listing's regional sales, rounded to two decimals; null if any region is null."""
    return F.round(expr(" + ".join(REGIONS)), 2)


def to_units(column: str) -> Column:
    """Convert a sales column from millions to whole units.

    Adding integer-valued doubles is exact, so sums do not depend on task completion order and a
    value can later be subtracted without rounding error.
    """
    return rint(col(column) * MILLION)


def to_millions(units: Column) -> Column:
    """Convert units to millions, rounded half up to two decimals."""
    return F.round(units / MILLION, 2)


def sum_sales(column: str) -> Column:
    """Sum a column's non-null sales, rounded to two decimals; null if there are none."""
    return to_millions(F.sum(to_units(column)))


def best_sales() -> Column:
    """Return the maximum of the four regional sales columns."""
    return greatest(*REGIONS)


def best_region(max_sales: Column) -> Column:
    """Return the label of the first region with ``max_sales``, defaulting to the last region."""
    *others, last = REGIONS
    matches = (when(col(region) == max_sales, REGIONS[region]) for region in others)
    return coalesce(*matches, lit(REGIONS[last]))


def calendar_year(release_year: Column) -> Column:
    """Parse the release year as an integer; return null unless it is exactly four digits."""
    return when(release_year.rlike(r"\A[0-9]{4}\z"), release_year.try_cast("int"))
