"""Aggregation helpers shared by several operators."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfwise.operators.joins import lookup


def sum_measures(df: DataFrame, measures: Collection[str]) -> DataFrame:
    """Sum the given measures, grouping by all other columns."""
    group_cols = [name for name in df.columns if name not in measures]
    sums = [F.sum(name).alias(name) for name in df.columns if name in measures]
    return df.groupBy(*group_cols).agg(*sums)


def with_group_size(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add the row count of each row's group, without requiring a group to fit in one task."""
    return lookup(
        df, df.groupBy(group_col).agg(count("*").alias(output_col)), [group_col]
    )
