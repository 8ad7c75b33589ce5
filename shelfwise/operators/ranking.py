"""Row numbering that avoids processing an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfwise.operators.joins import lookup
from shelfwise.sources.storage import materialize

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    top_rows = df.withColumn(output_col, row_number).filter(col(output_col) <= n)
    return top_rows.withColumn(output_col, col(output_col).cast("long"))


def with_row_number(
    df: DataFrame,
    order_by: Order,
    output_col: str = "place",
    within: Sequence[str] = (),
) -> DataFrame:
    """Number all rows from 1 in the given order, restarting for each ``within`` group.

    A window would sort each group in a single task. This uses a distributed sort instead,
    materializes it to fix the partition boundaries, and offsets each sorted run by the number of
    rows before it.
    """
    sort_keys = [*within, *order_by]
    runs = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_run": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    materialized = materialize(runs, "numbered")
    return (
        number_sorted_runs(materialized, output_col, within)
        if within
        else _number_partitions(materialized, output_col)
    )


def number_sorted_runs(
    runs: DataFrame, output_col: str, within: Sequence[str]
) -> DataFrame:
    """Number each group's rows from 1 across materialized sorted runs.

    ``_run`` orders the runs of a group, and ``_serial`` increments by 1 within a run.
    """
    cumulative_window = Window.partitionBy(*within).orderBy("_run")
    rows_before = F.sum("_size").over(cumulative_window) - col("_size")
    offsets = _compute_run_stats(runs, within).select(
        *within, "_run", (rows_before - col("_first") + 1).alias("_shift")
    )
    return (
        lookup(runs, offsets, [*within, "_run"])
        .withColumn(output_col, col("_serial") + col("_shift"))
        .drop("_run", "_serial", "_shift")
    )


def _number_partitions(runs: DataFrame, output_col: str) -> DataFrame:
    """Number one group like :func:`number_sorted_runs`, using literal offsets to avoid a join."""
    # Collects only one row per sorted partition, regardless of the input size.
    run_stats = {
        run: (size, first_id)
        for run, size, first_id in _compute_run_stats(runs, ()).collect()
    }
    sizes, first_ids = zip(
        *(run_stats.get(run, (0, 0)) for run in range(max(run_stats, default=0) + 1))
    )
    starts = accumulate(sizes, initial=1)
    offsets_sql = ", ".join(
        f"{start - first_id}L" for start, first_id in zip(starts, first_ids)
    )
    row_number = col("_serial") + expr(f"array({offsets_sql})")[col("_run")]
    return runs.withColumn(output_col, row_number).drop("_run", "_serial")


def _compute_run_stats(runs: DataFrame, within: Sequence[str]) -> DataFrame:
    return runs.groupBy(*within, "_run").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
