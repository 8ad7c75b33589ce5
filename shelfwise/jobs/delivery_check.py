"""Delivery validation job: check that all four datasets have files that match their schemas.

Writes a ``report`` table with one row per dataset and required column.
"""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfwise.errors import MissingDatasetError
from shelfwise.sources import delivery
from shelfwise.sources.storage import Folder, output_folder


def check_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    required_datasets: Collection[str] = (),
) -> DataFrame:
    """Validate the files in the ``sales``, ``ratings``, ``books`` and ``users`` subfolders.

    A column's ``status`` is, in order of precedence, ``no_files``, ``missing_column`` (absent from
    at least one file), ``wrong_type`` (contains malformed numbers) or ``ok``. After writing the
    report, raises ``MissingDatasetError`` if any of ``required_datasets`` has no files.
    """
    folder = Folder(spark, input_dir)
    file_counts = delivery.count_files(folder)
    expected_columns = [
        {"dataset": dataset, "column_name": name, "n_files": file_counts[dataset]}
        for dataset, layout in delivery.LAYOUTS.items()
        for name in layout.names
    ]
    lines = delivery.read_datasets(
        folder, [name for name in file_counts if file_counts[name]]
    )
    report = (
        spark.createDataFrame(pa.Table.from_pylist(expected_columns))
        .join(delivery.profile_columns(lines), ["dataset", "column_name"], "left")
        .fillna(0)
        .fillna({"inferred_type": "string"})
        .withColumn("files_lacking", col("n_files") - col("files_having"))
    )
    status = (
        when(col("n_files") == 0, "no_files")
        .when(col("files_lacking") > 0, "missing_column")
        .when(col("n_malformed") > 0, "wrong_type")
        .otherwise("ok")
    )
    count_cols = ["n_files", "files_lacking", "n_values", "n_malformed"]
    report = report.select(
        "dataset",
        "column_name",
        *count_cols,
        "inferred_type",
        "zeros_lost",
        status.alias("status"),
    )
    report = (output_folder(spark, output_dir) / "report").write(report)
    if missing := [
        dataset for dataset in required_datasets if not file_counts.get(dataset)
    ]:
        raise MissingDatasetError(input_dir, missing)
    return report
