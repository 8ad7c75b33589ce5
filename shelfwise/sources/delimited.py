"""Read delimited files directly, as typed DataFrames or as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from shelfwise.operators.ranking import number_sorted_runs
from shelfwise.sources.storage import Folder, materialize
from shelfwise.sources.tables import conform_to_schema


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    schema: StructType | None = None,
) -> DataFrame:
    """Read well-formed files that share the same header, using Spark's CSV reader.

    Without a schema the types are inferred, which costs a pass over the data and turns keys such
    as ``0012`` into numbers. A schema avoids both, and is applied by column name, not by position.
    For files with differing headers or malformed lines, see :mod:`shelfwise.sources.delivery`.
    """
    df = spark.read.csv(path, sep=separator, header=True, inferSchema=schema is None)
    return df if schema is None else conform_to_schema(df, schema, path)


def list_files(source: Folder) -> list[str]:
    """List the input files of :func:`read_lines` for a path or glob, including empty files."""
    if not source.glob(""):
        return []
    return source.spark.read.text(source.path, recursiveFileLookup=True).inputFiles()


def read_lines(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a file, folder or glob as ``file_name, line_no, dataset, line_text``.

    Large files are read in parallel splits. Line numbers are consecutive across the splits of
    each file.
    """
    splits_df = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("_run"),
    )
    lines_df = materialize(
        splits_df.withColumn("_serial", monotonically_increasing_id()), "lines"
    )
    return number_sorted_runs(lines_df, "line_no", ["file_name"]).select(
        "file_name", "line_no", lit(dataset).alias("dataset"), "line_text"
    )
