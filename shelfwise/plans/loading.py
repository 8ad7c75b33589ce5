"""Ingestion and validation of delimited files."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import delivery
from shelfwise.sources.storage import output_folder


def _load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    layout: delivery.FileLayout,
) -> DataFrame:
    lines_df = delivery.read_dataset_lines(spark, data_dir, layout)
    return delivery.load(
        lines_df, layout, output_folder(spark, output_dir) / layout.dataset
    )


def load_sales_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales CSV files into a typed table."""
    return _load(spark, data_dir, output_dir, delivery.SALES)


def load_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rating files, preserving leading zeros in ISBNs."""
    return _load(spark, data_dir, output_dir, delivery.RATINGS)


def load_book_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalog files, whose titles may contain quotes and delimiters."""
    return _load(spark, data_dir, output_dir, delivery.BOOKS)


def load_user_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the user files, distinguishing unknown ages from missing values."""
    return _load(spark, data_dir, output_dir, delivery.USERS)


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and rejected lines for each input file without loading it."""
    return delivery.build_load_report(delivery.read_all_dataset_lines(spark, data_dir))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema and count the values that would lose leading zeros when cast."""
    return delivery.infer_schemas(delivery.read_all_dataset_lines(spark, data_dir))
