"""Schemas and readers for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfwise.errors import MissingColumnsError

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LISTING_COLUMN_TYPES = {
    "sales_rank": _LONG,
    "game_name": _TEXT,
    "platform": _TEXT,
    "release_year": _TEXT,
    "genre": _TEXT,
    "publisher": _TEXT,
    "na_sales": _DOUBLE,
    "eu_sales": _DOUBLE,
    "jp_sales": _DOUBLE,
    "other_sales": _DOUBLE,
}
_RATING_COLUMN_TYPES = {"user_id": _TEXT, "isbn": _TEXT, "book_rating": _INT}

SCHEMAS = {
    "game_sales": _build_schema(**_LISTING_COLUMN_TYPES),
    "book_ratings": _build_schema(**_RATING_COLUMN_TYPES),
    "books": _build_schema(
        isbn=_TEXT,
        book_title=_TEXT,
        book_author=_TEXT,
        year_of_publication=_INT,
        publisher=_TEXT,
        image_url_s=_TEXT,
        image_url_m=_TEXT,
        image_url_l=_TEXT,
    ),
    "book_users": _build_schema(user_id=_TEXT, user_location=_TEXT, age=_TEXT),
    "csv_lines": _build_schema(
        file_name=_TEXT, line_no=_LONG, dataset=_TEXT, line_text=_TEXT
    ),
    "book_requests": _build_schema(request_id=_LONG, args=ArrayType(_TEXT)),
    "rating_feed": _build_schema(
        event_id=_LONG,
        **_RATING_COLUMN_TYPES,
        withdrawn=BooleanType(),
        rated_at=_TIMESTAMP_NTZ,
        arrived_at=_TIMESTAMP_NTZ,
    ),
    "game_sales_feed": _build_schema(
        update_id=_LONG,
        **_LISTING_COLUMN_TYPES,
        reported_at=_TIMESTAMP_NTZ,
        arrived_at=_TIMESTAMP_NTZ,
    ),
}

LISTING_COLUMNS = tuple(_LISTING_COLUMN_TYPES)
RATING_COLUMNS = tuple(_RATING_COLUMN_TYPES)


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise :class:`MissingColumnsError` if any of the columns is missing (case-insensitive)."""
    existing_columns = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing_columns]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, table: str = "the table"
) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    require_columns(df, schema.names, table)
    if df.schema == schema:
        return df
    return df.select(
        [col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, and conform it to its schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name], name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
