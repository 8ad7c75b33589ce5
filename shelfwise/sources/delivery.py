"""Validate and load a delivery of delimited files.

A delivery is a table of lines: ``file_name, line_no, dataset, line_text``. Each file has its own
header, so columns are resolved by name per file. The headers are joined to the lines, which are
then parsed in parallel; no file is ever collected into a single task.
"""

import logging
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from shelfwise.errors import MissingDatasetError
from shelfwise.functions.delimited import empty_to_null, is_blank, split_fields
from shelfwise.functions.numbers import parse_number
from shelfwise.operators.joins import lookup
from shelfwise.sources.delimited import list_files, read_lines
from shelfwise.sources.journal import Journal
from shelfwise.sources.storage import Folder, materialize
from shelfwise.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

# Maximum number of rejected files to log; the ``files`` table lists them all.
MAX_LOGGED_FILES = 20

# Candidate types for schema inference, narrowest first. The fallback is string.
NUMBER_TYPES = ("int", "bigint", "double")


@dataclass(frozen=True)
class FileLayout:
    """File format of a dataset. The n-th header name maps to the n-th column of the schema."""

    dataset: str
    separator: str
    schema: StructType
    header: str

    @property
    def names(self) -> list[str]:
        """The required header names."""
        return self.header.split(self.separator)


# The four file layouts, with their separators and required header names.
SALES = FileLayout(
    "sales",
    ",",
    SCHEMAS["game_sales"],
    "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales",
)
RATINGS = FileLayout("ratings", ";", SCHEMAS["book_ratings"], "UserID;ISBN;BookRating")
BOOKS = FileLayout(
    "books",
    ";",
    SCHEMAS["books"],
    "ISBN;BookTitle;BookAuthor;YearOfPublication;Publisher;ImageURLS;ImageURLM;ImageURLL",
)
USERS = FileLayout("users", ";", SCHEMAS["book_users"], "UserID;Location;Age")
LAYOUTS = {layout.dataset: layout for layout in (SALES, RATINGS, BOOKS, USERS)}


def read_dataset_lines(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Read the lines of one dataset from the first of these sources that exists.

    1. ``<path>/csv_lines.parquet``, a table of lines;
    2. the files in ``<path>/<dataset>``;
    3. the file, folder or glob ``path`` itself, unless it contains another dataset's folder.

    Raises :class:`MissingDatasetError` if no files are found.
    """
    folder = Folder(spark, path)
    if (folder / "csv_lines.parquet").exists():
        return read_table(spark, path, "csv_lines").filter(
            col("dataset") == layout.dataset
        )
    source = folder / layout.dataset if is_delivery_folder(folder) else folder
    if not list_files(source):
        raise MissingDatasetError(path, [layout.dataset])
    return read_lines(spark, source.path, layout.dataset)


def is_delivery_folder(folder: Folder) -> bool:
    """Return whether the folder contains a dataset subfolder or ``csv_lines.parquet``."""
    return any((folder / name).exists() for name in ("csv_lines.parquet", *LAYOUTS))


def count_files(folder: Folder) -> dict[str, int]:
    """Count the files in each dataset's subfolder."""
    return {dataset: len(list_files(folder / dataset)) for dataset in LAYOUTS}


def read_datasets(folder: Folder, datasets: Iterable[str]) -> DataFrame:
    """Read and union the lines of all files in the given datasets' subfolders."""
    dfs = (
        read_lines(folder.spark, (folder / dataset).path, dataset)
        for dataset in datasets
    )
    empty_df = folder.spark.range(0).select(
        *(
            lit(None).cast(field.dataType).alias(field.name)
            for field in SCHEMAS["csv_lines"]
        )
    )
    return reduce(DataFrame.unionByName, dfs, empty_df)


def read_all_dataset_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all available datasets from ``csv_lines.parquet`` or their subfolders."""
    folder = Folder(spark, path)
    if (folder / "csv_lines.parquet").exists():
        return read_table(spark, path, "csv_lines")
    if datasets := [
        dataset for dataset, num_files in count_files(folder).items() if num_files
    ]:
        return read_datasets(folder, datasets)
    raise MissingDatasetError(path, LAYOUTS)


def find_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-blank line (``header``) and its line number (``skip_to``)."""
    non_blank_line_no = when(~is_blank(col("line_text")), col("line_no"))
    return lines_df.groupBy("file_name", "dataset").agg(
        min_by("line_text", non_blank_line_no).alias("header"),
        F.min(non_blank_line_no).alias("skip_to"),
        F.max("line_no").alias("last_line"),
    )


def _get_data_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    non_blank_df = lines_df.filter(~is_blank(col("line_text")))
    return lookup(non_blank_df, files_df.drop("dataset"), ["file_name"]).filter(
        "line_no > skip_to"
    )


def _array_join_or_null(names: Column) -> Column:
    return empty_to_null(array_join(names, ","))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def resolve_headers(headers_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the required column positions and missing columns for each file in the dataset."""
    header = split_fields(_ascii_lower(coalesce("header", lit(""))), layout.separator)
    required = lit(layout.names)
    positions = transform(
        required,
        lambda name: (array_position("names", _ascii_lower(name)) - 1).cast("int"),
    )
    missing = F.filter(required, lambda _, i: col("positions")[i] < 0)
    return (
        headers_df.filter(col("dataset") == layout.dataset)
        .withColumn("names", header)
        .withColumns({"width": size("names"), "positions": positions})
        .withColumn("missing_columns", _array_join_or_null(missing))
        .drop("header", "names")
    )


def parse_lines(
    lines_df: DataFrame, files_df: DataFrame, layout: FileLayout
) -> DataFrame:
    """Parse the data lines of the given files, using the metadata from :func:`resolve_headers`.

    Each line gets the typed columns, ``ragged`` (its field count differs from the header's) and
    ``reason``, which is null unless the line is rejected.
    """
    raw_columns = {}
    typed_columns = []
    malformed_names = []
    for i, (name, field) in enumerate(zip(layout.names, layout.schema)):
        raw_columns[f"text{i}"] = empty_to_null(get("fields", get("positions", i)))
        text = col(f"text{i}")
        type_name = field.dataType.simpleString()
        if type_name == "string":
            typed_columns.append(text.alias(field.name))
        else:
            typed_columns.append(parse_number(text, type_name).alias(field.name))
            malformed_names.append(when(text.isNotNull() & isnull(field.name), name))
    reason = coalesce(
        concat(lit("file lacks "), "missing_columns"),
        concat(lit("bad number in "), _array_join_or_null(array(*malformed_names))),
    )
    is_ragged = size("fields") != col("width")
    return (
        _get_data_lines(lines_df.filter(col("dataset") == layout.dataset), files_df)
        .withColumn("fields", split_fields(col("line_text"), layout.separator))
        .withColumns({**raw_columns, "ragged": is_ragged})
        .select("*", *typed_columns)
        .withColumn("reason", reason)
        .select(
            "file_name",
            "line_no",
            "line_text",
            *layout.schema.names,
            "ragged",
            "reason",
        )
    )


def load(lines_df: DataFrame, layout: FileLayout, folder: Folder) -> DataFrame:
    """Incrementally load a dataset into the journal at ``folder`` and return all loaded rows.

    Writes three tables: ``rows`` (typed records), ``rejected`` (the only records with ``reason``
    and ``line_text`` set) and ``files`` (processed files and their missing columns). A rerun loads
    only new files and lines appended to known files, so no line is loaded twice.
    """
    journal = Journal(folder)
    columns = ["file_name", "line_no", *layout.schema.names]
    processed_df = journal.find("files")
    files_df = _find_pending_files(
        resolve_headers(find_headers(lines_df), layout), processed_df
    )
    if processed_df is None or not files_df.isEmpty():
        with journal.commit(journal.next_batch_id()) as batch:
            files_df = batch.add("files", files_df)
            _log_rejected_files(files_df)
            is_rejected = isnotnull("reason")
            routed_df = parse_lines(lines_df, files_df, layout).select(
                *columns,
                "reason",
                when(is_rejected, col("line_text")).alias("line_text"),
                when(is_rejected, "rejected").otherwise("rows").alias("table"),
            )
            batch.distribute(routed_df, "table", ["rows", "rejected"])
    return journal.read("rows").select(*columns)


def get_journal_version(folder: Folder) -> int:
    """Return a version that increases whenever :func:`load` writes to the journal at ``folder``."""
    return Journal(folder).next_batch_id()


def _find_pending_files(
    files_df: DataFrame, processed_df: DataFrame | None
) -> DataFrame:
    """Return new or appended files, with ``skip_to`` advanced past the lines already loaded."""
    if processed_df is None:
        return files_df
    # A rejected file is treated as new once its header has been fixed.
    join_keys = ["file_name", "missing_columns"]
    offsets_df = processed_df.groupBy(*join_keys).agg(
        F.max("last_line").alias("loaded_to")
    )
    return (
        lookup(files_df, offsets_df, join_keys, "left")
        .filter("loaded_to IS NULL OR loaded_to < last_line")
        .withColumn("skip_to", greatest("skip_to", "loaded_to"))
        .drop("loaded_to")
    )


def _log_rejected_files(files_df: DataFrame) -> None:
    rejected_df = (
        files_df.select("file_name", "missing_columns").dropna().orderBy("file_name")
    )
    for file_name, missing in rejected_df.take(MAX_LOGGED_FILES):
        log.warning("%s is not loaded: it lacks %s", file_name, missing)


def build_load_report(lines_df: DataFrame) -> DataFrame:
    """Report missing columns and loaded and rejected line counts per file of the known datasets."""
    headers_df = materialize(find_headers(lines_df), "headers")
    reports = [
        _build_dataset_report(lines_df, headers_df, layout)
        for layout in LAYOUTS.values()
    ]
    return reduce(DataFrame.unionByName, reports)


def _build_dataset_report(
    lines_df: DataFrame, headers_df: DataFrame, layout: FileLayout
) -> DataFrame:
    files_df = resolve_headers(headers_df, layout)
    aggregations = {
        "data_lines": count("*"),
        "ragged_lines": count_if("ragged"),
        "rejected_lines": count("reason"),
        "loaded_lines": count("*") - count("reason"),
    }
    counts_df = (
        parse_lines(lines_df, files_df, layout)
        .groupBy("file_name")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    metadata_df = files_df.select("file_name", "dataset", "missing_columns")
    return metadata_df.join(counts_df, "file_name", "left").fillna(
        0, list(aggregations)
    )


def _explode_fields(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    comma_fields = split_fields(col(input_col), SALES.separator)
    semicolon_fields = split_fields(col(input_col), RATINGS.separator)
    fields = when(col("dataset") == SALES.dataset, comma_fields).otherwise(
        semicolon_fields
    )
    return df.select(
        "file_name", "dataset", posexplode(fields).alias("position", output_col)
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each file and header field.

    ``zeros_lost`` counts the values that would lose leading zeros when cast to that type, which is
    how schema inference corrupts ISBNs.
    """
    files_df = materialize(find_headers(lines_df), "headers")
    columns_df = _explode_fields(files_df, "header", "column_name")
    stats_df = columns_df.join(
        _compute_field_stats(lines_df, files_df), ["file_name", "position"], "left"
    )
    inferred_type, zeros_lost = _type_inference_columns()
    return stats_df.fillna(0).select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        inferred_type,
        "n_values",
        zeros_lost,
    )


def profile_columns(lines_df: DataFrame) -> DataFrame:
    """Profile each required column like :func:`infer_schemas`, across all files of its dataset.

    ``files_having`` counts the files whose header contains the column, and ``n_malformed`` the
    values that fail to parse as its declared type. Columns missing from every file are omitted.
    """
    files_df = materialize(find_headers(lines_df), "headers")
    required_column_cases = [
        when(
            (col("dataset") == dataset) & (col("folded") == name.lower()),
            lit([name, field.dataType.simpleString()]),
        )
        for dataset, layout in LAYOUTS.items()
        for name, field in zip(layout.names, layout.schema)
    ]
    columns_df = (
        _explode_fields(files_df, "header", "written")
        .withColumn("folded", _ascii_lower(col("written")))
        .withColumn("required", coalesce(*required_column_cases))
        .selectExpr("*", "required[0] AS column_name", "required[1] AS type")
        .dropna(subset="column_name")
    )
    stats_df = _compute_field_stats(lines_df, files_df)
    totals = [F.sum(name).alias(name) for name in stats_df.columns[2:]]
    aggregated_df = (
        columns_df.join(stats_df, ["file_name", "position"], "left")
        .groupBy("dataset", "column_name", "type")
        .agg(count_distinct("file_name").alias("files_having"), *totals)
    )
    error_counts = [
        when(col("type") == dtype, col(f"not_{dtype}")) for dtype in NUMBER_TYPES
    ]
    n_malformed = coalesce(*error_counts, lit(0)).alias("n_malformed")
    return aggregated_df.fillna(0).select(
        "dataset",
        "column_name",
        "files_having",
        "n_values",
        n_malformed,
        *_type_inference_columns(),
    )


def _compute_field_stats(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Count values, zero-padded values and parse failures by type, per file and field position."""
    values_df = _explode_fields(
        _get_data_lines(lines_df, files_df), "line_text", "value"
    ).filter("value != ''")
    value = col("value")
    return values_df.groupBy("file_name", "position").agg(
        count("*").alias("n_values"),
        count_if(value.rlike(r"\A0[0-9]")).alias("padded"),
        *(
            count_if(parse_number(value, dtype).isNull()).alias(f"not_{dtype}")
            for dtype in NUMBER_TYPES
        ),
    )


def _type_inference_columns() -> tuple[Column, Column]:
    """Derive ``inferred_type`` and ``zeros_lost`` from :func:`_compute_field_stats` output."""
    candidate_types = [when(col(f"not_{dtype}") == 0, dtype) for dtype in NUMBER_TYPES]
    numeric_type = when(col("n_values") > 0, coalesce(*candidate_types))
    return (
        coalesce(numeric_type, lit("string")).alias("inferred_type"),
        when(numeric_type.isNotNull(), col("padded")).otherwise(0).alias("zeros_lost"),
    )
