"""Shared test helpers for creating a local session, building tables and comparing with DuckDB."""

import os
import time
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.session import session_builder
from shelfwise.sources.tables import SCHEMAS

# Test data is tiny, so JVM startup, compilation and memory allocation dominate the runtime.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
)


def create_local_session(**settings: str) -> SparkSession:
    """Create a local SparkSession tuned for small tables."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    spark = (
        session_builder("tests")
        .master("local[*]")
        .config(map=defaults | settings)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(name: str) -> str:
    """The folder of one of the sample data sets. Without them the test is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data sets")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is an input table name or a DDL string."""
    struct_type = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_create_arrow_table(struct_type, rows), struct_type)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir``, empty unless rows are given, and return its path."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def to_multiset(result: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order; compare floats with rtol=1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the result of the DuckDB query on the same tables."""
    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql))


def read_parquet_rows(table_dir: Path) -> list[dict]:
    """Read the rows of a Parquet table in part-file order."""
    return [
        row
        for part in sorted(table_dir.glob("part-*"))
        for row in pq.read_table(part).to_pylist()
    ]


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of a text report in part-file order."""
    return "".join(
        part.read_text("utf-8") for part in sorted(report_dir.glob("part-*"))
    ).splitlines()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty(60_000)
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def leaving_shuffles_below(spark: SparkSession, limit: int) -> Iterator[None]:
    """Assert that the block leaves fewer than ``limit`` bytes of new shuffle files on disk."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in disk_block_manager.localDirsString():
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    yield
    deadline = time.monotonic() + 10
    while (
        sum(
            size
            for file, size in get_shuffle_file_sizes().items()
            if file not in existing_files
        )
        >= limit
    ):
        assert time.monotonic() < deadline, "shuffle files were left behind"
        time.sleep(0.1)
