"""Test file reading, ingestion and result storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shelfwise.errors import MissingColumnsError
from shelfwise.sources import storage
from shelfwise.sources.delimited import read_delimited, read_lines
from shelfwise.sources.tables import SCHEMAS, conform_to_schema, read_table
from tests.support import to_multiset, create_df, session_settings


def create_csv_lines_df(spark, **files):
    rows = [
        (file_name, line_no, "ratings", text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return create_df(spark, "csv_lines", rows)


def test_schema_matches_columns_by_name_and_preserves_leading_zeros(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text('Book_Rating;extra;ISBN;user_id\n7;"a;b";0012;5\n')
    assert to_multiset(read_delimited(spark, str(path), ";")) == to_multiset(
        [(7, "a;b", 12, 5)]
    )
    typed_df = read_delimited(spark, str(path), ";", SCHEMAS["book_ratings"])
    assert typed_df.schema == SCHEMAS["book_ratings"]
    assert to_multiset(typed_df) == to_multiset([("5", "0012", 7)])


def test_error_lists_all_missing_columns(spark, tmp_path):
    incomplete_df = create_df(spark, "isbn string", [("1",)])
    with pytest.raises(MissingColumnsError, match="user_id, book_rating"):
        conform_to_schema(incomplete_df, SCHEMAS["book_ratings"])
    incomplete_df.write.parquet(str(tmp_path / "books.parquet"))
    with pytest.raises(
        MissingColumnsError, match="books lacks required columns: book_title"
    ):
        read_table(spark, str(tmp_path), "books")


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no % 97 == 0 else f"línea {line_no}" for line_no in range(1, 5001)
    ]
    (tmp_path / "long.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "short.csv").write_text("only\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        rows = read_lines(spark, str(tmp_path), "ratings").collect()
    actual = sorted(
        (Path(row.file_name).name, row.line_no, row.line_text) for row in rows
    )
    expected = [
        ("long.csv", line_no, text) for line_no, text in enumerate(lines, start=1)
    ]
    assert actual == [*expected, ("short.csv", 1, "only")]


def test_write_does_not_overwrite_existing_output(spark, folder):
    folder.write(spark.range(3))
    with pytest.raises(AnalysisException, match="already exists"):
        folder.write(spark.range(5))
    assert folder.read().count() == 3


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = storage.scratch_folder(spark, "test")
    with storage.scratch_scope():
        scoped_folder = storage.scratch_folder(spark, "test")
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_loop_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = storage.LoopCheckpoint("test")
    first_df = checkpoint.store(spark.range(3))
    (first_file, *_), second_df = first_df.inputFiles(), checkpoint.store(
        first_df.union(first_df)
    )
    assert second_df.count() == 6 and not storage.Folder(spark, first_file).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
