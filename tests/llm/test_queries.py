"""Test the predefined queries against their reference SQL, and the pipeline end to end."""

import random

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from shelfwise.llm import queries, queries_sql
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    create_df,
    get_sample_dir,
    read_parquet_rows,
)

SQL_BY_QUERY = {
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_COMMON_LINES,
    queries.substring_dedup: queries_sql.TEXTS_WITHOUT_REPEATED_PASSAGES,
    queries.warc_round_trip: queries_sql.ARCHIVED_RECORDS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_sample_dir("sf0.01")
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(SQL_BY_QUERY[query]))
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def write_documents(spark, data_dir, rows):
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
            "*", "bigint(len(text)) n_chars"
        )
    )
    docs_df.coalesce(2).write.parquet(str(data_dir / "documents.parquet"))
    return docs_df.columns


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(2)
    unique_texts = [generate_text(rng, 300) for _ in range(60)]
    rows = [
        (i, f"{text}\nSign up", "en", [None, "a", "b"][i % 3])
        for i, text in enumerate(unique_texts)
    ]
    rows += [
        (100, unique_texts[0] + " the", "en", "a"),
        rows[1],
        (None, unique_texts[2], None, None),
    ]
    rows += [
        (200 + i, text, "en", "a")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 50])
    ]
    columns = write_documents(spark, tmp_path, rows)

    encoded = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "stages")
    ).collect()
    *tables, _ = (
        read_parquet_rows(tmp_path / "stages" / name)
        for name, _ in corpus_pipeline.STAGES
    )
    filtered, trimmed, deduplicated, mixed = tables
    assert all(list(table[0]) == columns for table in tables)
    assert len(filtered) == len(trimmed) == 63
    assert sorted(
        (row["doc_id"], row["text"], row["n_chars"]) for row in deduplicated
    ) == [(i, text, len(text)) for i, text in enumerate(unique_texts)]
    source_counts = [
        sum(row["source"] == source for row in mixed) for source in ("a", "b", None)
    ]
    assert source_counts == pytest.approx([37.5, 15, 7.5], abs=0.5)
    assert sorted(row.doc_id for row in encoded) == sorted(
        row["doc_id"] for row in mixed
    )
    assert all(len(row.ids) == 4 * row.n_tokens > 0 for row in encoded)


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
