"""Tests for common line removal, using hand-written examples."""

from shelfwise.llm.lines import drop_common_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, session_settings


def test_drops_lines_that_reach_document_frequency_threshold(spark):
    texts = [
        "Sign Up\nmine\n\nÉTÉ\nsign up",
        " \tSIGN UP\r\ntwice\ntwice\ntwice\n\nété",
        "sign up\x0b",
        "\ntwice\nété\nsign up\n",
    ]
    cleaned_df = drop_common_lines(create_documents_df(spark, texts), min_documents=3)
    assert sorted(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    ) == [
        (0, "mine\n\nÉTÉ", 5, 2),
        (1, "twice\ntwice\ntwice\n\nété", 6, 1),
        (2, "", 1, 1),
        (3, texts[3], 5, 0),
    ]
    assert "Python" not in get_physical_plan(cleaned_df)


def test_keeps_lines_shorter_than_min_chars(spark):
    cleaned_df = drop_common_lines(
        create_documents_df(spark, ["éé\nabc"] * 2), min_documents=2, min_chars=3
    )
    assert [row.text for row in cleaned_df.collect()] == ["éé"] * 2


def test_preserves_edge_case_texts_and_extra_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    cleaned_df = drop_common_lines(
        docs.selectExpr("*", "'stale' AS N_Lines"), min_documents=2
    )
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    for row in cleaned_df.collect():
        assert (row.text, row.n_dropped) == (EDGE_CASE_TEXTS[row.doc_id] or "", 0)
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
    assert drop_common_lines(docs.limit(0)).collect() == []


def test_handles_null_ids_and_duplicate_rows(spark):
    long_text = "\n".join(f"all\nown {i}" for i in range(30_000))
    rows = [(None, "all\na"), (None, "b\nall"), (2, long_text)] + [(1, "all\nc")] * 4
    cleaned_df = drop_common_lines(
        create_df(spark, "doc_id long, text string", rows), 4, counts=False
    )
    expected = [(None, "a"), (None, "b"), (2, long_text.replace("all\n", ""))] + [
        (1, "c")
    ] * 4
    assert to_multiset(cleaned_df) == to_multiset(expected)


def test_heavily_duplicated_row_triggers_skew_join(spark):
    rows = [(doc_id, f"own {doc_id}\nall") for doc_id in range(40)] + [
        (None, "again\nall")
    ] * 20_000
    docs = create_df(spark, "doc_id long, text string", rows)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    with session_settings(spark, skew_join_conf):
        cleaned_df = drop_common_lines(docs)
        assert sum(row.text == "again" for row in cleaned_df.collect()) == 20_000
        assert (
            get_physical_plan(cleaned_df)
            .partition("SortMergeJoin")[2]
            .startswith("(skew=true)")
        )
