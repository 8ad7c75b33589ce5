"""Tests that building and traversing the book similarity graph keeps shuffle volume low."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwise.operators import graph, shelves, similarity
from shelfwise.operators.pairs import PairAggregator, to_entries
from shelfwise.operators.ratings import ANY_AGE
from shelfwise.sources.storage import materialize
from tests.support import (
    to_multiset,
    create_df,
    session_settings,
    get_shuffle_write_bytes,
)


@pytest.fixture(scope="module")
def keen_entries(spark):
    """Return materialized entries for users with about 30 books each, sorted by user ID."""
    ratings_df = spark.range(30_000, numPartitions=2).selectExpr(
        "string(id div 30) AS user_id",
        "string(pmod(xxhash64(id, 1), 2000)) AS isbn",
        "4 + pmod(xxhash64(id, 2), 7) AS book_rating",
    )
    return materialize(
        to_entries(ratings_df).coalesce(1).sortWithinPartitions("user_id"), "entries"
    )


def test_entries_are_shuffled_with_encoded_ratings(spark, keen_entries, monkeypatch):
    monkeypatch.setattr(shelves, "PAIRS_PER_BUCKET", 60_000)
    user_shelves = shelves.Shelves.of(keen_entries)
    bytes_before = get_shuffle_write_bytes(spark)
    (num_pairs,) = (
        PairAggregator().shelf_sums(user_shelves).agg(F.sum("pairs_num")).first()
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 19 * user_shelves.size
    assert (
        2 * num_pairs
        == 1000 * 30**2 - keen_entries.agg(F.sum(F.pow("n", 2))).first()[0]
    )


def test_shelf_statistics_do_not_shuffle_a_row_per_user(spark):
    entries_df = spark.range(600_000, numPartitions=2).selectExpr(
        "if(id < 2000, 'avid', string(id div 5)) AS user_id",
        "string(id % 2000) AS isbn",
        *(f"1L AS {moment}" for moment in shelves.MOMENTS),
    )
    bytes_before = get_shuffle_write_bytes(spark)
    user_shelves = shelves.Shelves.of(entries_df)
    assert get_shuffle_write_bytes(spark) - bytes_before < user_shelves.size / 2
    assert user_shelves.size == 600_000
    assert user_shelves.longest == pytest.approx(2000, rel=0.1)
    assert user_shelves.pairs == pytest.approx((2000**2 + 5 * 598_000) / 2, rel=0.1)


def test_candidate_links_include_only_the_sums_needed_for_cosine_similarity(
    spark, monkeypatch
):
    captured_columns = []
    original_settle = PairAggregator.settle
    monkeypatch.setattr(
        PairAggregator,
        "settle",
        lambda *args: captured_columns.extend(args[1].columns)
        or original_settle(*args),
    )
    ratings_df = create_df(
        spark,
        "book_ratings",
        [(str(user_id), isbn, 8) for user_id in range(10) for isbn in "ab"],
    )
    assert similarity.find_links(ratings_df, None, ANY_AGE).collect() == [
        ("a", "b", 1.0, 10)
    ]
    assert captured_columns == [
        "isbn1",
        "isbn2",
        "pairs_num",
        "sum_xx",
        "sum_yy",
        "sum_xy",
    ]


def test_shortest_path_search_shuffles_only_edges_leaving_the_frontier(spark):
    unreachable_edges_df = spark.range(50_000, numPartitions=2).selectExpr(
        "'x' || id isbn1", "'y' || id isbn2"
    )
    edges_df = unreachable_edges_df.union(
        create_df(spark, "isbn1 string, isbn2 string", ["ab", "bc"])
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        paths = to_multiset(graph.find_shortest_paths(edges_df, "a"))
    assert get_shuffle_write_bytes(spark) - bytes_before < unreachable_edges_df.count()
    assert paths == to_multiset([("a", 0, None), ("b", 1, "a"), ("c", 2, "b")])


def test_selecting_deferred_entries_shuffles_few_bytes_per_entry(spark, keen_entries):
    candidates_df = keen_entries.withColumn(
        "activity", col("user_id").cast("long") % 10
    )
    candidates_df = materialize(candidates_df.repartition(2, "user_id"), "offers")
    bytes_before = get_shuffle_write_bytes(spark)
    deferred_entries = to_multiset(
        PairAggregator(min_pairs=20).hold_back(candidates_df)
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 10 * candidates_df.count()
    ranked_pdf = candidates_df.toPandas().sort_values(
        ["activity", "user_id"], ascending=[False, True]
    )
    cumulative_squares = (ranked_pdf.n**2).groupby(ranked_pdf.isbn).cumsum()
    assert deferred_entries == to_multiset(
        ranked_pdf[cumulative_squares <= 15].itertuples(index=False)
    )
