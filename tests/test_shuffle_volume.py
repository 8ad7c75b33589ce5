"""Tests that rating pairs and neighbour lists are aggregated without shuffling each one."""

import random

import pytest

from shelfwise.operators import (
    joins,
    readers,
    requests,
    shelves,
    similarity,
    sweep,
)
from shelfwise.operators.pairs import PairAggregator, to_entries
from shelfwise.operators.ratings import ANY_AGE, Settings
from shelfwise.plans.quality import user_pair_load
from shelfwise.sources.storage import materialize
from tests.support import (
    to_multiset,
    create_df,
    session_settings,
    get_shuffle_write_bytes,
)
from tests.test_similarity import (
    create_likes_df,
    generate_ratings_by_user,
    compute_reference_pair_sums,
)

ISBNS = [f"{i * 7919:010}" for i in range(600)]
NUM_PAIRS = 600 * 599 // 2
ALL_PAIRS_SETTINGS = Settings(age_range=ANY_AGE.age_range, min_pairs=1)


@pytest.fixture
def two_full_shelves(spark):
    return create_df(
        spark,
        "book_ratings",
        [(user_id, isbn, 8) for user_id in "ab" for isbn in ISBNS],
    )


def test_scoring_all_pairs_shuffles_less_than_a_byte_per_pair(spark, two_full_shelves):
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        similarity.score_all_pairs(two_full_shelves, None, ALL_PAIRS_SETTINGS).count()
        == NUM_PAIRS
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < NUM_PAIRS


@pytest.mark.parametrize(
    "limit, min_pairs", [("POPULAR_FROM", 1), ("POPULAR_FROM", 6), ("MAX_SHELF", 6)]
)
def test_pair_sums_match_reference_with_skewed_books_and_users(
    spark, monkeypatch, limit, min_pairs
):
    monkeypatch.setattr(shelves, limit, 8)
    rng = random.Random(7)
    isbns = ["", "é", "\U0001f4da", "\uffee", *map(str, range(40))]
    rows = [
        (str(user_id), rng.choice(isbns), rng.randint(1, 10))
        for user_id, num_ratings in enumerate([90, 60, *[30] * 6, *[5] * 30])
        for _ in range(num_ratings)
    ]
    expected = [
        pair for pair in compute_reference_pair_sums(rows) if pair[2] >= min_pairs
    ]
    entries_df = materialize(
        to_entries(create_df(spark, "book_ratings", rows)), "entries"
    )
    assert to_multiset(PairAggregator(min_pairs).sums(entries_df)) == to_multiset(
        expected
    )


def test_unrequested_stored_pairs_are_not_shuffled(spark):
    constant_exprs = ["2 AS age_range", "1D AS similarity", "10L AS pairs_num"]
    scored_df = spark.range(NUM_PAIRS).selectExpr(
        "string(id) AS seed_isbn", *constant_exprs
    )
    requests_df = requests.parse_requests(
        create_df(spark, "book_requests", [(1, ["7"]), (2, ["8", "1", "11"])])
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert requests.filter_requested(scored_df, requests_df).collect() == [
            ("7", 2, 1.0, 10)
        ]
    assert get_shuffle_write_bytes(spark) - bytes_before < NUM_PAIRS


@pytest.fixture
def task_counts(monkeypatch):
    """Record the task count of each repartition by key, with a limit of 50 rows per task."""
    counts, original_spread = [], joins.spread

    def spy_on_spread(df, num_rows, *keys):
        counts.append(joins.estimate_task_count(df, num_rows))
        return original_spread(df, num_rows, *keys)

    monkeypatch.setattr(joins, "MAX_TASK_ROWS", 50)
    monkeypatch.setattr(joins, "spread", spy_on_spread)
    return counts


def test_threshold_sweep_does_not_shuffle_pairs_rated_by_multiple_users(
    spark, two_full_shelves
):
    unpaired_ratings_df = spark.range(3000).selectExpr("string(id)", "'alone'", "8")
    entries_df = materialize(
        to_entries(two_full_shelves.union(unpaired_ratings_df)), "entries"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert sweep.threshold_sweep(entries_df, [0.99], [2]).collect() == [
        (0.99, 2, NUM_PAIRS, len(ISBNS))
    ]
    assert get_shuffle_write_bytes(spark) - bytes_before < 4 * NUM_PAIRS


def test_links_by_age_range_shuffle_less_than_a_byte_per_pair(spark, two_full_shelves):
    users_df = create_df(spark, "book_users", [("a", None, "30")])
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        similarity.find_links_by_age_range(
            two_full_shelves, users_df, ALL_PAIRS_SETTINGS
        ).count()
        == 2 * NUM_PAIRS
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 2 * NUM_PAIRS


def test_scoring_author_pairs_shuffles_less_than_a_byte_per_pair(
    spark, two_full_shelves
):
    books_df = create_df(
        spark, "books", [(isbn, "", isbn, 2000, "", "", "", "") for isbn in ISBNS]
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        similarity.score_author_pairs(
            two_full_shelves, books_df, ALL_PAIRS_SETTINGS
        ).count()
        == NUM_PAIRS
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < NUM_PAIRS


def test_user_pair_load_bounds_rows_per_task(spark, tmp_path, task_counts):
    rows = [(str(user_id), isbn, 8) for user_id in range(200) for isbn in ISBNS[:3]]
    create_df(spark, "book_ratings", rows).write.parquet(
        str(tmp_path / "book_ratings.parquet")
    )
    assert [row.n_pairs for row in user_pair_load(spark, str(tmp_path)).collect()] == [
        3
    ] * 200
    assert task_counts == [len(rows) / 50]


def test_prefix_index_shuffles_less_when_each_user_fits_in_one_task(spark, monkeypatch):
    likes_df = materialize(create_likes_df(spark, generate_ratings_by_user(1)), "likes")

    def build_index_and_measure_shuffle():
        bytes_before = get_shuffle_write_bytes(spark)
        return (
            to_multiset(readers.build_prefix_index(likes_df, 0.1, 5)),
            get_shuffle_write_bytes(spark) - bytes_before,
        )

    unsplit_index, unsplit_bytes = build_index_and_measure_shuffle()
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", 50)
    split_index, split_bytes = build_index_and_measure_shuffle()
    assert unsplit_index == split_index and unsplit_bytes < 0.9 * split_bytes
