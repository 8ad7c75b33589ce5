"""Test that streaming jobs handle restarts, replayed batches and late-arriving updates."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from shelfwise.ml.features import filter_complete_listings
from shelfwise.operators import similarity
from shelfwise.operators.ratings import Settings
from shelfwise.plans import feeds_sql
from shelfwise.sources.storage import Folder
from shelfwise.sources.tables import read_table
from shelfwise.streaming.merges import ListingMerge, RatingMerge
from shelfwise.streaming.sales import GenreRegions
from tests.support import to_multiset, create_df

FINAL_RESULT_SQL = {
    "rating-merge": feeds_sql.MERGE_RATING_FEED,
    "listing-merge": feeds_sql.MERGE_SALES_FEED,
    "year-leaders": feeds_sql.STREAM_YEAR_LEADERS,
    "genre-regions": feeds_sql.STREAM_GENRE_BEST_REGION,
    "daily-ratings": feeds_sql.STREAM_DAILY_BOOK_RATINGS,
    "cohort-routing": feeds_sql.STREAM_COHORT_RATINGS,
    "similarity-stream": feeds_sql.STREAM_ITEM_SIMILARITY,
    "similarity-refresh": feeds_sql.SIMILARITY_INCREMENTAL_REFRESH,
}


def make_timestamp(hour):
    return datetime(2024, 3, 4) + timedelta(hours=hour)


def test_out_of_order_event_does_not_restore_deleted_rating(spark, folder):
    ratings = create_df(
        spark, "book_ratings", [("u", "a", 3), ("u", "a", 4), (None, "a", 5)] * 2
    )
    delete_events = create_df(
        spark,
        "rating_feed",
        [(1, "u", "a", 0, True, make_timestamp(5), make_timestamp(5))],
    )
    late_rows = [
        (2, "u", "a", 9, False, make_timestamp(1), make_timestamp(9)),
        (3, "u", "b", None, False, make_timestamp(1), make_timestamp(9)),
    ]
    job = RatingMerge(folder, ratings)
    for batch_id, events in [
        (0, delete_events),
        (1, create_df(spark, "rating_feed", late_rows)),
        (0, delete_events),
    ]:
        job.apply(events, batch_id)
    expected = to_multiset(
        [(None, "a", 5, None), (None, "a", 5, None), ("u", "b", None, 3)]
    )
    assert to_multiset(job.publish()) == expected
    assert to_multiset(job.publish()) == expected
    assert job.journal.read("events").count() == 3


def test_updated_listings_move_between_genres(spark, folder):
    def make_listing(rank, genre, na_sales):
        return (rank, "Title", "P", "2000", genre, "Pub", na_sales, 0.1, None, None)

    sales = create_df(
        spark, "game_sales", [make_listing(1, "Old", 5.0), make_listing(2, "New", 0.3)]
    )
    batches = [
        [(10, *make_listing(1, "New", None), make_timestamp(5), make_timestamp(5))],
        [
            (11, *make_listing(1, "Stale", 9.0), make_timestamp(1), make_timestamp(6)),
            (12, *make_listing(2, "New", None), make_timestamp(6), make_timestamp(6)),
        ],
    ]
    expected_by_batch = [
        [("New", 2, 0.3, 0.2, None, None, 0.3, "Na")],
        [("New", 2, None, 0.2, None, None, 0.2, "EU")],
    ]
    genre_job = GenreRegions(folder / "genres", sales)
    merge_job = ListingMerge(folder / "merged", sales)
    for batch_id, updates in enumerate(batches):
        for job in (genre_job, merge_job):
            job.apply(create_df(spark, "game_sales_feed", updates), batch_id)
        assert to_multiset(genre_job.result()) == to_multiset(
            expected_by_batch[batch_id]
        )
    assert dict(merge_job.result().select("sales_rank", "update_id").collect()) == {
        1: 10,
        2: 12,
    }
