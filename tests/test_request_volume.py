"""Tests that a batch of requests is processed without shuffling individual rating rows."""

from shelfwise.operators import parcels, requests, similarity
from shelfwise.operators.ratings import Settings
from tests.support import (
    to_multiset,
    create_df,
    session_settings,
    get_shuffle_write_bytes,
)


def test_popular_book_requests_shuffle_few_bytes_with_light_and_heavy_users(
    spark, casual_ratings
):
    popular_book_df = spark.range(12_000, numPartitions=1).selectExpr(
        "string(id)", "'hit'", "int(4 + id % 7)"
    )
    heavy_user_df = spark.range(300, numPartitions=1).selectExpr(
        "'1'", "lpad(id * 7919, 10, '0')", "9"
    )
    ratings_df = casual_ratings.union(popular_book_df).union(heavy_user_df)
    users_df = create_df(spark, "book_users", [("1", None, "30")])
    requests_df = create_df(
        spark, "book_requests", [(1, ["hit", "0.98", "8", "0"]), (2, ["hit", "0", "1"])]
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = (
            requests.process_requests(requests_df, ratings_df, users_df)
            .drop("seed_isbn", "place")
            .collect()
        )
    assert get_shuffle_write_bytes(spark) - bytes_before < 50 * ratings_df.count()
    for request_id, settings in enumerate(
        [Settings(7, 4, 0, 0.98, 8), Settings(7, 4, 2, 0, 1)], 1
    ):
        expected = to_multiset(
            similarity.find_neighbours(ratings_df, users_df, "hit", settings)
        )
        assert (
            expected
            and to_multiset(row[1:] for row in results if row.request_id == request_id)
            == expected
        )


def test_batched_join_matches_builtin_join(spark):
    left_df = spark.range(1500, numPartitions=2).selectExpr(
        "id % 7 AS key", "id AS own"
    )
    right_df = spark.range(500, numPartitions=2).selectExpr(
        "2 + id % 7 AS key", "id AS other"
    )
    assert to_multiset(parcels.join(left_df, right_df, ["key"])) == to_multiset(
        left_df.join(right_df, "key")
    )
