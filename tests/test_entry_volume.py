"""Test that ratings are shuffled as compressed columns when grouped by user."""

from shelfwise.operators import similarity
from shelfwise.operators.pairs import to_entries
from shelfwise.operators.ratings import ANY_AGE
from tests.support import to_multiset, session_settings, get_shuffle_write_bytes


def test_aggregation_limits_shuffle_bytes_per_rating(spark, casual_ratings):
    bytes_before = get_shuffle_write_bytes(spark)
    entries_df = similarity.build_cohort_entries(casual_ratings, None, ANY_AGE)
    assert get_shuffle_write_bytes(spark) - bytes_before < 12 * casual_ratings.count()
    assert to_multiset(entries_df) == to_multiset(to_entries(casual_ratings))


def test_cohort_filter_limits_shuffle_bytes_per_rating(spark, casual_ratings):
    users_df = spark.range(6_000).selectExpr("string(id) AS user_id", "'30' AS age")
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        entries_df = similarity.build_cohort_entries(casual_ratings, users_df)
    assert get_shuffle_write_bytes(spark) - bytes_before < 18 * casual_ratings.count()
    assert to_multiset(entries_df) == to_multiset(
        to_entries(casual_ratings.filter("int(user_id) < 6000"))
    )
