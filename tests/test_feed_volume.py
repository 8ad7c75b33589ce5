"""Test that similarity feeds merge a batch with low shuffle volume and colocate each user's rows."""

import pytest
from pyspark.sql.functions import lit, nullif, spark_partition_id

from shelfwise.operators import joins, parcels
from tests.support import to_multiset, get_shuffle_write_bytes


def test_rows_of_unchanged_users_are_not_shuffled(spark, casual_ratings):
    ratings_df = casual_ratings.withColumn("user_id", nullif("user_id", lit("0")))
    changed_users_df = spark.range(300).selectExpr("nullif(string(id), '0') AS user_id")
    bytes_before = get_shuffle_write_bytes(spark)
    actual = to_multiset(
        parcels.lookup_join(ratings_df, changed_users_df, ["user_id"], "left_semi")
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 2 * ratings_df.count()
    assert actual == to_multiset(
        ratings_df.filter("user_id IS NULL OR int(user_id) < 300")
    )


def test_book_sums_span_multiple_partitions_only_for_skewed_keys(spark):
    sums_df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id < 20000, 'hit', string(id % 50)) AS isbn1",
        "string(id % 15000) AS isbn2",
        "1L AS n",
    )
    aggregated = parcels.add_up(
        sums_df, ["n"], *joins.choose_partition_keys(sums_df, "isbn1", "isbn2")
    )
    aggregated = aggregated.withColumn("task", spark_partition_id()).collect()
    assert to_multiset(row[:3] for row in aggregated) == to_multiset(
        sums_df.groupBy("isbn1", "isbn2").sum("n")
    )
    books = [book for book, _ in {(row.isbn1, row.task) for row in aggregated}]
    assert books.count("hit") > 1 and len(books) - books.count("hit") == 50
