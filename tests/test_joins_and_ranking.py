"""Tests that skew-aware joins and ranking match built-in Spark and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from shelfwise.operators import joins
from shelfwise.operators.joins import lookup, tiled_join, tiled_self_join
from shelfwise.operators.ranking import with_row_number, top_n_per_group
from tests.support import to_multiset, create_df, session_settings

# Simulate large tables: disable broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def create_skewed_df(spark, num_rows):
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 997).cast("string"))
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), F.hash("id").alias("value")
    )


def get_max_partition_share(df):
    partition_counts = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    )
    sizes = partition_counts.field("counts").to_pylist()
    return max(sizes) / sum(sizes)


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_splits_a_hot_key_when_joining_an_aggregated_table(spark, how):
    with session_settings(spark, LARGE_TABLE_CONF):
        df = create_skewed_df(spark, 120_000)
        counts_df = df.groupBy("key").count()
        assert get_max_partition_share(df.join(counts_df, "key", how)) > 1 / 3
        assert get_max_partition_share(lookup(df, counts_df, ["key"], how)) < 0.1


def test_lookup_is_null_safe(spark):
    df = create_df(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = create_df(spark, "key string, found int", [("a", 1), (None, 2)])
    assert dict(lookup(df, lookup_df, ["key"], "left").collect()) == {
        "a": 1,
        "": None,
        None: 2,
    }


def test_tiled_join_matches_builtin_join_and_balances_partitions(spark):
    left_df = create_skewed_df(spark, 900).union(
        create_df(spark, "key string, value int", [(None, 0)] * 30)
    )
    right_df = (
        create_skewed_df(spark, 600)
        .union(left_df.filter("key IS NULL"))
        .toDF("key", "other")
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=16)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert get_max_partition_share(joined_df) < 0.25


def test_tiled_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(320, numPartitions=16).selectExpr("id div 1000 AS key")
    joined_df = tiled_join(duplicates_df, duplicates_df, ["key"], tile_rows=16)
    assert joined_df.count() == 320**2
    assert get_max_partition_share(joined_df) < 0.3


def test_tiled_join_handles_one_sided_skew(spark):
    unique_keys_df = spark.range(997).selectExpr("if(id = 0, 'hot', string(id)) AS key")
    assert (
        get_max_partition_share(
            tiled_join(unique_keys_df, create_skewed_df(spark, 9_000), ["key"], 16)
        )
        < 0.25
    )
    no_hot_key_df = unique_keys_df.filter("key != 'hot'")
    assert to_multiset(
        tiled_join(no_hot_key_df, create_skewed_df(spark, 900), ["key"], 16)
    ) == to_multiset(no_hot_key_df.join(create_skewed_df(spark, 900), "key"))


def test_tiled_join_handles_key_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(joins, "KEY_SLOTS", 2)
    left_df = spark.range(100).selectExpr("id % 5 AS key", "id")
    right_df = left_df.toDF("key", "other")
    assert to_multiset(
        tiled_join(left_df, right_df, ["key"], tile_rows=3)
    ) == to_multiset(left_df.join(right_df, "key"))


@pytest.mark.parametrize("passive", ["false", "id % 4 = 0", "key = 'hot'"])
def test_tiled_self_join_returns_each_pair_once(spark, passive):
    key_expr = "if(id < 300, 'hot', string(id % 9)) AS key"
    df = spark.range(400).selectExpr(
        key_expr, "id % 70 AS item", "id", f"{passive} AS idle"
    )
    left_df, right_df = (
        df.toDF("key", f"item{suffix}", f"id{suffix}", f"idle{suffix}")
        for suffix in "12"
    )
    expected_df = left_df.join(right_df, "key").filter(
        "item1 < item2 AND NOT (idle1 AND idle2)"
    )
    pairs_df = tiled_self_join(df, ["key"], "item", col("idle"), tile_rows=16)
    assert to_multiset(pairs_df) == to_multiset(expected_df)
    assert get_max_partition_share(pairs_df) < 0.5


@pytest.mark.parametrize("within", [[], ["key"]])
def test_with_row_number_matches_window_function_without_partition_skew(spark, within):
    df = create_skewed_df(spark, 20_000).replace("7", None)
    order_by = [desc("value")]
    window = Window.partitionBy(*within).orderBy(*order_by)
    with session_settings(spark, LARGE_TABLE_CONF):
        numbered_df = with_row_number(df, order_by, within=within)
        assert to_multiset(numbered_df) == to_multiset(
            df.withColumn("place", row_number().over(window))
        )
        assert get_max_partition_share(numbered_df) < 0.3


@pytest.mark.parametrize("within", [[], ["key"]])
def test_with_row_number_handles_empty_input(spark, within):
    assert (
        with_row_number(create_skewed_df(spark, 0), ["value"], within=within).collect()
        == []
    )


def test_top_n_per_group_applies_a_partial_limit_before_the_shuffle(spark, capsys):
    top_df = top_n_per_group(create_skewed_df(spark, 3_000), ["key"], ["value"], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df, capsys)
    assert [
        row.place for row in top_df.filter("key = 'hot'").orderBy("value").collect()
    ] == [1, 2]
