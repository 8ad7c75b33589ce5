"""Tests that n-gram counting emits rows in proportion to text size, regardless of partitioning."""

import numpy as np

from shelfwise.llm import batches, gram_counts
from tests.llm.corpora import create_documents_df
from tests.support import session_settings


def test_shard_count_is_independent_of_shuffle_partitions(spark):
    docs = create_documents_df(spark, ["a few words"] * 20)
    _, num_shards = batches.partition_into_waves(docs, 2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert batches.partition_into_waves(docs, 2)[1] == num_shards


def test_small_batches_are_merged_across_languages_before_sharding():
    small_batches = [
        [np.full(10, value, np.uint64) for value in (i % 2, 7, 8, 9)]
        for i in range(500)
    ]
    ((language, *ngrams),) = gram_counts._rebatch(small_batches)
    shard_rows = [
        row
        for batch in gram_counts._shard_ngrams(language, ngrams, 4)
        for row in batch.to_pylist()
    ]
    records = np.frombuffer(
        b"".join(row["values"] for row in shard_rows), np.uint64
    ).reshape(-1, 5)
    assert sorted(records.tolist()) == [[0, 7, 8, 9, 2500], [1, 7, 8, 9, 2500]]
