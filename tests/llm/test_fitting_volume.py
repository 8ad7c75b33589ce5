"""Tests that n-gram model fitting keeps shuffle and disk usage low while counting exactly."""

import random

import numpy as np

from shelfwise.llm import gram_counts, kneser_ney
from shelfwise.sources import storage
from tests.llm.corpora import generate_text
from tests.support import create_df, get_shuffle_write_bytes


def test_fit_shuffle_bytes_per_token_are_bounded(spark):
    rng = random.Random(6)
    rows = [(1, generate_text(rng, 5_000)) for _ in range(200)]
    train_df = create_df(spark, "language long, text string", rows).coalesce(2)
    bytes_before = get_shuffle_write_bytes(spark)
    kneser_ney.fit(train_df)
    assert (get_shuffle_write_bytes(spark) - bytes_before) / 1_000_000 < 18


def test_keys_differing_only_in_low_bits_are_counted_separately():
    keys = np.array([5, 4, 5, 1 << 63, 4, 5], np.uint64)
    indices, counts = gram_counts._sum_by_key(keys, np.ones(len(keys), np.int64))
    assert (keys[indices].tolist(), counts.tolist()) == ([4, 5, 1 << 63], [2, 3, 1])


def test_scratch_files_are_deleted_after_use(spark):
    scratch_table = storage.BatchedScratchTable(
        spark.range(6).selectExpr("id", "id % 2 * 2 AS wave"), 3, "numbers"
    )
    files = [storage.Folder(spark, path) for path in scratch_table.rows.inputFiles()]
    actual = [
        sorted(row.id for row in batch_df.collect())
        for batch_df in scratch_table.use_up()
    ]
    assert actual == [[0, 2, 4], [], [1, 3, 5]]
    assert files and not any(file.exists() for file in files)
