"""Tests that computing a block's gradient needs little more memory than the gradient itself."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import maxent
from shelfwise.llm.shards import Excerpt
from shelfwise.llm.tokens import SHAPES


def test_peak_memory_is_under_twice_gradient_size():
    slots = np.arange(SHAPES + 1)
    tree = maxent._HierarchicalSoftmax(
        maxent.Settings(), slots[:0], slots[:-1], slots, slots, slots[1:]
    )
    vocabulary = Excerpt(np.zeros(0, np.uint64), np.zeros((1, 2), np.int64))
    zeros = np.zeros((tree.size + 1, tree.settings.width), np.float32)
    weights = Excerpt(np.arange(tree.size, dtype=np.uint64), zeros)
    texts = pa.table({"text": ["one two three"]})
    tracemalloc.start()
    try:
        counts = maxent._feature_counts(texts, tree, vocabulary, weights)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * counts.nbytes
    num_activations = 4 * tree.depth * len(maxent.FEATURES)
    assert counts.sum(axis=(0, 2)) == pytest.approx([num_activations, num_activations])


def test_large_block_does_not_allocate_second_gradient_array():
    slots = np.arange(SHAPES + 1)
    settings = maxent.Settings(hash_bits=18)
    tree = maxent._HierarchicalSoftmax(
        settings, slots[:0], slots[:-1], slots, slots, slots[1:]
    )
    vocabulary = Excerpt(np.zeros(0, np.uint64), np.zeros((1, 2), np.int64))
    zeros = np.zeros((tree.size + 1, settings.width), np.float32)
    weights = Excerpt(np.arange(tree.size, dtype=np.uint64), zeros)
    texts = pa.table({"text": ["several lengthier expressions " * 33] * 3_000})
    tracemalloc.start()
    try:
        counts = maxent._feature_counts(texts, tree, vocabulary, weights)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.75 * counts.nbytes
    num_activations = 300_000 * tree.depth * len(maxent.FEATURES)
    assert counts.sum(axis=(0, 2), dtype=float) == pytest.approx(
        [num_activations, num_activations]
    )
