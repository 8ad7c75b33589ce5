"""Test that scoring consecutive tokens avoids redundant n-gram lookups."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import kneser_ney
from shelfwise.llm.shards import Excerpt
from shelfwise.llm.tokens import SHAPE_MASK, Tokens
from shelfwise.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


class CountingEntries:
    """Stub lookup table that derives entries from their keys and counts the keys requested."""

    asked = 0

    def get(self, keys):
        self.asked += len(keys)
        return keys[:, None] % np.array([7, 11, 13], np.uint64) + np.array([0, 0, 0.5])


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_one_lookup_per_token_for_each_order_above_unigram(order):
    tokens = Tokens(
        Words(
            pa.array([*EDGE_CASE_TEXTS, *[generate_text(random.Random(1), 200)] * 20])
        )
    )
    empty_vocabulary = Excerpt(np.zeros(0, np.uint64), np.zeros((1, 2)))
    entries = CountingEntries()
    log_perplexities, _ = kneser_ney._log_perplexities(
        1, tokens, empty_vocabulary, entries, order
    )
    assert entries.asked < len(kneser_ney.VIEWS) * (order - 0.5) * len(tokens.index)

    ngrams = [(tokens.keys & SHAPE_MASK)[tokens.index]]
    while len(ngrams) < order:
        ngrams.insert(0, tokens.previous(ngrams[0]))
    neg_log_probs = -np.log(kneser_ney.probabilities(entries, 1, ngrams))
    assert (
        log_perplexities == tokens.text_sums(neg_log_probs) / np.diff(tokens.bounds)
    ).all()
