"""Tests that the maximum-entropy model is normalized and learns n-gram and skip-gram features."""

import math
import random
from collections import Counter

import pytest

from shelfwise.llm import batches, maxent, queries
from shelfwise.llm.maxent import MaxEnt, Settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, leaving_shuffles_below, get_sample_dir

LETTERS = "abcdefgh"


def generate_skip_gram_sequence(rng):
    """Generate text that alternates random tokens with tokens determined two positions back."""
    start = rng.randrange(8)
    return " ".join(
        f"{rng.choice(LETTERS)} {LETTERS[(start + i) % 8]}!" for i in range(40)
    )


@pytest.fixture(scope="module")
def echo_model(spark):
    rng = random.Random(10)
    train_df = create_documents_df(
        spark, [generate_skip_gram_sequence(rng) for _ in range(400)]
    ).coalesce(2)
    return MaxEnt.fit(train_df, Settings(depth=2, hash_bits=12, updates=4))


def test_learns_skip_gram_features(spark, echo_model):
    rng = random.Random(11)
    held_out_text = generate_skip_gram_sequence(rng)
    words = held_out_text.split()
    words[1::2] = rng.sample(words[1::2], 40)
    scored_df = echo_model.score(
        create_documents_df(spark, [held_out_text, " ".join(words)])
    )
    original, permuted = sorted(scored_df.collect())
    assert original.base_score == pytest.approx(permuted.base_score)
    assert original.score > 0.65 * original.base_score
    assert original.score > permuted.score + 20


@pytest.mark.parametrize(
    "hash_bits", [15, 20], ids=["few weights", "more than a task holds"]
)
def test_learns_phrases_when_vocabulary_exceeds_minimum_tree_capacity(spark, hash_bits):
    rng = random.Random(13)
    common_words = [f"w{i}" for i in range(4200)]
    texts = [" ".join(rng.sample(common_words, len(common_words))) for _ in range(12)]
    train_df = create_documents_df(spark, texts + ["salt lake", "iron gate"] * 10)
    model = MaxEnt.fit(train_df, Settings(hash_bits=hash_bits, updates=1))
    seen, unseen = sorted(
        model.score(create_documents_df(spark, ["salt lake", "salt gate"])).collect()
    )
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 0.1
    assert model.softmaxes.depth == 4


def test_sequence_probabilities_sum_to_at_most_one(spark):
    train_texts = ["", "", "a", "a", "b", "a b"] * 300
    model = MaxEnt.fit(
        create_documents_df(spark, train_texts),
        Settings(depth=2, hash_bits=12, updates=3),
    )
    texts = frontier = [""]
    for _ in range(7):
        frontier = [f"{text} {letter}" for text in frontier for letter in "ab"]
        texts = texts + frontier
    total = sum(
        10**row.score
        for row in model.score(create_documents_df(spark, texts)).collect()
    )
    assert 0.95 < total <= 1


def test_counts_and_base_scores_match_unigram_reference(spark):
    rng = random.Random(12)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 80)] * 3,
        generate_text(rng, 70_000),
    ]
    texts = [*train_texts, "ONE école unheard-of", generate_text(rng, 500)]
    counts = Counter(
        word for text in train_texts for word in [*split_words(text, lower=True), None]
    )
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    model = MaxEnt.fit(docs.where(docs.doc_id < len(train_texts)), Settings(updates=1))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scored_rows = model.score(docs.union(docs), block_bytes=50_000).collect()
    assert len(scored_rows) == 2 * len(texts)
    for row in scored_rows:
        token_counts = [
            counts[word] for word in [*split_words(texts[row.doc_id], lower=True), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_fit_and_score_handle_empty_input(spark):
    null_id_df = create_df(spark, "doc_id long, text string", [(None, "word")])
    model = MaxEnt.fit(null_id_df.limit(0), Settings(updates=1))
    (row,) = model.score(null_id_df).collect()
    assert row == (None, 2, 0, 0, pytest.approx(-2 * math.log10(64)))
    assert model.score(null_id_df.limit(0)).collect() == []


def test_outperforms_unigram_baseline_on_held_out_sample(spark):
    scores = queries.language_model_scores(spark, get_sample_dir("sf0.01")).toPandas()
    held_out = scores[scores.held_out]
    assert 0.15 < len(held_out) / len(scores) < 0.25
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.95


def test_scoring_in_waves_matches_single_pass_and_cleans_up_shuffle_files(
    spark, echo_model, monkeypatch
):
    rng = random.Random(14)
    docs = create_documents_df(
        spark, [generate_skip_gram_sequence(rng) for _ in range(50)]
    )
    expected = sorted(echo_model.score(docs).collect())
    monkeypatch.setattr(batches, "ALL_WAVES_BYTES", 1)
    monkeypatch.setattr(maxent, "SCORING_WAVES", 2)
    with leaving_shuffles_below(spark, 5_000):
        assert sorted(echo_model.score(docs).collect()) == expected
