"""Test quality rules on synthetic junk and the language model against a reference implementation."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from shelfwise.llm import batches, kneser_ney, quality, queries
from shelfwise.llm.shards import Excerpt
from shelfwise.llm.tokens import SHAPES, Tokens
from shelfwise.llm.words import Words
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, leaving_shuffles_below, get_sample_dir


def compute_reference_log_perplexities(texts):
    """Score the first five texts with full-vocabulary, interpolated modified Kneser-Ney trigrams."""
    padded = [[None, None, *split_words(text), None] for text in texts]
    trigrams = [list(zip(words, words[1:], words[2:])) for words in padded]
    counts = {3: Counter(ngram for doc_trigrams in trigrams for ngram in doc_trigrams)}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        ratio = n[1] / (n[1] + 2 * n[2])
        discounts[order] = [0] + [
            k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def compute_probability(ngram):
        if not ngram:
            return 1 / (SHAPES + len(counts[1]))
        discount = discounts[len(ngram)]
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count
            - discount[min(count, 3)]
            + backoff_mass * compute_probability(ngram[1:])
        ) / sum(context_counts)

    return [
        -np.mean([math.log(compute_probability(ngram)) for ngram in doc_trigrams])
        for doc_trigrams in trigrams[:5]
    ]


def test_model_matches_reference_implementation(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 100) for _ in range(100)]
    rows = [(i, 1, text) for i, text in enumerate(texts)] + [
        (100, -2, "another language the of")
    ]
    docs_df = create_df(spark, "doc_id long, language long, text string", rows)
    model = kneser_ney.fit(
        docs_df, kneser_ney.ModelSettings(word_share=1 / 30_000, min_count=1)
    )
    actual = sorted(model.score(docs_df).collect())[:5]
    expected = compute_reference_log_perplexities(texts)
    assert [row.build_surprise for row in actual] == pytest.approx(expected)
    assert [row.word_surprise for row in actual] == pytest.approx(expected)


def test_probabilities_sum_to_one_after_pruning_rare_ngrams(spark):
    texts = [generate_text(random.Random(seed), 200) for seed in range(50)]
    model = kneser_ney.fit(
        create_df(spark, "language long, text string", [(1, text) for text in texts])
    )
    entries = Excerpt.of(model.entries.rows.toArrow(), model.entries.layout)
    assert len(entries.keys) <= 3 * 500
    assert (np.sort(entries.keys) == entries.keys).all()
    tokens = Tokens(Words(pa.array(texts)))
    # The end-of-text token is in the vocabulary, so an unused symbol represents its shape.
    shapes = np.arange(1, SHAPES + 1, dtype=np.uint64)
    for view, min_count in (("build", len(tokens.index) / 2000), ("word", 5)):
        language = 1 ^ kneser_ney.VIEWS[view]
        symbols = np.append(shapes, tokens.keys[tokens.counts() >= min_count])
        for symbol in symbols:
            previous = np.full_like(symbols, symbol)
            for first in (np.zeros_like(symbols), previous):
                probabilities = kneser_ney.probabilities(
                    entries, language, [first, previous, symbols]
                )
                assert probabilities.sum() == pytest.approx(1)


def test_minority_language_scores_are_unaffected_by_dominant_language(spark):
    rng = random.Random(4)
    small_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, generate_text(rng, 100), "es", None) for i in range(20)],
    )
    text = concat(col("id").cast("string"), repeat(lit(" a"), 100_000))
    large_df = spark.range(100, 170).select("id", text, lit("en"), lit("web"))

    def get_spanish_scores(docs_df):
        spanish_df = quality.assess_quality(docs_df).where("lang = 'es'")
        return np.array(
            sorted(spanish_df.select("doc_id", "perplexity", "band_high").collect())
        )

    assert get_spanish_scores(small_df.union(large_df)) == pytest.approx(
        get_spanish_scores(small_df)
    )


def test_rejects_text_with_randomized_content_words(spark):
    rng = random.Random(5)
    clean_texts = [generate_text(rng, 400) for _ in range(300)]
    counts = Counter(word for text in clean_texts for word in split_words(text))

    # Synthetic corruption that preserves the most frequent words and all word shapes.
    def corrupt_word(word):
        stripped = word.rstrip(",.")
        letters = "".join(rng.choices(string.ascii_lowercase, k=len(stripped)))
        return (
            word
            if 2100 * counts[word] >= counts.total()
            else letters + word[len(stripped) :]
        )

    corrupted_text = " ".join(map(corrupt_word, split_words(clean_texts[0])))
    scored_df = quality.assess_quality(
        create_documents_df(spark, [corrupted_text, *clean_texts])
    )
    rejected = scored_df.where("NOT kept").collect()
    assert [row.doc_id for row in rejected] == [0]
    assert rejected[0].word_perplexity > rejected[0].word_band_high


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[i:] for i in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_rejects_low_and_high_perplexity_junk_and_keeps_clean_duplicates(spark):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randint(15, 600)) for _ in range(300)]
    # Synthetic low-quality documents.
    numbers = " ".join(str(rng.getrandbits(20)) for _ in range(400))
    random_words = [
        "".join(rng.choices("a1-", k=rng.randint(1, 20))) for _ in range(60)
    ]
    garbled = " ".join(word + rng.choice(["", ".", ",", "?!"]) for word in random_words)
    texts = [
        numbers,
        garbled,
        *EDGE_CASE_TEXTS,
        "a b c d e\n <|> \n" * 3,
        generate_text(rng, 50_000),
    ]
    rows = [(i, text, "en", None) for i, text in enumerate(texts)]
    rows += [(None, text, "en", None) for text in clean_texts + clean_texts[:1] * 200]
    rows += [(-1, text[::-1], None, None) for text in clean_texts[:3]]
    actual = quality.assess_quality(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    ).collect()

    metrics = [
        tuple(row[name] for name in (*quality.COUNT_COLUMNS, "base_failed"))
        for row in actual
    ]
    assert Counter(metrics) == Counter(
        compute_reference_counts(text) for _, text, _, _ in rows
    )
    assert Counter(row.doc_id for row in actual if row.kept) == {
        None: 500,
        -1: 3,
        len(texts) - 1: 1,
    }
    by_id = {row.doc_id: row for row in actual}
    assert by_id[0].perplexity < by_id[0].band_low
    assert by_id[1].perplexity > by_id[1].band_high
    assert by_id[-1].band_low is None


def test_quality_filter_agrees_with_sample_labels(spark):
    data_dir = get_sample_dir("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = (
        queries.quality_rules(spark, data_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = scored_df.toPandas().groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(create_documents_df(spark, [])).collect() == []


def test_multiple_waves_and_passes_preserve_scores_and_clean_up_shuffle_files(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "ALL_WAVES_BYTES", 1)
    for limit_name in ("ENCODING_WAVES", "PASSES_PER_WAVE", "SCORING_WAVES"):
        monkeypatch.setattr(kneser_ney, limit_name, 2)
    rng = random.Random(3)
    texts = [generate_text(rng, 100) for _ in range(100)]
    docs_df = create_documents_df(spark, texts).withColumn(
        "language", lit(1).cast("long")
    )
    with leaving_shuffles_below(spark, 5_000):
        model = kneser_ney.fit(
            docs_df, kneser_ney.ModelSettings(word_share=1 / 30_000, min_count=1)
        )
        actual = sorted(model.score(docs_df).collect())
    expected = compute_reference_log_perplexities(texts)
    assert [row.doc_id for row in actual] == list(range(100))
    assert [row.build_surprise for row in actual[:5]] == pytest.approx(expected)
    assert [row.word_surprise for row in actual[:5]] == pytest.approx(expected)
