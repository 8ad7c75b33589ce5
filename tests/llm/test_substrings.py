"""Test substring deduplication against a brute-force count of every n-gram."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from shelfwise.llm import substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df


def compute_reference_dedup(texts, window):
    tokenized = [split_words(text) for text in texts]
    ngrams_by_doc = [
        list(zip(*(words[i:] for i in range(window)))) for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for doc_id, (words, ngrams) in enumerate(zip(tokenized, ngrams_by_doc)):
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed = {i + offset for i in starts for offset in range(window)}
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, cleaned_text, len(words), len(removed), [
            (span[0], span[-1] + 1) for span in spans
        ]


def assert_matches_reference(spark, texts, window, **options):
    cleaned_df = substrings.remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, texts)), window, **options
    )
    expected = list(compute_reference_dedup(texts, window))
    assert sorted(cleaned_df.collect()) == expected
    assert 0 < sum(row[3] for row in expected) < sum(row[2] for row in expected)
    return cleaned_df


@pytest.mark.parametrize(
    "letters, window", [("abcdefghijklmnopqrstuvwxyz", 2), ("ab", 12)]
)
def test_handles_graph_with_many_branches_and_cycles(spark, letters, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(80)]
    assert_matches_reference(spark, texts, window, block_bytes=300)


def test_handles_repeated_passages_duplicates_and_edge_cases(spark):
    rng = random.Random(5)
    at_threshold, below_threshold, long_passage, duplicate = (
        generate_text(rng, num_words) for num_words in (35, 34, 120, 60)
    )
    texts = [
        f"{generate_text(rng, 20)} {passage} end{i}"
        for i, passage in enumerate([at_threshold] * 2)
    ]
    texts += [f"start{i} {below_threshold} end{i}" for i in range(3)] + [duplicate] * 40
    texts += [
        f"{long_passage} and\n{long_passage[100:500]}",
        long_passage.upper(),
        "la " * 90,
        "ho hum " * 18,
        "lu " * 35,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000) + " " + at_threshold.replace(" ", "\t\n"),
    ]
    cleaned_df = assert_matches_reference(spark, texts, 35)
    assert get_physical_plan(cleaned_df).count("ReusedExchange") == 4


def test_key_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        substrings, "_sharded", lambda edges, _: edges & np.uint64(0x3FF)
    )
    rng = random.Random(6)
    shared_passage = generate_text(rng, 30)
    texts = [generate_text(rng, 40) + f" {shared_passage}" * (i < 2) for i in range(30)]
    assert_matches_reference(spark, texts, 10)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = create_df(
        spark, "doc_id long, text string", [(None, "a b c"), (1, "d e f"), (1, "d e f")]
    )
    cleaned_df = substrings.remove_repeated_passages(docs_df, 3).select(
        "doc_id", "text"
    )
    assert Counter(cleaned_df.collect()) == {(None, "a b c"): 1, (1, ""): 2}
    assert substrings.remove_repeated_passages(docs_df.limit(0)).collect() == []
