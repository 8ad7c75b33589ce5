"""Tests that multiset fingerprints match a reference implementation and hold their invariants."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfwise.llm.fingerprints import (
    delete,
    fingerprint,
    insert,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import create_df


def compute_reference_fingerprint(text):
    hash_sums = np.zeros(16, np.int64)
    sign_sums = np.zeros(128, np.int64)
    for paragraph in filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))):
        digest = np.frombuffer(hashlib.sha512(paragraph).digest(), ">u4").astype(
            np.int64
        )
        hash_sums += digest
        sign_sums += [
            1 if digest[bit // 32] >> bit % 32 & 1 else -1 for bit in range(128)
        ]
    return (hash_sums.astype(">u4").tobytes() + sign_sums.astype(">u2").tobytes()).hex()


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\n\n a ",
        "a\nb\nb",
        "\n".join(map(str, range(3000))),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts * 2))
    result_df = with_fingerprints(docs)
    actual = [row.fingerprint for row in sorted(result_df.collect())]
    assert actual == [compute_reference_fingerprint(text) for text in texts] * 2
    assert actual[-4] == actual[-3] != actual[-2]
    assert set("".join(actual[:4])) == {"0"}
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert with_fingerprints(docs.limit(0)).collect() == []


def test_incremental_update_matches_full_recompute(spark):
    rows = [
        ("a\nb\nb", "b", "c\nd", "d\na\nc\nb"),
        ("a", "a", None, ""),
        (None, None, "é", "é"),
    ]
    edits_df = create_df(
        spark, "before string, gone string, new string, after string", rows
    )
    updated = insert(delete(fingerprint("before"), col("gone")), col("new"))
    for actual, edited_text in edits_df.select(updated, "after").collect():
        assert actual == compute_reference_fingerprint(edited_text)


def test_similarity_estimates_paragraph_overlap(spark):
    def fingerprint_range(start):
        return compute_reference_fingerprint(
            "\n".join(map(str, range(start, start + 400)))
        )

    empty = compute_reference_fingerprint("")
    pairs = [
        (fingerprint_range(0), fingerprint_range(shift)) for shift in (0, 40, 200, 400)
    ]
    pairs += [(empty, empty), (empty, fingerprint_range(0)), (None, empty)]
    pairs_df = create_df(spark, "one string, other string", pairs)
    actual = [
        value
        for (value,) in pairs_df.select(
            fingerprint_similarity(col("one"), col("other"))
        ).collect()
    ]
    assert actual[1:4] == pytest.approx([0.9, 0.5, 0], abs=0.2)
    assert [actual[0], *actual[4:]] == [1, 1, 0, None]
