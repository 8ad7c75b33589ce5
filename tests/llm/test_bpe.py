"""Tests for byte-level BPE, using the pre-tokenization regex and tiktoken as references."""

import random
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from shelfwise.llm import bpe, queries
from shelfwise.llm.batches import flatten_bytes
from shelfwise.llm.pretokens import PreTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''' \n\t 　stmdrvelS1²é語😀!́\x00"
SPLITTER = PreTokenizer()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.VOCABULARY_FILE)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), max_size=5))
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    boundaries = [*SPLITTER.piece_starts(data, offsets), len(data)]
    pieces = [data[start:end].tobytes().decode() for start, end in pairwise(boundaries)]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@pytest.mark.parametrize(
    "member, run", [("a", r"\p{L}"), ("1", r"\p{N}"), ("\t", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(member, run):
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        run, pat_str=run, mergeable_ranks=byte_ranks, special_tokens={}
    )
    data, offsets = flatten_bytes(pa.array([member + char for char in chars]))
    piece_counts = np.diff(
        np.searchsorted(SPLITTER.piece_starts(data, offsets), offsets)
    )
    matched = bytes(matcher.encode_ordinary("".join(chars))).decode()
    assert not set(compress(chars, piece_counts == 1)) ^ set(matched)


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "we'll've  <|endoftext|> 12345 ?'s",
        generate_text(rng, 3000),
        " " * 999,
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_CHARS + "\x1c\x85", k=40)) for _ in range(300)
    ]
    reference = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    encoded_df = bpe.encode(docs.union(docs).coalesce(2), ranks, round_trip=True)
    rows = encoded_df.collect()
    assert to_multiset(bpe.decode(encoded_df, ranks).drop("offsets")) == to_multiset(
        encoded_df.drop("ids", "offsets")
    )
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        expected_ids = reference.encode_ordinary(text)
        assert (row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (
            len(expected_ids),
            expected_ids,
        )
        assert row.decoded == text.encode()
        token_lengths = map(len, reference.decode_tokens_bytes(expected_ids))
        assert row.offsets == list(accumulate(token_lengths, initial=0))[:-1]


def test_handles_null_and_empty_input(spark, ranks):
    nulls_df = create_df(spark, "doc_id long, text string", [(None, None)])
    assert bpe.encode(nulls_df, ranks).collect() == [(None, 0, b"", [])]
    assert to_multiset(
        bpe.decode(create_df(spark, "ids binary", [(None,), (b"",)]), ranks)
    ) == {(b"",): 2}
    assert bpe.encode(nulls_df.limit(0), ranks).collect() == []


def test_decode_raises_on_unknown_token_id(spark, ranks):
    with pytest.raises(PythonException, match="ranks of the vocabulary"):
        bpe.decode(create_df(spark, "ids binary", [(b"\xff" * 4,)]), ranks).collect()
