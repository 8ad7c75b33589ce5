"""Byte-level BPE: encode text to token ids with byte offsets, and decode ids back to bytes.

Neither operation shuffles. The vocabulary is a fixed file, independent of the corpus, and is
broadcast; each task merges a distinct piece (pre-token) once and caches the result.
"""

import base64
import os
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from shelfwise.llm.batches import (
    Results,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    map_slices,
)
from shelfwise.llm.pretokens import PreTokenizer

# Limits for the per-task merge cache: number of pieces, and bytes per piece.
MAX_CACHED_PIECES = 1 << 19
MAX_CACHED_PIECE_BYTES = 64

Ranks = dict[bytes, int]


def read_ranks(filename: str, directory: str | None = None) -> Ranks:
    """Read a vocabulary file with one base64-encoded token and its rank per line.

    ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as lines:
        fields = [line.split(b" ") for line in lines if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{filename} is no byte-level vocabulary: it lacks single bytes"
        )
    return ranks


def encode(docs: DataFrame, ranks: Ranks, round_trip: bool = False) -> DataFrame:
    """Encode each ``text``, without special tokens.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian uint32, the format used for training)
    and ``offsets`` (each token's start in the UTF-8 text, so any token span maps back to its
    bytes). Each input row produces one output row, including duplicates and null ids; other
    columns are ignored. Null or empty text has no tokens. Texts are never truncated, and encoding
    takes O(n log n) even if the text is a single piece. Among pairs of equal rank, the leftmost
    merges first. Empty input returns no rows.

    ``round_trip`` also adds the output of :func:`decode`, without a second Python process.
    """
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)
    decode_table_bc = docs.sparkSession.sparkContext.broadcast(
        _build_decode_table(ranks)
    )
    pre_tokenizer = PreTokenizer()
    cache: dict[bytes, bytes] = {}

    def encode_slice(batch: pa.RecordBatch) -> Results:
        data, text_bounds = flatten_bytes(batch["text"])
        piece_bounds = np.append(
            pre_tokenizer.piece_starts(data, text_bounds), len(data)
        )
        pieces = binary_array(data, piece_bounds).dictionary_encode()
        merged = _merge_cached(pieces.dictionary, ranks_bc.value, cache)
        tokens = (
            flatten_bytes(merged.take(pieces.indices))[0].view(np.uint32).reshape(-1, 2)
        )
        starts = sizes_to_offsets(tokens[:, 1])
        bounds = np.searchsorted(starts, text_bounds)
        offsets = starts[:-1] - np.repeat(text_bounds[:-1], np.diff(bounds))
        ids = binary_array(tokens[:, 0].astype("<u4"), bounds)
        return {
            "n_tokens": np.diff(bounds),
            "ids": ids,
            "offsets": list_array(offsets.astype(np.int32), bounds),
            "decoded": (
                _decode_tokens(ids, decode_table_bc.value) if round_trip else None
            ),
        }

    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = "n_tokens long, ids binary, offsets array<int>"
    return map_slices(
        texts, encode_slice, f"{schema}, decoded binary" if round_trip else schema
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the ``ids`` column with a ``decoded`` column holding the corresponding bytes.

    The result is binary, since a token sequence may end mid-character. Null ids decode to empty
    bytes, and an out-of-vocabulary id raises an error.
    """
    decode_table_bc = encoded.sparkSession.sparkContext.broadcast(
        _build_decode_table(ranks)
    )

    def decode_slice(batch: pa.RecordBatch) -> Results:
        return {"decoded": _decode_tokens(batch["ids"], decode_table_bc.value)}

    return map_slices(encoded.drop("decoded"), decode_slice, "decoded binary", "ids")


def _build_decode_table(ranks: Ranks) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing null for out-of-range ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
    )


def _decode_tokens(packed_ids: pa.Array, decode_table: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(packed_ids)
    tokens = decode_table.take(np.minimum(data.view("<u4"), len(decode_table) - 1))
    if tokens.null_count or (bounds % 4).any():
        raise ValueError("ids must be 32-bit ranks of the vocabulary")
    text, starts = flatten_bytes(tokens)
    return binary_array(text, starts[bounds // 4])


def merge_pairs(piece: bytes, ranks: Ranks) -> list[bytes]:
    """Tokenize a piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if piece in ranks:
        return [piece]
    size, get_rank = len(piece), ranks.get
    # Tokens are indexed by start offset. An end of 0 marks a token merged into its predecessor.
    ends = [*range(1, size + 1), 0]
    previous = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            heappush(heap, (rank, previous[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, end, ends[end]))
    return [piece[start:end] for start, end in enumerate(ends) if end]


def _merge_cached(
    pieces: pa.Array, ranks: Ranks, cache: dict[bytes, bytes]
) -> pa.Array:
    """Encode each piece as packed 32-bit (token id, byte length) pairs, using the cache."""
    if len(cache) > MAX_CACHED_PIECES:
        cache.clear()

    def encode_piece(piece: bytes) -> bytes:
        ids_and_lengths = []
        for token in merge_pairs(piece, ranks):
            ids_and_lengths += ranks[token], len(token)
        packed = array("I", ids_and_lengths).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            cache[piece] = packed
        return packed

    merged = [
        cache.get(piece) or encode_piece(piece)
        for piece in pieces.to_numpy(zero_copy_only=False)
    ]
    return pa.array(merged, pa.large_binary())
