"""Word-level tokenization for a closed-vocabulary language model.

Instead of a single unknown token, an out-of-vocabulary word maps to its word shape: one of
``SHAPES`` classes based on character type, trailing punctuation and length.
"""

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.batches import split_ranges_by_size
from shelfwise.llm.words import Words, hash_strings

SHAPES = 64
SHAPE_MASK = np.uint64(SHAPES - 1)

# Key, shape and symbol of the end-of-text token, which also pads the start of a text. No word has
# this shape, as it would need both an empty stem and no trailing punctuation.
END = np.uint64(0)

PACKED_TOKENS_SCHEMA = "keys binary, index binary, bounds binary"

# Tokens per chunk, sized so that arrays with a few values per token fit in the CPU cache.
PIECE_TOKENS = 1 << 13

# Inclusive upper bound, in code points, of each word length bucket except the last.
_LENGTH_CLASSES = (4, 8, 16)


class TokenArrays:
    """Dictionary-encoded tokens for a batch of texts.

    Token ``i`` has the key ``keys[index[i]]``, and text ``j`` has the tokens from ``bounds[j]`` to
    ``bounds[j + 1]``.
    """

    def __init__(self, keys: np.ndarray, index: np.ndarray, bounds: np.ndarray):
        self.keys = keys
        self.index = index
        self.bounds = bounds

    def pack(self) -> dict[str, bytes]:
        """Serialize to ``PACKED_TOKENS_SCHEMA``, byte-shuffling the index to compress it better."""
        byte_planes = self.index.astype(np.uint32).view(np.uint8).reshape(-1, 4).T
        index = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
        return {
            "keys": self.keys.tobytes(),
            "index": index,
            "bounds": self.bounds.tobytes(),
        }

    @staticmethod
    def unpack(row: Mapping[str, bytes]) -> "TokenArrays":
        """Deserialize a row produced by :meth:`pack`."""
        bounds = np.frombuffer(row["bounds"], np.int64)
        byte_planes = np.frombuffer(
            pa.decompress(row["index"], 4 * int(bounds[-1]), "zstd"), np.uint8
        )
        index = (
            np.column_stack(list(byte_planes.reshape(4, -1))).view(np.uint32).ravel()
        )
        return TokenArrays(
            np.frombuffer(row["keys"], np.uint64), index.astype(np.intp), bounds
        )

    def pieces(self) -> Iterator["TokenArrays"]:
        """Yield chunks of about ``PIECE_TOKENS`` tokens that share keys and never split a text."""
        for start, stop in split_ranges_by_size(np.diff(self.bounds), PIECE_TOKENS):
            bounds = self.bounds[start : stop + 1]
            yield TokenArrays(
                self.keys, self.index[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each key."""
        return np.bincount(self.index, minlength=len(self.keys))

    def previous(
        self, values: np.ndarray, fill_value: np.ndarray | np.uint64 = END
    ) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1, axis=0)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values within each text."""
        return np.add.reduceat(values, self.bounds[:-1])


class Tokens(TokenArrays):
    """Word tokens for a batch of texts, with an end-of-text token appended to each text.

    A word's key is its hash, with the word shape in the lowest bits.
    """

    def __init__(self, words: Words):
        distinct_words, index = words.distinct()
        super().__init__(
            np.append(
                hash_strings(distinct_words) & ~SHAPE_MASK
                | _word_shapes(distinct_words),
                END,
            ),
            np.insert(index, words.bounds[1:], len(distinct_words)).astype(np.intp),
            words.bounds + np.arange(len(words.bounds)),
        )


def _word_shapes(words: pa.Array) -> np.ndarray:
    def to_mask(flags: pa.Array) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False)

    stem = pc.ascii_rtrim(words, string.punctuation)
    stem_bytes = pc.binary_length(stem).to_numpy()
    suffix_bytes = pc.binary_length(words).to_numpy() - stem_bytes
    stem_masks = [
        stem_bytes == 0,
        to_mask(pc.utf8_is_alpha(stem)),
        to_mask(pc.utf8_is_digit(stem)),
    ]
    suffix_masks = [
        suffix_bytes == 0,
        suffix_bytes > 1,
        to_mask(pc.ends_with(words, ".")),
    ]
    length_bucket = np.searchsorted(_LENGTH_CLASSES, pc.utf8_length(words).to_numpy())
    shape = (
        16 * np.select(stem_masks, [0, 1, 2], 3)
        + 4 * np.select(suffix_masks, [0, 1, 2], 3)
        + length_bucket
    )
    return shape.astype(np.uint64)
