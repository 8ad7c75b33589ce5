"""Vectorized whitespace tokenization and n-gram hashing for batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfwise.llm.batches import sizes_to_offsets, flatten_bytes

# Odd constants with good bit mixing: the golden ratio and the first SplitMix64 multiplier.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Words:
    """Tokenized texts in one flat array; text ``i`` spans ``flat[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
        # Convert empty strings to null, since splitting them would produce one empty token.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(texts, ""), None, texts)
        )
        self.flat = word_lists.flatten().cast(pa.string())
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = sizes_to_offsets(self.counts)
        self._encoded: pa.DictionaryArray | None = None

    def __len__(self) -> int:
        return len(self.flat)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary of distinct words and each word's index into it."""
        if self._encoded is None:
            self._encoded = self.flat.dictionary_encode()
        return self._encoded.dictionary, self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        return hash_strings(vocabulary).take(indices)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of the words, each followed by a space, and their offsets."""
        return flatten_bytes(pc.binary_join_element_wise(self.flat, "", " "))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        text_end = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(length, len(self) + length) <= text_end)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into order-sensitive hashes."""
    mixed = first * _GOLDEN_GAMMA + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    return mixed


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` values in O(log(length)) passes."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = combine(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of duplicated values, including their first occurrences."""
    order = np.argsort(values)
    sorted_values = values[order]
    equal_to_next = np.flatnonzero(sorted_values[:-1] == sorted_values[1:])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[equal_to_next]] = is_duplicate[order[equal_to_next + 1]] = True
    return is_duplicate


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions inside any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_values, keys)
    return np.where(sorted_values.take(indices, mode="clip") == keys, indices, -1)


def to_unsigned(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a column of Spark longs as unsigned 64-bit integers."""
    return column.to_numpy().view(np.uint64)
