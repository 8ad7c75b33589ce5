"""Order-independent, incrementally updatable fingerprints of a text's paragraphs.

Each paragraph is hashed to a wide vector, and the fingerprint is the lane-wise sum of these vectors
modulo a power of two (Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997).
Addition is commutative and invertible, so equal multisets of paragraphs have equal fingerprints,
and an insertion or deletion needs only the old fingerprint and the affected paragraphs.

The vector has two sections. Sixteen lanes modulo 2^32 hold the 32-bit words of the paragraph's
SHA-512 digest and determine equality. 128 lanes modulo 2^16 hold +1 or -1 according to the digest's
leading bits; their sums are a random projection of the paragraph counts, used to estimate
similarity. The width guards against accidental collisions, not adversarial ones.

A paragraph is a line trimmed of whitespace; blank lines are ignored. Null, empty and blank texts
all have the zero fingerprint. Everything is a column expression, so no shuffle is needed.
"""

from collections.abc import Callable
from operator import add, mul, sub
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    concat,
    conv,
    getbit,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from shelfwise.llm.columns import null_to_empty, strip


class _FingerprintSection(NamedTuple):
    """Fixed-width lanes of ``digits`` hex digits each, beginning at 1-based position ``start``."""

    start: int
    lanes: int
    digits: int

    @property
    def modulus(self) -> int:
        return 16**self.digits

    def read(self, hex_text: Column) -> Column:
        section_hex = substring(hex_text, self.start, self.lanes * self.digits)
        lanes = regexp_extract_all(section_hex, lit("." * self.digits), 0)
        return transform(lanes, lambda lane: conv(lane, 16, 10).cast("long"))

    def write(self, lanes: Column) -> Column:
        def to_hex(lane: Column) -> Column:
            return lpad(F.hex(pmod(lane, lit(self.modulus))), self.digits, "0")

        return lower(array_join(transform(lanes, to_hex), ""))


_WORD_SECTION = _FingerprintSection(start=1, lanes=16, digits=8)
_SIGN_SECTION = _FingerprintSection(start=129, lanes=128, digits=4)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full ``text``.

    Other columns pass through unchanged. Duplicate rows are kept, and empty input returns no rows.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the text's paragraphs as 640 lowercase hex digits."""
    lines = transform(split(null_to_empty(text), "\n"), strip)
    paragraphs = F.filter(lines, lambda line: line != "")
    digests = transform(
        paragraphs, lambda paragraph: _WORD_SECTION.read(sha2(paragraph, 512))
    )
    return _evaluate_once(digests, _sum_vectors)


def insert(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Update a fingerprint for paragraphs inserted at any position. Null text is a no-op."""
    return _apply_lanewise(add, base_fingerprint, fingerprint(paragraphs))


def delete(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Update a fingerprint for deleted paragraphs. Null text is a no-op."""
    return _apply_lanewise(sub, base_fingerprint, fingerprint(paragraphs))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    Estimates the cosine similarity of the texts' paragraph counts, with a standard error of at most
    0.09 for any text length. Equal fingerprints score 1; zero against a nonzero one scores 0.
    """

    def cosine(pair: Column) -> Column:
        u, v = pair[0], pair[1]
        return try_divide(_dot(u, v), sqrt(_dot(u, u) * _dot(v, v)))

    estimate = _evaluate_once(array(_projection(left), _projection(right)), cosine)
    clamped = least(greatest(estimate, lit(0.0)), lit(1.0))
    return when(left == right, 1.0).when(left != right, clamped)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _sum_vectors(digests: Column) -> Column:
    zero = lit(0).cast("long")

    def sum_signs(lane: Column) -> Column:
        word = shiftright(lane, 5)
        bit = lane.bitwiseAND(31)
        set_bits = aggregate(
            digests, zero, lambda acc, words: acc + getbit(words[word], bit)
        )
        return 2 * set_bits - size(digests)

    word_sums = aggregate(
        digests,
        array_repeat(zero, _WORD_SECTION.lanes),
        lambda acc, x: zip_with(acc, x, add),
    )
    sign_sums = transform(sequence(lit(0), lit(_SIGN_SECTION.lanes - 1)), sum_signs)
    return concat(_WORD_SECTION.write(word_sums), _SIGN_SECTION.write(sign_sums))


def _apply_lanewise(operation: Callable, left: Column, right: Column) -> Column:
    def apply(pair: Column) -> Column:
        sections = [
            section.write(
                zip_with(section.read(pair[0]), section.read(pair[1]), operation)
            )
            for section in (_WORD_SECTION, _SIGN_SECTION)
        ]
        return concat(*sections)

    return _evaluate_once(array(left, right), apply)


def _projection(hex_text: Column) -> Column:
    """Decode a fingerprint's sign section as signed integers."""
    half = _SIGN_SECTION.modulus // 2
    return transform(
        _SIGN_SECTION.read(hex_text),
        lambda lane: (lane + half) % _SIGN_SECTION.modulus - half,
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(zip_with(left, right, mul), lit(0.0), add)
