"""Vectorized pre-tokenization for byte-level BPE.

Pre-tokens are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point is assigned a character class that also encodes the pattern's limited lookahead.
Each class defines a transition function of a small finite automaton. Function composition is
associative, so a prefix scan finds the state at every position in a logarithmic number of passes
(Ladner and Fischer, "Parallel prefix computation", 1980). Letters and numbers are classified with
Arrow's Unicode tables, because Python's lack thousands of code points that current tokenizers
recognize.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.batches import segment_sums

# Character classes. The last whitespace before non-whitespace is LEAD if it is an ASCII space and
# LONE otherwise. An apostrophe is SHORT before s, t, m or d, and LONG before re, ve or ll.
LETTER, NUMBER, OTHER, WHITE, LEAD, LONE, SHORT, LONG = range(8)
# Offset added to the class of a text's first code point.
FIRST = 8

# Automaton states: inside a run of one of the first four classes, after a leading space, between
# pre-tokens, or with one or two letters of a contraction remaining.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, AFTER_LEAD, BETWEEN, ONE_LEFT, TWO_LEFT = (
    range(8)
)

# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = tuple(
    [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN = 255


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a pre-token."""
    if char_class >= FIRST:
        state, char_class = BETWEEN, char_class - FIRST
    if state in (ONE_LEFT, TWO_LEFT) and char_class == LETTER:
        return (BETWEEN if state == ONE_LEFT else ONE_LEFT), False
    if char_class in (SHORT, LONG):
        if state in (IN_OTHERS, AFTER_LEAD):
            return IN_OTHERS, False
        return (ONE_LEFT if char_class == SHORT else TWO_LEFT), True
    if char_class in (LEAD, LONE):
        return (AFTER_LEAD if char_class == LEAD else BETWEEN), True
    run_state = {
        LETTER: IN_LETTERS,
        NUMBER: IN_NUMBERS,
        OTHER: IN_OTHERS,
        WHITE: IN_WHITE,
    }[char_class]
    return run_state, state not in (run_state, AFTER_LEAD)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the base character class of each code point, without lookahead."""
    chars = pa.array(map(chr, code_points.tolist()), pa.string())
    conditions = [
        np.isin(code_points, WHITESPACE_CODE_POINTS),
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
    ]
    return np.select(list(map(np.asarray, conditions)), [WHITE, LETTER, NUMBER], OTHER)


class PreTokenizer:
    """A table-driven automaton that assigns an ID to every composition of its transitions."""

    def __init__(self):
        transitions = [
            [_transition(state, char_class) for state in range(8)]
            for char_class in range(2 * FIRST)
        ]
        class_functions = [
            tuple(next_state for next_state, _ in row) for row in transitions
        ]
        functions = list(dict.fromkeys(class_functions))
        for first in functions:
            compositions = (
                tuple(second[state] for state in first) for second in class_functions
            )
            functions.extend(
                composed
                for composed in dict.fromkeys(compositions)
                if composed not in functions
            )
        function_ids = {function: index for index, function in enumerate(functions)}

        self._width = len(functions)
        self._function = np.array(
            [function_ids[function] for function in class_functions], np.uint16
        )
        self._composed = np.array(
            [
                function_ids[tuple(second[state] for state in first)]
                for first in functions
                for second in functions
            ],
            np.uint16,
        )
        self._outcome = np.array(
            [function[BETWEEN] for function in functions], np.uint8
        )
        self._opens = np.array(
            [starts_pretoken for row in transitions for _, starts_pretoken in row]
        )
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def piece_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token in concatenated UTF-8 texts."""
        if not len(data):
            return np.zeros(0, np.int64)
        start_mask = (data & 0xC0) != 0x80
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[0] = is_boundary[np.cumsum(segment_sums(start_mask, bounds))] = True
        classes = self._classify(code_points, is_boundary)

        states = self._outcome.take(self._scan(self._function.take(classes)))
        starts_pretoken = self._opens.take(classes * np.uint8(8) + np.roll(states, 1))
        start_mask[start_mask.copy()] = starts_pretoken
        return np.flatnonzero(start_mask)

    def _classify(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return the character class of each code point, including lookahead.

        ``is_boundary`` marks the start of each text and the end of the input.
        """
        classes = self._classes.take(code_points)
        if len(uncached := np.unique(code_points[classes == _UNSEEN])):
            self._classes[uncached] = _classify_code_points(uncached)
            classes = self._classes.take(code_points)

        is_whitespace = classes == WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LEAD, LONE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = SHORT if len(suffix) == 1 else LONG

        classes[is_boundary[:-1]] += FIRST
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose pairs, recurse, then fill in even positions."""
        if len(functions) < 2:
            return functions
        pair_prefixes = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes = functions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = self._compose(
            pair_prefixes[: (len(functions) - 1) // 2], functions[2::2]
        )
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * self._width + second)
