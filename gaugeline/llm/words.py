"""Vectorised tokenisation of text batches with numpy: code points, words, and Karp-Rabin span hashes of either."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

# Zero padding before and after each text, so a window of this many characters never spans two texts.
TEXT_PADDING = 16

# Kana and Han characters. These scripts put no spaces between words, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)

# There are no letters or digits beyond the first four Unicode planes.
_LETTER_PLANES_END = 0x40000

# The golden ratio as a 64-bit fraction, and the multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that any subset of the output bits can be used as a hash."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


class SpanHashes:
    """Computes the Karp-Rabin hash of any span of a sequence in constant time, using prefix sums."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._powers = np.cumprod(np.full(self._size + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(self._size + 1, np.uint64)
        np.cumsum(self._powers[:-1] * values, out=self._sums[1:])
        self._rewind = np.uint64(pow(_HASH_BASE, -self._size, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given spans. Equal spans have equal hashes, regardless of position or source sequence."""
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[self._size - starts]
            * self._rewind
        )

    def windows(self, length: int) -> np.ndarray:
        """Hash every full sliding window of the given `length`."""
        starts = np.arange(self._size - length + 1)
        return self.of(starts, starts + length)


class Characters:
    """The concatenated code points of a batch of texts. Text `i` is `codes[starts[i] : ends[i]]`."""

    def __init__(self, texts: Sequence[str]):
        padding = "\0" * TEXT_PADDING
        self.codes = np.frombuffer(
            padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + TEXT_PADDING)
        self.starts = self.ends - lengths

    def letters(self) -> np.ndarray:
        """Return the lowercased code points, with non-letters set to zero."""
        return _build_lowercase_table("L")[self.codes]


class Words:
    """Tokenises a batch of texts into runs of letters, marks and digits, ignoring case, punctuation and whitespace.

    Word `i` spans `starts[i] : ends[i]` in `characters` and belongs to text `rows[i]`. Text `t` has `counts[t]`
    words, at indices `offsets[t] : offsets[t + 1]`.
    """

    def __init__(self, texts: Sequence[str]):
        self.characters = Characters(texts)
        self._folded = _build_lowercase_table("LMN")[self.characters.codes]
        is_word_char = self._folded != 0
        is_joinable = is_word_char & ~_is_unspaced(self._folded)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self.offsets = np.append(
            np.searchsorted(self.starts, self.characters.starts), len(self.starts)
        )
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_len` characters."""
        return self._spans.of(
            self.starts,
            (
                np.minimum(self.ends, self.starts + prefix_len)
                if prefix_len
                else self.ends
            ),
        )

    def begins_window(self, length: int) -> np.ndarray:
        """Return whether each sliding window of `length` words falls within a single text."""
        end_rows = self.rows[length - 1 :]
        return self.rows[: len(end_rows)] == end_rows

    @cached_property
    def _spans(self) -> SpanHashes:
        return SpanHashes(self._folded)


@cache
def _build_lowercase_table(categories: str) -> np.ndarray:
    """Build a table mapping code points in the given major Unicode categories to lowercase, and all others to zero."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    code_points = [
        code
        for code in range(_LETTER_PLANES_END)
        if unicodedata.category(chr(code))[0] in categories
    ]
    table[code_points] = [ord(chr(code).lower()[0]) for code in code_points]
    return table


def _is_unspaced(codes: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(codes), bool)
    max_code = codes.max()
    for low, high in _UNSPACED_SCRIPT_RANGES:
        if max_code >= low:
            mask |= (codes >= low) & (codes <= high)
    return mask
