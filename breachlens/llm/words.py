"""Vectorized word tokenization and Karp-Rabin rolling hashes of word n-grams.

A word is a sequence of letters, digits and combining marks, NFC-normalized and case-folded. In
scripts written without spaces, each character counts as one word.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import regex

from breachlens.llm.arrays import lengths_to_offsets

_BASE = 0x9E3779B97F4A7C15
_SEPARATOR, _LETTER, _WORD_ALONE = 0, 1, 2


class RollingHashes:
    """Prefix sums for computing the polynomial hash of any slice in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse_powers = _powers(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` range."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def rolling(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of the given size, indexed by start position."""
        window_sums = self._sums[window_size:] - self._sums[:-window_size]
        return window_sums * self._inverse_powers[: len(window_sums)]


class Words:
    """The words of a batch of texts, flattened in input order.

    Attributes:
        hashes: A 64-bit hash of each word.
        offsets: The start index of each text's words, followed by the total word count.
    """

    def __init__(self, texts: Sequence[str]):
        normalized = [unicodedata.normalize("NFC", text).casefold() for text in texts]
        self._text = " ".join(["", *normalized, ""])
        code_points = np.frombuffer(self._text.encode("utf-32-le"), "<u4")
        kinds = _character_kinds()[code_points]
        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == _WORD_ALONE)) + 1
        )
        self._starts = boundaries[kinds[boundaries] != _SEPARATOR]
        self._ends = boundaries[kinds[boundaries - 1] != _SEPARATOR]
        self.hashes = mix64(
            RollingHashes(code_points).between(self._starts, self._ends)
        )
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in normalized], np.int64)
        )
        self.offsets = np.searchsorted(self._starts, text_starts)

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of the text at the given index."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def text_of_word(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def spelled(self, word_indices: np.ndarray) -> list[str]:
        """Return the normalized words at the given indices as strings."""
        spans = zip(
            self._starts[word_indices].tolist(), self._ends[word_indices].tolist()
        )
        return [self._text[start:end] for start, end in spans]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each 64-bit value using the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _powers(count: int) -> np.ndarray:
    """Return powers 1 through ``count`` of the base and of its inverse, modulo 2**64."""
    bases = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
    return np.repeat(bases, count, axis=1).cumprod(axis=1)


@cache
def _character_kinds() -> np.ndarray:
    code_point_bytes = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    characters = code_point_bytes.decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(characters), _SEPARATOR, np.uint8)
    patterns = {
        _LETTER: r"[\p{L}\p{N}\p{M}]+",
        _WORD_ALONE: r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+",
    }
    for kind, pattern in patterns.items():
        for match in regex.finditer(pattern, characters):
            kinds[match.start() : match.end()] = kind
    return kinds
