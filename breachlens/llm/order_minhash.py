"""Order MinHash (Marçais et al., 2019), with banded alignment to verify candidate pairs.

Each text is represented as a sequence of shingles. Similarity is one minus the shingle-level edit
distance divided by the length of the longer sequence. Unlike set overlap, this measure is sensitive
to shingle order and repetition.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from breachlens.llm.arrays import lengths_to_offsets
from breachlens.llm.words import mix64

# Maximum number of matrix cells to process per batch.
_MATRIX_CELLS = 2**20


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and LSH candidate generation for near-duplicate detection.

    Texts with a similarity of 0.8 share at least two thirds of their shingles, so with the defaults
    about one such pair in 75,000 fails to collide in any band.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text becomes a single shingle.
        similarity: Minimum similarity for two texts to be near duplicates.
        minima: Number of shingles sampled per band.
        bands: Number of independent samples. Texts that collide in any band are candidates.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    minima: int = 3
    bands: int = 32

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute a text's shingle hashes from the low 32 bits of its word hashes."""
        if not len(word_hashes):
            return np.empty(0, np.uint64)
        weights = self._constants[: min(self.shingle_words, len(word_hashes))]
        return mix64(
            np.correlate(word_hashes.astype(np.uint32).astype(np.uint64), weights)
        )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Compute one LSH key per band from its lowest-ranked shingles, taken in text order.

        Each shingle is hashed with its occurrence number, so repeats are sampled independently. A
        text with no shingles has no keys.
        """
        if not len(shingles):
            return np.empty(0, np.int64)
        occurrence_hashes = mix64(shingles + _occurrence_numbers(shingles)).astype(
            np.uint32
        )
        bands_per_batch = math.ceil(_MATRIX_CELLS / len(shingles))
        sampled = np.empty((self.bands, min(self.minima, len(shingles))), np.int64)
        for start in range(0, self.bands, bands_per_batch):
            bands = slice(start, min(start + bands_per_batch, self.bands))
            ranks = self._constants[bands, None].astype(np.uint32) * occurrence_hashes
            for positions in sampled[bands].T:
                positions[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), positions] = np.iinfo(np.uint32).max
        sampled.sort()
        keys = shingles[sampled] @ self._constants[: sampled.shape[1]]
        return (keys + self._constants[: self.bands]).view(np.int64)

    def are_similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check if two shingle sequences are similar, widening the alignment band as needed."""
        max_length = max(len(a), len(b))
        max_edits = max_length - math.ceil(round(self.similarity * max_length, 9))
        band_width = 128
        while band_width < max_edits:
            if banded_distance(a, b, band_width) <= band_width:
                return True
            band_width *= 4
        return banded_distance(a, b, max_edits) <= max_edits

    def join_components(
        self, texts: Sequence[np.ndarray], components: np.ndarray, is_probe: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield enough similar (probe, target) pairs to form the same components as all such pairs.

        Alignment is skipped for texts that are already in the same component or share too few
        shingles to be similar. All texts must be non-empty.
        """
        components = components.copy()
        lengths = np.array([len(text) for text in texts])
        offsets = lengths_to_offsets(lengths)
        codes, uniques = pd.factorize(np.concatenate(texts))
        for probe in np.flatnonzero(is_probe):
            in_probe = np.zeros(len(uniques), np.int32)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = 1
            overlap = np.minimum(
                np.add.reduceat(in_probe[codes], offsets[:-1]), lengths[probe]
            )
            upper_bound = overlap / np.maximum(lengths, lengths[probe])
            targets = np.flatnonzero((upper_bound >= self.similarity) & ~is_probe)
            targets = targets[np.argsort(-upper_bound[targets], kind="stable")]
            while len(targets := targets[components[targets] != components[probe]]):
                target, targets = targets[0], targets[1:]
                if self.are_similar(texts[probe], texts[target]):
                    components[components == components[target]] = components[probe]
                    yield probe, target

    @cached_property
    def _constants(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the shingle hashes to rank them for one band."""
        count = max(self.bands, self.shingle_words, self.minima)
        return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def banded_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """Return the edit distance of two sequences, or some value above ``limit`` if it exceeds that.

    Only diagonals reachable by an alignment within the limit are computed. Each column of the band
    is stored as bit vectors of the deltas between adjacent cells (Myers, 1999; Hyyrö, 2003).
    """
    if len(a) < len(b):
        a, b = b, a
    distance = len(a) - len(b)
    if distance > limit:
        return distance
    slack = (limit - distance) // 2
    width = distance + 2 * slack + 1
    band_mask = (1 << width) - 1
    final_diag_bit = 1 << distance + slack
    vert_neg = (1 << slack) - 1
    vert_pos = band_mask ^ vert_neg
    for match_mask in _band_match_masks(a, b, slack, width):
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & final_diag_bit:
            distance += 1
            if distance > limit:
                break
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        vert_pos = diag_zero & vert_pos | band_mask ^ (diag_zero >> 1 | horiz_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance


def _band_match_masks(
    a: np.ndarray, b: np.ndarray, slack: int, width: int
) -> Iterator[int]:
    """For each value of ``b``, yield a bitmask of its matching positions in ``a`` within the band."""
    codes, _ = pd.factorize(np.concatenate([a, b]))
    padding = np.full(slack + 1, -1)
    bands = sliding_window_view(
        np.concatenate([padding[1:], codes[: len(a)], padding]), width
    )
    columns_per_batch = math.ceil(_MATRIX_CELLS / width)
    row_bytes = math.ceil(width / 8)
    for start in range(0, len(b), columns_per_batch):
        values = codes[len(a) + start :][:columns_per_batch, None]
        packed = np.packbits(
            bands[start : start + len(values)] == values, 1, "little"
        ).tobytes()
        for offset in range(0, len(packed), row_bytes):
            yield int.from_bytes(packed[offset : offset + row_bytes], "little")


def _occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    ranks = np.arange(len(values), dtype=np.uint64)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[order[1:]] != values[order[:-1]]
    occurrences = np.empty_like(ranks)
    occurrences[order] = ranks - np.maximum.accumulate(ranks * is_first)
    return occurrences
