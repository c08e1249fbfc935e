"""Compression-based toxicity classifier.

One Zstandard dictionary is trained on toxic text and one on ordinary text. A window is suspicious
if its compressed size with the toxic dictionary is both small and clearly smaller than with the
ordinary one. A window is a single word padded with spaces: in a wider window, chance matches among
harmless neighbouring words save more bytes than a single abusive word does.

Even a toxic document is mostly harmless words, so the toxic dictionary is trained only on windows
that are significantly associated with toxic documents. The thresholds, and the logistic regression
that maps suspicious window counts to a probability, are calibrated on held-out documents.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard

from breachlens.llm.logistic import fit_logistic, sigmoid
from breachlens.llm.words import RollingHashes, Words

DICTIONARY_BYTES = 2**17
CALIBRATION_FOLDS = 5
# A text is scored by its most toxic run of this many windows, so harmless text can't dilute it.
PASSAGE_WINDOWS = 400
# The lowest level that reliably finds the longest dictionary match.
_COMPRESSION_LEVEL = 9
_BLANKS = " " * 4
_FRAME_OVERHEAD = 9
_MIN_TRAINING_TEXTS = 16
_FALSE_DISCOVERY_RATE = 0.1
_PENALTY = 0.1


class Threshold(NamedTuple):
    """A suspicious window's maximum size with the toxic dictionary and minimum bytes saved."""

    toxic_bytes: int
    saved_bytes: int


_THRESHOLDS = [Threshold(*pair) for pair in product(range(6, 13), range(1, 9))]


class Example(NamedTuple):
    """A labelled text, weighted by the number of corpus texts it represents."""

    text: str
    toxic: bool
    weight: float


@dataclass(frozen=True)
class Windows:
    """The distinct windows in a batch of texts, and each text as a sequence of their indices."""

    distinct: list[bytes]
    series: list[np.ndarray]

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Windows":
        """Split the texts into windows."""
        words = Words(texts)
        codes, distinct = pd.factorize(words.hashes)
        word_indices = np.empty(len(distinct), np.int64)
        word_indices[codes] = np.arange(len(codes))
        windows = [
            f"{_BLANKS}{word}{_BLANKS}".encode() for word in words.spelled(word_indices)
        ]
        return cls(windows, np.split(codes, words.offsets[1:])[:-1])

    def subset(self, mask: np.ndarray) -> "Windows":
        """Return the windows of the texts selected by a boolean mask."""
        return Windows(self.distinct, [self.series[i] for i in np.flatnonzero(mask)])

    def text_counts(self) -> np.ndarray:
        """Return the document frequency of each distinct window."""
        counts = np.zeros(len(self.distinct))
        for codes in self.series:
            counts[codes] += 1
        return counts


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries for toxic and ordinary text."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, toxic: Windows, ordinary: Windows, ordinary_weight: float
    ) -> "Dictionaries":
        """Train both dictionaries. ``ordinary_weight`` is relative to a toxic text's weight."""
        toxic_mask = _select_toxic_windows(
            toxic.text_counts(), ordinary.text_counts(), ordinary_weight
        )
        return cls(
            _train_dictionary(toxic, toxic_mask),
            _train_dictionary(ordinary, ~toxic_mask),
        )

    def count_suspicious(
        self, windows: Windows, thresholds: Sequence[Threshold]
    ) -> np.ndarray:
        """Return the maximum suspicious window count in any passage, per text and threshold."""
        max_bytes, min_saved = np.array(thresholds).T
        present = np.flatnonzero(windows.text_counts())
        sizes = _compressed_sizes(self.toxic, windows, present)
        candidates = present[sizes <= max_bytes.max()]
        sizes = sizes[sizes <= max_bytes.max()]
        saved = _compressed_sizes(self.ordinary, windows, candidates) - sizes
        suspicious = np.zeros((len(windows.distinct), len(thresholds)), bool)
        suspicious[candidates] = (sizes[:, None] <= max_bytes) & (
            saved[:, None] >= min_saved
        )
        any_suspicious = suspicious.any(axis=1)
        counts = np.zeros((len(windows.series), len(thresholds)), np.int64)
        for text_index, codes in enumerate(windows.series):
            if len(positions := np.flatnonzero(any_suspicious[codes])):
                hits = suspicious[codes[positions]]
                cumulative = hits.cumsum(axis=0)
                last_hit = np.searchsorted(positions, positions + PASSAGE_WINDOWS) - 1
                counts[text_index] = (cumulative[last_hit] - cumulative + hits).max(
                    axis=0
                )
        return counts


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, calibrated thresholds and logistic regression coefficients."""

    dictionaries: Dictionaries
    thresholds: list[Threshold]
    coefficients: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "ToxicityModel":
        """Fit the model. If a class is missing, every text gets the same score, at most 0.5."""
        windows, is_toxic, weights = _deduplicate_examples(examples)
        has_both = 0 < is_toxic.sum() < len(is_toxic)
        ordinary_weight = (
            weights[~is_toxic].mean() / weights[is_toxic].mean() if has_both else 1.0
        )
        is_toxic &= has_both

        def train(mask: np.ndarray) -> Dictionaries:
            class_windows = windows.subset(mask & is_toxic), windows.subset(
                mask & ~is_toxic
            )
            return Dictionaries.train(*class_windows, ordinary_weight)

        folds = np.arange(len(is_toxic)) % CALIBRATION_FOLDS
        counts = np.zeros((len(is_toxic), len(_THRESHOLDS)))
        for fold in np.unique(folds):
            holdout = folds == fold
            counts[holdout] = train(~holdout).count_suspicious(
                windows.subset(holdout), _THRESHOLDS
            )

        # Forward selection: the best threshold, then its best complement, e.g. for inflected words.
        selected: list[int] = []
        for _ in range(2):
            candidates = (counts[:, [*selected, i]] for i in range(len(_THRESHOLDS)))
            fits = [
                fit_logistic(
                    _extract_passage_features(windows, n), is_toxic, weights, _PENALTY
                )
                for n in candidates
            ]
            selected.append(int(np.argmin([fit.loss for fit in fits])))
        thresholds = [_THRESHOLDS[i] for i in selected]
        return cls(train(folds >= 0), thresholds, fits[selected[-1]].coefficients)

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic, using all of its windows."""
        windows = Windows.of(texts)
        counts = self.dictionaries.count_suspicious(windows, self.thresholds)
        return sigmoid(_extract_passage_features(windows, counts) @ self.coefficients)


def _deduplicate_examples(
    examples: Sequence[Example],
) -> tuple[Windows, np.ndarray, np.ndarray]:
    """Return the windows, labels and weights of the examples after per-class MinHash deduplication.

    Duplicates would inflate the frequency of their rare words and leak across folds.
    """
    codes: dict[bytes, int] = {}
    seen: set[tuple[bool, int]] = set()
    series, unique_examples = [], []
    for example in examples:
        windows = Windows.of([example.text])
        code_map = np.array(
            [codes.setdefault(w, len(codes)) for w in windows.distinct], np.uint32
        )
        encoded = code_map[windows.series[0]]
        sketch = {
            (example.toxic, h)
            for h in np.sort(RollingHashes(encoded + 1).rolling(8))[:4]
        }
        if seen.isdisjoint(sketch):
            series.append(encoded)
            unique_examples.append(example)
        seen |= sketch
    weights = np.array([example.weight for example in unique_examples], float)
    is_toxic = np.array([example.toxic for example in unique_examples], bool)
    return (
        Windows(list(codes), series),
        is_toxic,
        weights / weights.min(initial=math.inf),
    )


def _select_toxic_windows(
    toxic_counts: np.ndarray, ordinary_counts: np.ndarray, ordinary_weight: float
) -> np.ndarray:
    """Return a mask of the windows that are significantly overrepresented in toxic texts.

    Uses a Benjamini-Hochberg correction, testing each window among those at least as frequent.
    """
    totals = np.maximum(toxic_counts + ordinary_counts, 1)
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (totals * rate))
        for observed, rate in (
            (toxic_counts, base_rate),
            (ordinary_counts, 1 - base_rate),
        )
    )
    num_tests = len(totals) - np.searchsorted(np.sort(totals), totals)
    mostly_toxic = (toxic_counts > ordinary_counts * ordinary_weight) & (
        toxic_counts > totals * base_rate
    )
    scaled_p_values = np.where(
        mostly_toxic, num_tests * np.exp(-log_likelihood_ratio), np.inf
    )
    ranked = np.sort(scaled_p_values)
    critical_values = np.maximum(
        _FALSE_DISCOVERY_RATE * np.arange(1, len(ranked) + 1), 0.5
    )
    return scaled_p_values <= ranked[ranked <= critical_values].max(initial=-1)


def _train_dictionary(windows: Windows, mask: np.ndarray) -> bytes:
    """Train a dictionary on the windows selected by the mask, and trim it to complete windows.

    The trainer splits segments at arbitrary offsets, and a truncated word may be a harmless one.
    """
    samples = [
        b"".join([windows.distinct[code] for code in codes[mask[codes]].tolist()])
        for codes in windows.series
    ]
    samples = [sample for sample in samples if sample] or [2 * _BLANKS.encode()]
    samples *= math.ceil(_MIN_TRAINING_TEXTS / len(samples))
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=1024, d=8, split_point=1.0, accel=2
    )
    padding = _BLANKS.encode()
    valid_windows = set(compress(windows.distinct, mask))
    candidates = dict.fromkeys(
        padding + word + padding for word in dictionary.as_bytes().split()
    )
    return (
        b"".join(window for window in candidates if window in valid_windows)
        or 2 * padding
    )


def _compressed_sizes(
    dictionary: bytes, windows: Windows, codes: np.ndarray
) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    frames = (compressor.compress(windows.distinct[code]) for code in codes.tolist())
    return np.fromiter(map(len, frames), np.int64, len(codes)) - _FRAME_OVERHEAD


def _extract_passage_features(windows: Windows, counts: np.ndarray) -> np.ndarray:
    """Build suspicious window presence, count and density features for each text's top passage."""
    lengths = np.fromiter(map(len, windows.series), float, len(counts))
    per_thousand = 1000 * counts / lengths.clip(1, PASSAGE_WINDOWS)[:, None]
    intercept = np.ones((len(counts), 1))
    return np.hstack([intercept, counts > 0, np.log1p(counts), np.log1p(per_thousand)])
