"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), plus an n-gram seed index.

A tile is a contiguous word sequence shared by a benchmark item and a document. Tiles are selected
longest first and never overlap in either text. Tile order is ignored, so a passage with reordered
sentences gets the same coverage as the original.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from breachlens.llm.arrays import lengths_to_offsets, concat_ranges
from breachlens.llm.words import RollingHashes, Words

# Seeds that occur more often than this across all items are treated as template boilerplate.
_TEMPLATE_OCCURRENCES = 32


class Tile(NamedTuple):
    """A matching span: its start offsets in the item and document, and its length in words."""

    item_start: int
    doc_start: int
    words: int


class SeedIndex:
    """Inverted index of the items' seeds, the ``min_length``-word n-grams that make up tiles."""

    def __init__(self, items: Sequence[str], min_length: int, min_coverage: float):
        words = Words(items)
        self._words = words.hashes
        self._offsets = words.offsets
        self._shortest = min_length
        self._item_of_word = words.text_of_word().astype(np.int32)
        self._needed = np.ceil(np.round(min_coverage * np.diff(words.offsets), 9))
        positions, seeds = _seeds(words, min_length)
        codes, _ = pd.factorize(seeds)

        # Template seeds would pair every document and item that share the template. If the template
        # alone can't meet an item's threshold, assume it matches and index only the other seeds.
        in_template = np.bincount(codes)[codes] > _TEMPLATE_OCCURRENCES
        self._credit = np.zeros(len(items), np.int64)
        templated_items, n_covered = self._covered(positions[in_template])
        self._credit[templated_items] = n_covered * (
            n_covered < self._needed[templated_items]
        )
        is_indexed = ~in_template | (self._credit[self._item_of_word[positions]] == 0)
        codes, unique_seeds = pd.factorize(seeds[is_indexed])
        self._seeds = pd.Index(unique_seeds)
        self._postings = positions[is_indexed][np.argsort(codes)]
        self._posting_offsets = lengths_to_offsets(np.bincount(codes))

    def matches(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Yield (text index, item index, coverage, tiles) for pairs that meet ``min_coverage``."""
        words = Words(texts)
        positions, seeds = _seeds(words, self._shortest)
        codes = self._seeds.get_indexer(seeds)
        bounds = np.searchsorted(positions[codes >= 0], words.offsets)
        codes = codes[codes >= 0]
        for text_idx in np.flatnonzero(np.diff(bounds)):
            for item_idx in self._candidates(
                np.unique(codes[bounds[text_idx] : bounds[text_idx + 1]])
            ):
                item_words = self._words[
                    self._offsets[item_idx] : self._offsets[item_idx + 1]
                ]
                tiles = greedy_tiles(
                    item_words, words.of_text(text_idx), self._shortest
                )
                if (n_covered := sum(tile.words for tile in tiles)) >= self._needed[
                    item_idx
                ]:
                    yield text_idx, item_idx, n_covered / len(item_words), tiles

    def _candidates(self, codes: np.ndarray) -> np.ndarray:
        """Return items with enough seed coverage, which is an upper bound on tile coverage."""
        starts = self._posting_offsets[codes]
        positions = self._postings[
            concat_ranges(starts, self._posting_offsets[codes + 1] - starts)
        ]
        items, n_covered = self._covered(np.sort(positions))
        return items[n_covered + self._credit[items] >= self._needed[items]]

    def _covered(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return item indices and covered word counts for seed positions in ascending order."""
        newly_covered = np.minimum(
            np.diff(positions, prepend=-self._shortest), self._shortest
        )
        items, starts = np.unique(self._item_of_word[positions], return_index=True)
        return items, np.add.reduceat(newly_covered, starts)


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_length: int) -> list[Tile]:
    """Tile two sequences of word hashes, breaking ties by earliest item, then document, position.

    The search length starts at the item length and is halved down to ``min_length``. Each pass
    marks all tiles of at least that length.
    """
    sequences = _TilingSequence(item), _TilingSequence(document)
    tiles, search_length = [], max(len(item), min_length)
    while True:
        heap = [
            (-match.words, match)
            for match in _maximal_matches(*sequences, search_length)
        ]
        heapq.heapify(heap)
        while heap:
            _, match = heapq.heappop(heap)
            item_unmarked = sequences[0].free[match.item_start :][: match.words]
            doc_unmarked = sequences[1].free[match.doc_start :][: match.words]
            unmarked = item_unmarked & doc_unmarked
            if unmarked.all():
                item_unmarked[:] = doc_unmarked[:] = False
                tiles.append(match)
                continue
            boundaries = np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
            for start, end in boundaries.reshape(-1, 2).tolist():
                if end - start >= search_length:
                    remainder = Tile(
                        match.item_start + start, match.doc_start + start, end - start
                    )
                    heapq.heappush(heap, (-remainder.words, remainder))
        if search_length == min_length or sequences[0].free.sum() < min_length:
            return sorted(tiles)
        search_length = max(search_length // 2, min_length)


class _TilingSequence:
    """The word hashes of an item or document, with a mask of words not yet marked by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.free = np.ones(len(words), bool)
        self._hashes = RollingHashes(words)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = lengths_to_offsets(self.free)
        starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
        return starts, self._hashes.rolling(length)[starts]

    def free_word_before(self, pos: int) -> int | None:
        return int(self.words[pos - 1]) if pos and self.free[pos - 1] else None


def _maximal_matches(
    item: _TilingSequence, document: _TilingSequence, min_length: int
) -> Iterator[Tile]:
    """Yield unmarked matches of at least ``min_length`` words that can't be extended either way."""
    item_starts, item_hashes = item.free_runs(min_length)
    starts_by_hash: dict[int, dict[int | None, list[int]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for pos, ngram_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[ngram_hash][item.free_word_before(pos)].append(pos)
    doc_starts, doc_hashes = document.free_runs(min_length)
    in_item = np.isin(doc_hashes, item_hashes)
    for doc_pos, ngram_hash in zip(
        doc_starts[in_item].tolist(), doc_hashes[in_item].tolist()
    ):
        for prev_word, item_positions in starts_by_hash[ngram_hash].items():
            if prev_word is not None and prev_word == document.free_word_before(
                doc_pos
            ):
                continue
            for item_pos in item_positions:
                if (
                    match_length := _common_prefix_length(
                        item, item_pos, document, doc_pos
                    )
                ) >= min_length:
                    yield Tile(item_pos, doc_pos, match_length)


def _common_prefix_length(
    item: _TilingSequence, item_pos: int, document: _TilingSequence, doc_pos: int
) -> int:
    max_length = min(len(item.words) - item_pos, len(document.words) - doc_pos)
    item_span = slice(item_pos, item_pos + max_length)
    doc_span = slice(doc_pos, doc_pos + max_length)
    is_match = (
        (item.words[item_span] == document.words[doc_span])
        & item.free[item_span]
        & document.free[doc_span]
    )
    return max_length if is_match.all() else int(is_match.argmin())


def _seeds(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of word n-grams that don't cross a text boundary."""
    hashes = RollingHashes(words.hashes).rolling(length)
    text_indices = words.text_of_word()
    positions = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[length - 1 :]
    )
    return positions, hashes[positions]
