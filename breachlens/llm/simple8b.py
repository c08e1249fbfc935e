"""Simple-8b integer compression, which bit-packs ids into 64-bit words (Anh and Moffat, 2010).

The top four bits of a word select the slot layout of the other sixty. A slot stores id + 1, or
zero as an escape code for a large id, which is stored in a separate list so that it doesn't widen
adjacent slots. Zero-width slots encode runs of id 0. Words never cross block boundaries, so all
blocks are encoded in parallel and each can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

BLOCK_IDS = 1024
# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
# For ids this large, widening the slots costs more than a 32-bit entry in the escape list.
FIRST_ESCAPED_ID = 2**20 - 1

_SELECTOR_SHIFT = np.uint64(60)
_ESCAPE, _RUN = 0, 1
_BITS_NEEDED = np.frexp(np.arange(FIRST_ESCAPED_ID + 1))[1].astype(np.uint8)
_BITS_NEEDED[[_ESCAPE, _RUN]] = 1, 0


class PackedBlocks(NamedTuple):
    """Encoded ids. Each offset array holds the block starts, then the end of the last block."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedBlocks:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
    escape_indices = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    codes = ids.astype(np.uint32) + 1
    codes[escape_indices] = _ESCAPE
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    best_selectors = _densest_selectors(codes)

    is_word_start = np.zeros(len(ids), bool)
    pos, end = block_offsets[:-1], block_offsets[1:]
    while len(pos):
        is_word_start[pos] = True
        pos = pos + SLOTS[best_selectors[pos]]
        pos, end = pos[pos < end], end[pos < end]
    word_starts = np.flatnonzero(is_word_start)

    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in _non_run_selectors(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            codes[word_starts[word_indices] + slots] << shifts
        )
    return PackedBlocks(
        words,
        np.searchsorted(word_starts, block_offsets),
        ids[escape_indices],
        np.searchsorted(escape_indices, block_offsets),
    )


def unpack(
    packed: PackedBlocks, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the ids in a range of blocks (all blocks by default)."""
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    escapes = packed.escapes[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    slot_counts = SLOTS[selectors]
    word_starts = np.cumsum(slot_counts) - slot_counts
    codes = np.full(slot_counts.sum(), _RUN, np.uint32)
    for selector in _non_run_selectors(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        mask = np.uint64(2 ** int(SLOT_BITS[selector]) - 1)
        codes[word_starts[word_indices] + slots] = words[word_indices] >> shifts & mask
    ids = codes - 1
    ids[codes == _ESCAPE] = escapes
    return ids


def _non_run_selectors(selectors: np.ndarray) -> np.ndarray:
    """Return the distinct selectors in use, excluding run-length selectors."""
    return np.flatnonzero(np.bincount(selectors, minlength=len(SLOTS)) * SLOT_BITS)


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and bit offset of each slot as column vectors."""
    slots = np.arange(SLOTS[selector])[:, None]
    return slots, (slots * SLOT_BITS[selector]).astype(np.uint64)


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most ids within the block."""
    sentinel_width = np.iinfo(np.uint8).max
    widths = _BITS_NEEDED.take(codes)
    max_widths = np.pad(
        widths, (0, -len(codes) % BLOCK_IDS), constant_values=sentinel_width
    )
    max_widths = max_widths.reshape(-1, BLOCK_IDS)
    selectors = np.full(max_widths.shape, len(SLOTS) - 1, np.uint8)
    # Each selector has at most twice the slots of the next, so two of the smaller windows cover it.
    for selector in range(len(SLOTS) - 2, -1, -1):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        fits = max_widths <= SLOT_BITS[selector]
        if not fits.any():
            break
        selectors[:, : max_widths.shape[1]] -= fits
    return selectors.ravel()
