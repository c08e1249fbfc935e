"""Fixed-size cache of token ids for recently seen words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from breachlens.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges

SLOT_BITS = 20
# A word is cacheable if it is shorter than _KEY_BYTES bytes and has at most _SLOT_IDS token ids.
_KEY_BYTES, _SLOT_IDS = 32, 16
# Key padding masks, indexed by word length. The padding byte 0xFF never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63],
    np.uint64,
)


class WordCache:
    """Direct-mapped cache. Collisions evict the older entry, and lookups compare the full word."""

    def __init__(self, max_token_id: int):
        self._shift = np.uint64(64 - SLOT_BITS)
        self._keys = np.zeros((2**SLOT_BITS, len(_MULTIPLIERS)), np.uint64)
        self._counts = np.zeros(2**SLOT_BITS, np.uint8)
        self._ids = np.zeros(2**SLOT_BITS * _SLOT_IDS, np.min_scalar_type(max_token_id))

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up words and return a cache hit mask and the token ids of the hits."""
        keys, slots, fits_key = self._locate(words)
        is_hit = fits_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        counts = self._counts[slots[is_hit]].astype(np.int64)
        ids = self._ids[concat_ranges(slots[is_hit] * _SLOT_IDS, counts)]
        return is_hit, to_list_array(ids.astype(np.int32), counts)

    def keep(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache the token ids of words within the key and slot size limits."""
        keys, slots, fits_key = self._locate(words)
        offsets = ids.offsets.to_numpy()
        counts = np.diff(offsets)
        cacheable = np.flatnonzero(fits_key & (counts <= _SLOT_IDS))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._keys[slots], self._counts[slots] = keys[selected], counts[selected]
        values = ids.values.to_numpy()[
            concat_ranges(offsets[selected], counts[selected])
        ]
        self._ids[concat_ranges(slots * _SLOT_IDS, counts[selected])] = values

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's key, its slot, and whether the whole word fits in the key."""
        lengths = pc.binary_length(words).to_numpy()
        (joined,) = pc.binary_join(to_list_array(words, [len(words)]), "")
        buffer = np.pad(np.frombuffer(joined.as_buffer(), np.uint8), (0, _KEY_BYTES))
        keys = sliding_window_view(buffer, _KEY_BYTES)[
            lengths_to_offsets(lengths)[:-1]
        ].view(np.uint64)
        keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        slots = (keys @ _MULTIPLIERS >> self._shift).astype(np.int64)
        return keys, slots, lengths < _KEY_BYTES
