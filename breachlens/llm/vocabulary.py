"""Byte-level BPE with a whole-token fast path. Produces the same ids as ``tokenizers``.

A vocabulary entry does not always encode to its own token, because earlier merges may split it
differently. Each entry is therefore verified once, before any job runs. Pre-tokens that match a
verified entry are looked up directly; the rest are deduplicated per slice of texts and merged.
Each worker also caches the ids of recent words, so most words in a slice skip encoding entirely.
"""

import json
import re
import string
from collections.abc import Callable
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from breachlens.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from breachlens.llm.word_cache import WordCache

# Larger slices contain more duplicate words, which are encoded only once.
ENCODING_SLICE_BYTES = 2 * 2**20
# Longer pre-tokens are too rare to benefit from vectorized merging.
_MAX_MATRIX_WIDTH = 48
_POSITION_BITS = _MAX_MATRIX_WIDTH.bit_length()

# The byte-level alphabet: printable bytes map to themselves, the rest to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_TO_SYMBOL = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_TO_BYTE = {symbol: byte for byte, symbol in _TO_SYMBOL.items()}
# This byte never occurs in valid UTF-8, so it can mark a pre-token as a special token.
_SPECIAL = b"\xff"

# Most words are Latin or Cyrillic letters plus trailing punctuation, split without ``tokenizers``.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žЀ-џ"
_PLAIN_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = (
    f"^(?P<letters>[{_PLAIN_LETTERS}]*)(?P<marks>[{re.escape(_PLAIN_PUNCTUATION)}]*)$"
)

_ToLists = Callable[[pa.Array], pa.ListArray]


class Vocabulary:
    """A byte-level BPE tokenizer that works on Arrow arrays of texts without nulls.

    It adds no special token, but reads one that is spelled out in a text as that token.

    Attributes:
        whole_tokens: The strings that are proven to encode as one token, as bytes.
    """

    def __init__(self, tokenizer_json: str):
        """Load a ``tokenizers`` JSON definition and verify which entries encode as one token."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        if model.get("type", "BPE") != "BPE" or "ByteLevel" not in str(
            config["pre_tokenizer"]
        ):
            raise ValueError("Only byte-level BPE tokenizers are supported")
        self._library = Tokenizer.from_str(tokenizer_json)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        symbols = _to_symbols(bytes(range(256)))
        # The ids of all bytes in non-final position, followed by their end-of-word variants.
        symbol_ids = [vocab[symbol + end] for end in ("", suffix) for symbol in symbols]
        self._symbol_ids = np.array(symbol_ids, np.int32)

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        right_ids, left_ids = np.meshgrid(self._symbol_ids, self._symbol_ids)
        self._symbol_ranks = self._ranks(left_ids.ravel(), right_ids.ravel())

        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._largest_id = max(*vocab.values(), *special.values())
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        verified = {
            _SPECIAL + content.encode(): token_id
            for content, token_id in special.items()
        }
        for entry, token_id in vocab.items():
            if entry not in special and self._merge_alone(
                entry.removesuffix(suffix)
            ) == [token_id]:
                verified[_to_bytes(entry.removesuffix(suffix))] = token_id
        self.whole_tokens = pa.array(verified.keys(), pa.binary())
        self._whole_ids = pa.array(
            [[token_id] for token_id in verified.values()], pa.list_(pa.int32())
        )
        self._by_words = self._cuts_like_plain_words()

    def __getstate__(self) -> dict:
        """Exclude the process-local word cache when pickling."""
        return {
            name: value for name, value in vars(self).items() if name != "_recent_words"
        }

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text counts."""
        encoded = _flat_map(self._words(texts), self._word_ids)
        offsets = encoded.offsets.to_numpy()
        return (
            np.insert(encoded.values.to_numpy(), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token counts from direct lookup and from BPE merging."""

        def count_tokens(pre_tokens: pa.Array) -> np.ndarray:
            is_whole = self._is_whole(pre_tokens)
            merged = np.zeros(len(is_whole), np.int32)
            merged[~is_whole] = self._merge(
                pre_tokens.filter(~is_whole)
            ).value_lengths()
            return np.stack([is_whole, merged])

        direct, merged = _sum_per_list(
            self._words(texts),
            lambda words: _sum_per_list(self._pre_tokens(words), count_tokens),
        )
        return direct, merged

    def _cuts_like_plain_words(self) -> bool:
        """Check whether the tokenizer drops whitespace, lowercases and splits off punctuation."""
        letters = "".join(
            re.findall(f"[{_PLAIN_LETTERS}]", "".join(map(chr, range(0x500))))
        )
        words = [letters + _PLAIN_PUNCTUATION, *letters, *_PLAIN_PUNCTUATION]
        expected = self._cut_by_library(pa.array([string.whitespace.join(words)]))
        return expected.values.equals(_split_plain_words(pa.array(words)).values)

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into parts that can be encoded independently."""
        if self._by_words:
            return pc.ascii_split_whitespace(texts)
        return to_list_array(texts, np.ones(len(texts), np.int64))

    @cached_property
    def _recent_words(self) -> WordCache:
        return WordCache(self._largest_id)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        def encode_and_cache(cache_misses: pa.Array) -> pa.ListArray:
            ids = _flat_map(self._pre_tokens(cache_misses), self._ids)
            self._recent_words.keep(cache_misses, ids)
            return ids

        is_cached, cached_ids = self._recent_words.recall(words)
        return _map_by_mask(words, is_cached, lambda _: cached_ids, encode_and_cache)

    def _pre_tokens(self, words: pa.Array) -> pa.ListArray:
        is_plain = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & self._by_words
        )
        return _map_by_mask(words, is_plain, _split_plain_words, self._cut_by_library)

    def _cut_by_library(self, words: pa.Array) -> pa.ListArray:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer

        def pre_tokenize(word: str) -> list[bytes]:
            pre_tokens = []
            for index, part in enumerate(self._special_pattern.split(word)):
                if index % 2:
                    pre_tokens.append(_SPECIAL + part.encode())
                else:
                    text = normalizer.normalize_str(part) if normalizer else part
                    pre_tokens += [
                        _to_bytes(p) for p, _ in pre_tokenizer.pre_tokenize_str(text)
                    ]
            return pre_tokens

        return pa.array(map(pre_tokenize, words.to_pylist()), pa.list_(pa.binary()))

    def _is_whole(self, pre_tokens: pa.Array) -> np.ndarray:
        return np.asarray(pc.is_in(pre_tokens, self.whole_tokens))

    def _ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        indices = pc.index_in(pre_tokens, self.whole_tokens)
        ids = self._whole_ids.take(indices.drop_null())
        return _map_by_mask(
            pre_tokens, np.asarray(indices.is_valid()), lambda _: ids, self._merge
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        def merge_sequentially(oversized: pa.Array) -> pa.ListArray:
            merged = [
                self._merge_alone(_to_symbols(content))
                for content in oversized.to_pylist()
            ]
            return pa.array(merged, pa.list_(pa.int32()))

        is_short = pc.binary_length(pre_tokens).to_numpy() <= _MAX_MATRIX_WIDTH
        return _map_by_mask(
            pre_tokens, is_short, self._merge_side_by_side, merge_sequentially
        )

    def _merge_alone(self, symbols: str) -> list[int]:
        return [token.id for token in self._library.model.tokenize(symbols)]

    def _merge_side_by_side(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE merges, batching pre-tokens of equal length into a matrix.

        Each merge moves a pre-token to the next narrower matrix. Its pair ranks are carried over,
        so only the two pairs adjacent to the merge are looked up again.
        """
        lengths = pc.binary_length(pre_tokens).to_numpy()
        offsets = lengths_to_offsets(lengths)
        symbols = np.frombuffer(pre_tokens.buffers()[2], np.uint8, offsets[-1]).astype(
            np.int64
        )
        symbols[offsets[1:] - 1] += 256
        ids = self._symbol_ids.take(symbols)
        initial_ranks = self._symbol_ranks.take(
            symbols[:-1] * len(self._symbol_ids) + symbols[1:]
        )
        counts = lengths.copy()
        max_width = lengths.max(initial=1)
        active = np.empty(0, np.int64)
        matrix = np.empty((max_width, 0), np.int32)
        ranks = matrix[1:]
        for width in range(max_width, 1, -1):
            incoming = np.flatnonzero(lengths == width)
            positions = np.arange(width, dtype=np.int32)[:, None]
            active = np.concatenate([active, incoming])
            indices = offsets[incoming] + positions
            matrix = np.hstack([matrix, ids.take(indices)])
            ranks = np.hstack([ranks, initial_ranks.take(indices[:-1])])
            best = (ranks << _POSITION_BITS | positions[:-1]).min(axis=0)
            can_merge = best >> _POSITION_BITS < len(self._pairs)
            done = np.flatnonzero(~can_merge)
            pending = np.flatnonzero(can_merge)
            ids[offsets[active[done]] + positions] = matrix.take(done, axis=1)
            counts[active[done]] = width
            active, best = active[pending], best[pending]
            pos = best & 2**_POSITION_BITS - 1
            merged = self._merged_ids.take(best >> _POSITION_BITS)
            matrix = _drop_position(matrix.take(pending, axis=1), pos)
            ranks = _drop_position(ranks.take(pending, axis=1), pos)
            flat_pos = pos.astype(np.int64) * len(pos) + np.arange(len(pos))
            matrix.put(flat_pos, merged)
            adjacent = np.concatenate(
                [flat_pos[pos > 0] - len(pos), flat_pos[pos < width - 2]]
            )
            ranks.put(
                adjacent,
                self._ranks(matrix.take(adjacent), matrix.take(adjacent + len(pos))),
            )
        counts[active] = 1
        ids[offsets[active]] = matrix.ravel()
        return to_list_array(ids[concat_ranges(offsets[:-1], counts)], counts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Pairs with no merge rule rank last."""
        indices = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.minimum(indices.view(np.uint64), len(self._pairs)).astype(np.int32)


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``tokenizers`` file. Executors don't need access to the file."""
    return Vocabulary(Path(path).read_text(encoding="utf-8"))


def _to_symbols(content: bytes) -> str:
    return content.decode("latin-1").translate(_TO_SYMBOL)


def _to_bytes(symbols: str) -> bytes:
    return symbols.translate(_TO_BYTE).encode("latin-1")


def _split_plain_words(words: pa.Array) -> pa.ListArray:
    """Split each plain word into lowercased letters and punctuation, dropping empty parts."""
    lowered = pc.utf8_lower(words)
    letter_bytes = pc.binary_length(
        pc.ascii_rtrim(lowered, _PLAIN_PUNCTUATION)
    ).to_numpy()
    lengths = np.stack(
        [letter_bytes, pc.binary_length(lowered).to_numpy() - letter_bytes], axis=1
    )
    offsets = lengths_to_offsets(lengths[lengths > 0]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), lowered.buffers()[2]]
    pre_tokens = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return to_list_array(pre_tokens, np.count_nonzero(lengths, axis=1))


def _drop_position(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Drop one element from each column. Multiplying by a mask is faster than branching."""
    is_before = np.arange(len(matrix) - 1, dtype=np.int32)[:, None] < positions
    return matrix[1:] + (matrix[:-1] - matrix[1:]) * is_before


def _flat_map(lists: pa.ListArray, func: _ToLists) -> pa.ListArray:
    """Flat-map ``func`` over each list, evaluating each distinct item only once."""
    items = lists.values.dictionary_encode()
    expanded = func(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(lists.offsets), expanded.values
    )


def _sum_per_list(
    lists: pa.ListArray, func: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to the items and sum each row of its output per list."""
    items = lists.values.dictionary_encode()
    indices = items.indices.to_numpy()
    offsets = lists.offsets.to_numpy()
    return np.stack(
        [
            np.diff(lengths_to_offsets(row[indices])[offsets])
            for row in func(items.dictionary)
        ]
    )


def _map_by_mask(
    items: pa.Array, mask: np.ndarray, if_true: _ToLists, if_false: _ToLists
) -> pa.ListArray:
    """Apply ``if_true`` where the mask is set and ``if_false`` elsewhere, preserving item order."""
    combined = pa.concat_arrays(
        [if_true(items.filter(mask)), if_false(items.filter(~mask))]
    )
    return combined.take(
        np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1
    )
