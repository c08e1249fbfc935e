"""Tests that cached words are not re-encoded and their token IDs match the reference tokenizer."""

import copy
from unittest import mock

import pyarrow as pa
import pytest

from breachlens.llm import word_cache
from tests.llm.corpora import get_reference_token_ids, make_edge_case_rows, text


def test_words_cached_in_earlier_batch_are_not_merged_again(vocabulary):
    vocab_copy = copy.copy(vocabulary)
    texts = pa.array(["zorbleflax quintharp, zorbleflax"])
    with mock.patch.object(vocab_copy, "_merge", wraps=vocab_copy._merge) as merge_spy:
        first_ids, second_ids = (
            vocab_copy.encode(texts, 2)[0].tolist() for _ in range(2)
        )
    assert first_ids == second_ids
    assert [len(call.args[0]) for call in merge_spy.call_args_list] == [2, 0]


@pytest.mark.parametrize("slot_bits", [1, 6, 20])
def test_slot_collisions_and_shared_prefixes_do_not_change_token_ids(
    vocabulary, monkeypatch, slot_bits
):
    monkeypatch.setattr(word_cache, "SLOT_BITS", slot_bits)
    # Synthetic words both shorter and longer than a cache slot's capacity, some ending in NUL.
    words = [
        char * n + suffix
        for char in "a7é\0"
        for n in range(40)
        for suffix in ("", "b", "\0")
    ]
    texts = [*words, text(1, 300), *(doc or "" for _, doc in make_edge_case_rows())]
    vocab_copy = copy.copy(vocabulary)
    for batch in (texts[::2], texts, texts[::-1], [""]):
        ids, lengths = vocab_copy.encode(pa.array(batch), 2)
        expected = [[*get_reference_token_ids(doc), 2] for doc in batch]
        assert ids.tolist() == [token for tokens in expected for token in tokens]
        assert lengths.tolist() == list(map(len, expected))
