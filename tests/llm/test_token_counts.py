"""Test vocabulary encoding and token counts against the ``tokenizers`` library."""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from breachlens.llm import queries
from breachlens.llm.token_counts import count_tokens
from breachlens.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.corpora import (
    create_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
    get_tokenizer_path,
)
from tests.support import get_physical_plan, read_rows

TEXT_FRAGMENTS = [
    "the",
    "The ",
    "'s",
    "'LL",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "É",
    "ß",
    "Σ",
    "İ",
    "!?",
    "42",
]
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=4)
).map("".join)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@settings(deadline=None, max_examples=150, derandomize=True)
def test_ids_and_counts_match_tokenizers_library(name, texts):
    vocabulary = load_vocabulary(get_tokenizer_path(name))
    expected = [get_reference_token_ids(text, name) for text in texts]
    ids, lengths = vocabulary.encode(pa.array(["skipped", *texts])[1:], end_id=2)
    assert ids.tolist() == [
        token for token_ids in expected for token in (*token_ids, 2)
    ]
    assert (lengths - 1).tolist() == list(map(len, expected))
    assert sum(vocabulary.count(pa.array(texts))).tolist() == list(map(len, expected))


def test_whole_tokens_exclude_entries_unreachable_by_merges():
    tokenizer_config = json.loads(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    )
    tokenizer_config["model"]["vocab"]["qzxqzx</w>"] = 50_000
    vocabulary = Vocabulary(json.dumps(tokenizer_config))
    whole_tokens = set(vocabulary.whole_tokens.to_pylist())
    assert b"house" in whole_tokens and b"qzxqzx" not in whole_tokens
    direct_counts, merged_counts = vocabulary.count(pa.array(["House qzxqzx"]))
    assert (direct_counts[0], merged_counts[0]) == (
        1,
        len(get_reference_token_ids("qzxqzx")),
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary(json.dumps({"model": {"type": "Unigram"}, "pre_tokenizer": None}))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_tokens_per_row_without_shuffle(spark, vocabulary, rows):
    counts_df = count_tokens(create_documents_df(spark, rows), vocabulary)
    expected = [
        (i, len((text or "").encode()), len(get_reference_token_ids(text)))
        for i, text in rows
    ]
    assert Counter(row[:3] for row in counts_df.collect()) == Counter(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, vocabulary):
    # The text intentionally contains invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(malformed_df, vocabulary).first().n_tokens == len(
        get_reference_token_ids("a\ufffdb")
    )


def test_query_flags_documents_exceeding_context_length(spark, small):
    rows = read_rows(small, "documents")
    lengths = {row["doc_id"]: len(get_reference_token_ids(row["text"])) for row in rows}
    counts = queries.token_counts(spark, small).collect()
    assert {row.doc_id: row.n_tokens for row in counts} == lengths
    over_limit_ids = {doc_id for doc_id, length in lengths.items() if length > 2048}
    assert (
        over_limit_ids
        and {row.doc_id for row in counts if row.over_limit} == over_limit_ids
    )
