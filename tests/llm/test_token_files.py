"""Test Simple-8b against a word-by-word reference encoder, and verify token file round trips."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from breachlens.llm import queries, simple8b, token_files
from breachlens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    create_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
    text,
)
from tests.support import read_rows

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 400)), max_size=12)


def generate_token_ids(runs: list[tuple[int, int]]) -> np.ndarray:
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, length) for bits, length in runs]
    return np.concatenate([[], *parts]).astype(np.uint32)


def pack_ids_reference(ids: list[int]) -> list[int]:
    codes = [0 if value >= simple8b.FIRST_ESCAPED_ID else value + 1 for value in ids]
    words = []
    while codes:
        for selector, (slots, bits) in enumerate(
            zip(simple8b.SLOTS, simple8b.SLOT_BITS.tolist())
        ):
            slot_codes = codes[:slots]
            if len(slot_codes) == slots and all(
                c < 2**bits if bits else c == 1 for c in slot_codes
            ):
                payload = (
                    sum(code << bits * slot for slot, code in enumerate(slot_codes))
                    if bits
                    else 0
                )
                words.append(selector << 60 | payload)
                codes = codes[slots:]
                break
    return words


@given(RUNS)
@settings(deadline=None, max_examples=60, derandomize=True)
def test_blocks_encode_greedily_and_decode_independently(runs):
    ids = generate_token_ids(runs)
    packed = simple8b.pack(ids)
    assert simple8b.unpack(packed).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        block_token_ids = ids[start : start + simple8b.BLOCK_IDS].tolist()
        words = packed.words[
            packed.word_offsets[block] : packed.word_offsets[block + 1]
        ]
        assert words.tolist() == pack_ids_reference(block_token_ids)
        assert simple8b.unpack(packed, block, block + 1).tolist() == block_token_ids


def test_large_id_is_escaped_without_widening_slots():
    packed = simple8b.pack(np.array([5] * 7 + [2**32 - 1] + [5] * 12, np.uint32))
    assert (len(packed.words), packed.escapes.tolist()) == (1, [2**32 - 1])


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip_in_ascending_order(spark, vocabulary, tmp_path, as_if_large, rows):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(spark, rows), output_dir, vocabulary, end_id=2**31 - 1
    )
    loaded_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in loaded_rows
    ]
    assert Counter(actual) == Counter(
        (i, *get_reference_token_ids(content), 2**31 - 1) for i, content in rows
    )
    assert [row.doc_id for row in loaded_rows] == sorted(
        (i for i, _ in rows), key=lambda i: i or 99
    )
    assert [row.start for row in loaded_rows] == [
        0,
        *accumulate(row.n_tokens for row in loaded_rows),
    ][:-1]


def test_multi_segment_file_is_split_across_partitions(
    spark, vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "ENCODING_SLICE_BYTES", 2_000)
    rows = [(seed, text(seed, 200)) for seed in range(40)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(spark, rows), output_dir, vocabulary, end_id=2
    )
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    loaded_rows = (
        read_token_files(reader_session, output_dir)
        .selectExpr("*", "spark_partition_id() task")
        .collect()
    )
    assert len({row.task for row in loaded_rows}) > 3
    actual = sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in loaded_rows
    )
    assert actual == [
        (doc_id, [*get_reference_token_ids(content), 2]) for doc_id, content in rows
    ]


def test_rejects_corrupted_segment(spark, vocabulary, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, text(1, 50))]),
        str(tmp_path / "whole"),
        vocabulary,
        2,
    )
    (tmp_path / "damaged").mkdir()
    for file in (tmp_path / "whole").glob("[!.]*"):
        # Intentionally corrupt one byte of each token file.
        content = bytearray(file.read_bytes())
        if file.suffix == token_files.EXTENSION:
            content[-40] ^= 1
        (tmp_path / "damaged" / file.name).write_bytes(content)
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_query_returns_offsets_and_checksums(spark, small):
    expected, start = [], 0
    for row in sorted(read_rows(small, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*get_reference_token_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_stream(spark, small).collect()) == expected
