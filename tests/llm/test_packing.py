"""Test power-of-two sequence packing against a reference that chunks each document in a loop."""

import zlib
from collections import Counter

import numpy as np
import pytest

from breachlens.llm import packing, queries
from tests.llm.corpora import (
    create_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
    text,
)
from tests.support import read_rows


def chunk_documents_reference(rows, max_length):
    for doc_id, content in rows:
        ids = np.array([*get_reference_token_ids(content), 1], "<u4")
        start = 0
        while start < len(ids):
            length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
            yield doc_id, start, length, len(ids), ids[start : start + length].tobytes()
            start += length


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_each_token_is_packed_once_in_correct_length_bucket(
    spark, vocabulary, as_if_large, rows
):
    chunks_df = packing.split_into_chunks(
        create_documents_df(spark, rows), vocabulary, end_id=1, max_length=512
    )
    sequences = (
        packing.assign_length_buckets(chunks_df).orderBy("sequence_id").collect()
    )
    assert Counter((*row[:4], bytes(row.ids)) for row in sequences) == Counter(
        chunk_documents_reference(rows, 512)
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [2**row.bucket for row in sequences] == sorted(
        row.length for row in sequences
    )


def test_order_depends_on_seed_not_partitioning(spark, vocabulary):
    documents_df = create_documents_df(
        spark, [(seed, text(seed, 20)) for seed in range(30)]
    )
    chunks_df = packing.split_into_chunks(
        documents_df, vocabulary, end_id=1, max_length=16
    )
    baseline, repartitioned, reseeded = (
        sorted(
            packing.assign_length_buckets(
                chunks_df.repartition(num_partitions), seed
            ).collect()
        )
        for num_partitions, seed in ((1, 0), (5, 0), (1, 1))
    )
    assert baseline == repartitioned != reseeded


def test_identical_chunks_are_spread_across_partitions_and_keep_input_columns(
    spark, as_if_large
):
    conflicting_columns = [
        f"'own' AS {name}" for name in ("draw", "serial", "bucket", "sequence_id")
    ]
    sequences_df = packing.assign_length_buckets(
        spark.range(4000).selectExpr("4L AS length", *conflicting_columns)
    )
    assert sorted(sequences_df.collect()) == [
        (4, "own", "own", 2, n) for n in range(4000)
    ]
    assert len(sequences_df.inputFiles()) == 8


def test_max_length_must_be_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        packing.split_into_chunks(
            create_documents_df(spark, []), vocabulary, end_id=1, max_length=1000
        )


def test_query_plans_sequences_without_padding(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    chunks = chunk_documents_reference(rows, 2048)
    expected = [
        (*span, zlib.crc32(ids), doc_tokens) for *span, doc_tokens, ids in chunks
    ]
    plan = queries.packed_sequences(spark, small).collect()
    assert sorted(row[:5] for row in plan) == sorted(expected)
    assert len({row.sequence_id for row in plan if row.offset == 0}) == len(plan)
