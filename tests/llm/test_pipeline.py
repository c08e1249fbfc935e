"""Test the pipeline on a synthetic corpus that exercises every stage."""

import zlib

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from breachlens.llm import queries
from breachlens.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    get_reference_token_ids,
    make_edge_case_rows,
    text,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_labelled_rows
from tests.support import create_arrow_table, assert_rows_equal

CORPUS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "n_chars": "bigint",
    **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
}


def write_corpus(corpus_dir, rows, labels, benchmark_items) -> str:
    documents = [
        {"doc_id": i, "text": content, "n_chars": content and len(content) or None}
        for i, content in rows
    ]
    pq.write_table(
        create_arrow_table(CORPUS_SCHEMA, documents), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(LABEL_SCHEMA, labels), corpus_dir / "labels.parquet"
    )
    benchmark = create_arrow_table(
        {"item_id": "bigint", "text": "string"}, benchmark_items
    )
    pq.write_table(benchmark, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    examples = [
        (1000 + n, content, toxic) for n, content, toxic in generate_labelled_rows(400)
    ]
    toxic_original = (20, f"grox zibbet {text(5000, 100)}")
    duplicates = [(21, text(5000, 100)), (22, f"{text(5000, 100)} again")]
    contaminated_row = (23, f"{text(5001, 50)} {text(5002, 20)}")
    pii_row = (24, "Write to jo@example.org now")
    rows = [
        *(row[:2] for row in examples),
        toxic_original,
        *duplicates,
        contaminated_row,
        pii_row,
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, toxic) for doc_id, _, toxic in examples]
    corpus_dir = write_corpus(tmp_path, rows, labels, [(0, text(5002, 20))])
    changes = {
        "toxicity": ({toxic_original, *(row[:2] for row in examples if row[2])}, set()),
        "near_dedup": ({duplicates[1], (4, "")}, set()),
        "decontamination": ({contaminated_row}, set()),
        "pii": ({pii_row}, {(24, "Write to [EMAIL] now")}),
    }
    documents_df, expected = spark.read.parquet(f"{corpus_dir}/documents.parquet"), set(
        rows
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        documents_df = materialize(stage(spark, documents_df, corpus_dir), name)
        removed, added = changes[name]
        expected = expected - removed | added
        assert documents_df.dtypes == list(CORPUS_SCHEMA.items())
        assert {row[:2] for row in documents_df.collect()} == expected
    assert documents_df.count() == len(expected)
    assert documents_df.filter("n_chars != length(text)").isEmpty()
    ids = {
        doc_id: np.array([*get_reference_token_ids(content), 1], "<u4")
        for doc_id, content in expected
    }
    chunks = pack(spark, documents_df, corpus_dir).collect()
    total_tokens = sum(
        len(get_reference_token_ids(content)) + 1 for _, content in expected
    )
    assert sum(chunk.length for chunk in chunks) == total_tokens
    for chunk in (chunk for chunk in chunks if chunk.doc_id == 24):
        assert chunk.ids_crc32 == zlib.crc32(
            ids[24][chunk.start : chunk.start + chunk.length]
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).isEmpty()


def test_build_corpus_writes_token_ids_of_cleaned_documents(spark, tmp_path):
    rows = [
        (1, text(1, 900)),
        (2, text(1, 900)),
        (3, text(3, 20)),
        (4, "Write to jo@example.org"),
    ]
    corpus_dir = write_corpus(tmp_path, rows, [], [(0, text(3, 20))])
    *filter_results, packing_result = corpus_pipeline.build_corpus(
        spark, corpus_dir, f"{corpus_dir}/output"
    )
    assert [result.rows for result in filter_results] == [4, 3, 2, 2]
    ids = {1: [], 4: []}
    for chunk in spark.read.parquet(packing_result.folder).orderBy("start").collect():
        ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert ids == {
        1: [*get_reference_token_ids(text(1, 900)), 1],
        4: [*get_reference_token_ids("Write to [EMAIL]"), 1],
    }


def test_last_stage_returns_token_ids_of_planned_sequences(spark, tmp_path):
    rows = [(1, text(1, 3000)), (2, None), (3, text(3, 20))]
    corpus_dir = write_corpus(tmp_path, rows, [], [])
    _, pack = corpus_pipeline.STAGES[-1]
    sequences_df = pack(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    ids = {doc_id: [] for doc_id, _ in rows}
    for chunk in sequences_df.orderBy("start").collect():
        ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert ids == {
        doc_id: [*get_reference_token_ids(content), 1] for doc_id, content in rows
    }
    assert_rows_equal(
        sequences_df.drop("ids"), queries.packed_sequences(spark, corpus_dir)
    )
