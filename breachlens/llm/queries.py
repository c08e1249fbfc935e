"""Corpus operators with production settings, run against a directory of Parquet tables."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from breachlens.llm import near_duplicates, packing, token_files, warc
from breachlens.llm.corpus import read_table
from breachlens.llm.decontamination import flag_contamination
from breachlens.llm.pii import find_personal_data
from breachlens.llm.pii_labelers import BASE_ENTITY_TYPES
from breachlens.llm.token_counts import count_tokens
from breachlens.llm.toxicity import predict_toxicity, train_toxicity_model
from breachlens.llm.toxicity_model import ToxicityModel
from breachlens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from breachlens.llm.vocabulary import Vocabulary, load_vocabulary
from breachlens.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# End-of-document token ids for token files and packed sequences, respectively.
STREAM_END_ID = 2
SEQUENCE_END_ID = 1
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to Zstandard WARC with HTML deduplication, then read them back and index them."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, sf_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def token_stream(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Round-trip documents through Simple-8b token files and return their offsets and checksums."""
    token_dir = scratch_folder(spark, "tokens")
    documents = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        documents, token_dir, _resolve_vocabulary(tokenizer), STREAM_END_ID
    )
    tokens_df = token_files.read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), _resolve_vocabulary(tokenizer)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    score = predict_toxicity(spark, toxicity_model(spark, sf_dir))
    scored_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels table, holding out a third for testing."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_table(spark, sf_dir, "documents"), train_labels)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item and identify the item."""
    documents = read_table(spark, sf_dir, "documents")
    return flag_contamination(documents, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base entity types."""
    pii_df = find_personal_data(read_table(spark, sf_dir, "documents"))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(entity_type: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == entity_type)
        return size(spans).cast("bigint").alias(f"n_{entity_type}")

    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_ENTITY_TYPES),
        sha2(format_spans(F.filter("spans", lambda span: span.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, sf_dir, "documents")
    ).drop("document")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to similarity to rule-matched URLs."""
    return classify_urls(read_table(spark, sf_dir, "pages"), URL_RULES).drop("url")


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Split all documents into training sequences with power-of-two lengths."""
    return sequence_plan(read_table(spark, sf_dir, "documents"), tokenizer)


def training_sequences(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return the rows of ``sequence_plan`` with their token ``ids``."""
    return _build_sequences(documents, tokenizer, "ids")


def sequence_plan(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Map each sequence to a document's token range. A chunk fills its sequence from offset 0."""
    return _build_sequences(documents, tokenizer)


def _build_sequences(
    documents: DataFrame, tokenizer: str | None, *extra_cols: str
) -> DataFrame:
    chunks = packing.split_into_chunks(
        documents, _resolve_vocabulary(tokenizer), SEQUENCE_END_ID, CONTEXT_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunks = chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *extra_cols
    )
    bucketed_df = packing.assign_length_buckets(chunks, carry=extra_cols)
    offset = lit(0).cast("bigint").alias("offset")
    return bucketed_df.select(
        *bucketed_df.drop("bucket", *extra_cols).columns, offset, "bucket", *extra_cols
    )


def _is_held_out() -> Column:
    """Return whether a document is in the test split. False for null ids, which have no label."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _resolve_vocabulary(path: str | None) -> Vocabulary:
    return load_vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
