"""Corpus table access and column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from breachlens.operators.skew import join_lookup_table, unique_column_name
from breachlens.scratch import materialize

DOCUMENT_KEY_TYPE = "struct<id_hash: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        xxhash64(col("doc_id").cast("bigint")).alias("id_hash"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return documents.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def without(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``keys_df.document`` (anti join)."""
    return _filter_by_key(documents, keys_df, "anti")


def semi_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is in ``keys_df.document``."""
    return _filter_by_key(documents, keys_df, "semi")


def _filter_by_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key = unique_column_name(documents, "document")
    lookup = materialize(
        keys_df.select(col("document").alias(key)).distinct(), "document-keys"
    )
    return join_lookup_table(
        documents.withColumn(key, document_key()), lookup, key, key, how
    ).drop(key)
