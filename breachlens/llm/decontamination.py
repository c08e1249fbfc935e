"""Detect documents that contain a benchmark item, even if it is fragmented or reordered.

Items are matched to documents by a map-side join on shared word n-grams, which avoids shuffling the
corpus. Greedy string tiling then measures the coverage of each candidate item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, min_by, struct

from breachlens.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    select_texts,
    sanitize_text,
    without,
)
from breachlens.llm.tasks import Columns, map_slices
from breachlens.llm.tiling import SeedIndex
from breachlens.operators.skew import join_lookup_table
from breachlens.scratch import materialize

_MATCH_SCHEMA = (
    f"doc_id bigint, document {DOCUMENT_KEY_TYPE}, item_id bigint, coverage double, "
    "tiles array<struct<item_start: bigint, doc_start: bigint, words: bigint>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Settings for contamination detection.

    Attributes:
        shortest: Minimum tile length in words. Shorter overlaps occur by chance, so items with
            fewer words never match.
        min_coverage: Minimum fraction of an item's words that one document's tiles must cover.
        block_bytes: Maximum bytes of item text per broadcast block. Each block requires one scan
            of the documents. An item above the limit gets its own block.
    """

    shortest: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 * 2**20


def find_matches(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per document and benchmark item pair that meets the coverage threshold.

    ``benchmark`` must have ``item_id`` and ``text``. The output has ``doc_id``, the ``document``
    key, ``item_id``, ``coverage`` and ``tiles`` (in word offsets). Matching ignores case and
    punctuation. Items are deduplicated by text, keeping the smallest id. Null or empty texts never
    match.
    """
    texts = select_texts(documents).withColumn("document", document_key())
    blocks = _iter_benchmark_blocks(benchmark, config.block_bytes)
    return reduce(
        DataFrame.union, [_match_block(texts, items, config) for items in blocks]
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the number of matched items for every row.

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by
    smallest id; clean rows get null and 0. Rows with duplicate or null ids are each evaluated on
    their own text.
    """
    match_stats = (
        find_matches(documents, benchmark, config)
        .groupBy("document")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    keys_df = select_texts(documents).select("doc_id", document_key().alias("document"))
    result = join_lookup_table(
        keys_df, materialize(match_stats, "leaks"), "document", "doc_id", "left"
    )
    contaminated = isnotnull("n_items").alias("contaminated")
    result = result.select("doc_id", contaminated, "n_items", "item_id", "coverage")
    return result.fillna(0, ["n_items", "coverage"])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns and duplicates."""
    return without(documents, find_matches(documents, benchmark, config))


def _iter_benchmark_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield deduplicated items in blocks. An empty benchmark yields one empty block."""
    items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min(col("item_id").cast("bigint")).alias("item_id")
    )
    block, current_bytes = [], 0
    for item in materialize(items, "benchmark").toLocalIterator():
        item_bytes = len(item.text.encode())
        if block and current_bytes + item_bytes > max_bytes:
            yield block
            block, current_bytes = [], 0
        block.append(item)
        current_bytes += item_bytes
    yield block


def _match_block(texts: DataFrame, items: list[Row], config: TilingConfig) -> DataFrame:
    index = SeedIndex(
        [item.text for item in items], config.shortest, config.min_coverage
    )
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (index, [item.item_id for item in items])
    )

    def match_batch(batch: pa.RecordBatch) -> Columns:
        seed_index, item_ids = broadcast.value
        batch_matches = list(seed_index.matches(batch["text"].to_pylist()))
        row_indices = pa.array([row_idx for row_idx, *_ in batch_matches], pa.int64())
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "document": batch["document"].take(row_indices),
            "item_id": [item_ids[item_idx] for _, item_idx, _, _ in batch_matches],
            "coverage": [coverage for _, _, coverage, _ in batch_matches],
            "tiles": [tiles for *_, tiles in batch_matches],
        }

    matches = materialize(map_slices(texts, match_batch, _MATCH_SCHEMA), "tiles")
    broadcast.destroy()
    return matches
