"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split according to the binary representation of its length: 2,500 tokens yield
chunks of 2,048, 256, 128, 64 and 4. Each chunk is one sequence, and sequences of equal length form
a bucket from which batches are sampled. No sequence crosses a document boundary or needs padding.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from breachlens.llm.arrays import to_binary_array, lengths_to_offsets
from breachlens.llm.corpus import select_texts
from breachlens.llm.tasks import Columns, map_slices
from breachlens.llm.vocabulary import ENCODING_SLICE_BYTES, Vocabulary
from breachlens.operators.skew import unique_column_name
from breachlens.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def split_into_chunks(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into chunks, longest first.

    Each chunk has ``doc_id``, its ``start`` offset in the document, ``length``, the document's token
    count ``doc_tokens``, and ``ids``, a binary value of little-endian unsigned 32-bit integers.

    A null or empty text yields one chunk containing only ``end_id``. Rows with null or duplicate
    ids are processed normally, other columns are ignored, and empty input yields no chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"The longest sequence must be a power of two, not {max_length}"
        )
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    chunk_sizes = max_length >> np.arange(max_length.bit_length())

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_tokens = broadcast_vocab.value.encode(batch["text"], end_id)
        chunk_counts = doc_tokens[:, None] // chunk_sizes
        chunk_counts[:, 1:] %= 2
        lengths = np.repeat(
            np.tile(chunk_sizes, len(chunk_counts)), chunk_counts.ravel()
        )
        doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts.sum(axis=1))
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": lengths_to_offsets(lengths)[:-1]
            - lengths_to_offsets(doc_tokens)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(token_ids, lengths),
        }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_slices(
        select_texts(documents), chunk_batch, schema, slice_bytes=ENCODING_SLICE_BYTES
    )


def assign_length_buckets(
    chunks: DataFrame, seed: int = 0, carry: Sequence[str] = ()
) -> DataFrame:
    """Add ``bucket`` (log2 of the length) and ``sequence_id`` to each chunk.

    Ids are consecutive from 0 and ordered by bucket. Within a bucket, the order is pseudorandom and
    depends only on the seed and the chunks, so consecutive ids can form a batch. Duplicate chunks
    get distinct ids. Existing columns with these two names are replaced and all others are
    preserved. Columns listed in ``carry`` do not affect the order.

    A single shuffle range-partitions the chunks evenly, to avoid sorting a whole bucket in one task.
    """
    chunks = chunks.drop("bucket", "sequence_id")
    hash_col = unique_column_name(chunks, "draw")
    row_id_col = unique_column_name(chunks, "serial")
    sort_keys = {
        "bucket": bit_count(col("length") - 1),
        hash_col: xxhash64(lit(seed), *chunks.drop(*carry).columns),
        row_id_col: monotonically_increasing_id(),
    }
    partitioned = materialize(
        chunks.withColumns(sort_keys), "pieces"
    ).repartitionByRange(*sort_keys)
    sorted_chunks = partitioned.sortWithinPartitions(*sort_keys).drop(
        hash_col, row_id_col
    )
    indexed = materialize(
        sorted_chunks.withColumn(row_id_col, monotonically_increasing_id()), "sequences"
    )
    partition_id = shiftright(row_id_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    partition_offsets = from_json(lit(json.dumps(list(offsets))), "array<bigint>")
    sequence_id = partition_offsets[partition_id] + col(row_id_col) % 2**_ROW_BITS
    return indexed.withColumn("sequence_id", sequence_id).drop(row_id_col)
