"""Compute exact token counts without materializing the tokens."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from breachlens.llm.corpus import select_texts
from breachlens.llm.tasks import Columns, map_slices
from breachlens.llm.vocabulary import ENCODING_SLICE_BYTES, Vocabulary


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_whole_tokens`` for each row.

    Whole tokens are pre-tokens known to encode to a single token; only the remaining pre-tokens
    go through BPE merges. There is no shuffle, and only the vocabulary is broadcast.

    Null or empty texts have zero bytes and tokens. Rows with null or duplicate ids are counted
    normally, other columns are ignored, and empty input produces no rows.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        n_whole, n_merged = broadcast_vocab.value.count(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": n_whole + n_merged,
            "n_whole_tokens": n_whole,
        }

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, n_whole_tokens bigint"
    return map_slices(
        select_texts(documents), count_batch, schema, slice_bytes=ENCODING_SLICE_BYTES
    )
