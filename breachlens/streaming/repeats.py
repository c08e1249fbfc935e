"""Stateful deduplication of streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state. Each Arrow batch is
    deduplicated before the shuffle, so a row that is resent repeatedly cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = batch.select(key_columns).to_pandas().duplicated().to_numpy()
            yield batch.filter(~is_duplicate)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )
