"""Helpers for starting streaming queries that write micro-batches to the warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from breachlens.scratch import scratch_scope
from breachlens.sources.warehouse import Warehouse

# Without a watermark, one small state entry per key is retained indefinitely. RocksDB stores the
# state on disk, and changelog checkpointing lets each batch persist only the entries it changed.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

    Scratch tables are released after each batch. Spark replays an unfinished batch on restart, so
    ``write_batch`` must be idempotent. With an ``interval`` such as ``"5 minutes"`` the query keeps
    running; without one it stops after processing all available data.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_defaults(stream_df.sparkSession):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/_streams/{name}"
        ).start()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults to unset state store configs so a starting query inherits them."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
