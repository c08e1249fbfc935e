"""Upserts as DataFrame operations: deduplicating a batch and merging it with stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from breachlens.operators import broadcasts
from breachlens.operators.key_filter import MAY_MATCH, mark_candidates
from breachlens.tables import Table


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Spark keeps only each task's top row per key before the shuffle, so a hot key costs no more
    than a rare one.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_age", row_number().over(window))
    return ranked.filter(col("_age") == 1).drop("_age")


def select_distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys, for use in a semi or anti join."""
    # Deduplicate as a struct so the keys' partitioning can't force a shuffle of a bucketed table.
    return df.select(struct(*key).alias("key")).distinct().select("key.*")


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], batch_count: int = 0
) -> DataFrame:
    """Return the stored rows whose key is in the batch.

    Unlike an outer join from the batch, this lets Spark broadcast a small batch, so the large
    table is scanned but not shuffled. If ``batch_count`` exceeds the broadcast limit, a Bloom
    filter of the batch's keys is broadcast instead, and only the rows that pass it are shuffled.
    """
    candidates = _candidates(stored, batch, key, batch_count)
    if batch_count <= broadcasts.MAX_BROADCAST_ROWS:
        return candidates
    # Use an inner join because Spark would push a semi join below the Bloom filter.
    return candidates.join(batch.select(*key).distinct().hint("merge"), list(key))


def upsert_rows(
    stored: DataFrame, batch: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """Return the upserted row for each key in the batch.

    All values, including nulls, and the ``order_by`` columns come from the key's latest batch row.
    Existing keys keep their stored timestamp (``table.stamp``); new keys take it from their first
    batch row. ``was_stored`` distinguishes updates from inserts. The batch is counted eagerly.
    """
    stored_timestamps = _candidates(stored, batch, table.key, batch.count()).select(
        *table.key, col(table.stamp).alias("_stored_stamp")
    )
    joined = _aggregate_first_and_last(batch, table, order_by).join(
        stored_timestamps, list(table.key), "left"
    )
    return joined.select(
        *table.key,
        "_values.*",
        coalesce("_stored_stamp", table.stamp).alias(table.stamp),
        "last_position.*",
        isnotnull("_stored_stamp").alias("was_stored"),
    )


def upsert_rows_in_source_order(
    stored: DataFrame, batch: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """Upsert like ``upsert_rows``, handling late, replayed and out-of-order batches.

    ``stored`` and the result track the positions of each key's first and last source row. Values
    are overwritten only by a later row and the timestamp only by an earlier one, so any batch order
    converges to the same table. A row written outside this function has no positions: its values
    are always overwritten, and its timestamp is always preserved.
    """
    existing = filter_by_batch_keys(stored, batch, table.key).select(
        *table.key,
        when(isnotnull("last_position"), struct(*table.values)).alias("_values"),
        table.stamp,
        "first_position",
        "last_position",
        *(
            pre_streaming_value(name).alias(f"original_{name}")
            for name in table.remembered
        ),
    )
    incoming = _aggregate_first_and_last(batch, table, order_by)
    joined = incoming.alias("new").join(existing.alias("old"), list(table.key), "left")
    is_later = coalesce(col("new.last_position") > col("old.last_position"), lit(True))
    is_earlier = coalesce(
        col("new.first_position") < col("old.first_position"),
        isnull(f"old.{table.stamp}"),
    )
    update_conditions = {
        "_values": is_later,
        "last_position": is_later,
        table.stamp: is_earlier,
        "first_position": is_earlier,
    }
    merged = joined.filter(is_later | is_earlier).select(
        *table.key,
        *(
            when(condition, col(f"new.{name}"))
            .otherwise(col(f"old.{name}"))
            .alias(name)
            for name, condition in update_conditions.items()
        ),
        *(f"original_{name}" for name in table.remembered),
    )
    return merged.select("*", "_values.*").drop("_values")


def pre_streaming_value(name: str) -> Column:
    """Return a ``Table.remembered`` column's value from a non-streaming write, or null if none."""
    return when(isnull("last_position"), col(name)).otherwise(col(f"original_{name}"))


def apply_upserts(
    stored: DataFrame, upserts: DataFrame, key: Sequence[str], upsert_count: int = 0
) -> DataFrame:
    """Merge the upserts into the stored rows, replacing rows with a matching key.

    If ``upsert_count`` exceeds the broadcast limit, the stored rows are scanned twice, and only
    those that pass a Bloom filter of the upserted keys are shuffled.
    """
    if upsert_count <= broadcasts.MAX_BROADCAST_ROWS:
        unchanged = stored.join(upserts, list(key), "left_anti")
    else:
        marked = mark_candidates(stored, upserts, key, upsert_count)
        keys = upserts.select(*key, lit(True).alias("_is_changed"))
        # Use a left join because Spark would push an anti join below the Bloom filter.
        candidates = marked.filter(MAY_MATCH).join(
            keys.hint("merge"), list(key), "left"
        )
        false_positives = candidates.filter(isnull("_is_changed")).drop("_is_changed")
        unchanged = (
            marked.filter(~col(MAY_MATCH)).unionByName(false_positives).drop(MAY_MATCH)
        )
    return upserts.select(*stored.columns).unionByName(unchanged)


def _candidates(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], batch_count: int
) -> DataFrame:
    """Return the stored rows whose key is in the batch, plus false positives for a large batch."""
    if batch_count <= broadcasts.MAX_BROADCAST_ROWS:
        return stored.join(select_distinct_keys(batch, key), list(key), "left_semi")
    return (
        mark_candidates(stored, batch, key, batch_count)
        .filter(MAY_MATCH)
        .drop(MAY_MATCH)
    )


def _aggregate_first_and_last(
    batch: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    position = struct(*order_by)
    return batch.groupBy(*table.key).agg(
        max_by(struct(*table.values), position).alias("_values"),
        min_by(table.stamp, position).alias(table.stamp),
        F.min(position).alias("first_position"),
        F.max(position).alias("last_position"),
    )
