"""Detect skewed keys and salt only those keys to distribute them across tasks."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from breachlens.operators import broadcasts

# Count keys by hash bucket to bound the shuffle size. There are enough buckets that an
# average-sized one is never flagged as skewed.
MIN_BUCKETS = 16_384
BUCKETS_PER_TASK = 16
# Buckets below this row count are too small to overload a task.
MIN_PART_ROWS = 250


@dataclass(frozen=True)
class Salting:
    """The number of salt values each key needs to balance rows across tasks.

    Attributes:
        key: The key columns.
        buckets: The number of hash buckets.
        crowded: The salt count for each skewed hash bucket, i.e. one that needs multiple salts.
    """

    key: Sequence[str]
    buckets: int
    crowded: dict[int, int]

    @classmethod
    def measure(cls, df: DataFrame, key: Sequence[str]) -> "Salting":
        """Measure key skew and compute salt counts. Triggers a Spark job.

        Each salt targets at most half the average rows per task, regardless of cluster size. The
        target never drops below ``MIN_PART_ROWS``.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(MIN_BUCKETS, BUCKETS_PER_TASK * num_partitions)
        counts = (
            df.select(_bucket(key, buckets).alias("bucket")).rollup("bucket").count()
        )
        sizes = dict(counts.filter(col("count") > MIN_PART_ROWS).collect())
        max_rows = max(MIN_PART_ROWS, sizes.pop(None, 0) / (2 * num_partitions))
        num_salts = {
            bucket: math.ceil(n / max_rows)
            for bucket, n in sizes.items()
            if n > max_rows
        }
        return cls(key, buckets, num_salts)

    def is_crowded(self) -> Column:
        """Return whether a row's key falls in a skewed bucket."""
        return _bucket(self.key, self.buckets).isin(list(self.crowded))

    def salt(self, spread_by: str) -> Column:
        """Derive a salt from a column that varies within a key. Deterministic across retries."""
        return pmod(F.hash(spread_by), self._parts()) if self.crowded else lit(0)

    def every_salt(self) -> Column:
        """Explode each row to one per salt value of its key, for the lookup side of a join."""
        return explode(sequence(lit(0), self._parts() - 1)) if self.crowded else lit(0)

    def join(
        self, df: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join the measured DataFrame to a lookup table with unique keys, salting skewed keys.

        Supports inner, left, semi and anti joins.
        """
        if not self.crowded:
            return df.join(lookup, list(self.key), how)
        salt_column = unique_column_name(df, "_salt")
        replicated_lookup = lookup.withColumn(salt_column, self.every_salt())
        # Include the partition id so that exact duplicate rows are also distributed.
        salt_value = pmod(F.hash(spread_by, spark_partition_id()), self._parts())
        salted = df.withColumn(salt_column, salt_value)
        return salted.join(replicated_lookup, [*self.key, salt_column], how).drop(
            salt_column
        )

    def _parts(self) -> Column:
        salt_counts = from_json(lit(json.dumps(self.crowded)), "map<string, int>")
        bucket = _bucket(self.key, self.buckets)
        num_salts = try_element_at(salt_counts.cast("map<bigint, int>"), bucket)
        return when(self.is_crowded(), num_salts).otherwise(1)


def join_lookup_table(
    df: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table with unique keys and a few fixed-width columns.

    Runs a count on the table to choose a strategy. A small table is broadcast to avoid shuffling
    ``df``; otherwise the skewed keys in ``df`` are salted.
    """
    if table.count() <= broadcasts.MAX_BROADCAST_ROWS:
        return df.join(broadcast(table), key, how)
    return Salting.measure(df, [key]).join(df, table, spread_by, how)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return pmod(xxhash64(*key), lit(buckets))
