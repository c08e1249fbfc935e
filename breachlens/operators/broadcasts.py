"""Conditional broadcasting based on a DataFrame's measured size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, when, zeroifnull

# A table is broadcast only within both of these limits.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def collect_if_small(aggregate: DataFrame) -> DataFrame | None:
    """Eagerly collect a narrow aggregate into a local DataFrame, or return ``None`` if too large.

    String and binary columns are measured on an executor, and their values never reach the driver
    if they exceed the byte limit.
    """
    collected = _nullify_oversized_text(
        aggregate.limit(MAX_BROADCAST_ROWS + 1)
    ).toArrow()
    within_limit = collected["_fits"].to_numpy().all()
    collected = collected.drop_columns("_fits")
    if (
        not within_limit
        or collected.num_rows > MAX_BROADCAST_ROWS
        or collected.nbytes > MAX_BROADCAST_BYTES
    ):
        return None
    return aggregate.sparkSession.createDataFrame(collected, aggregate.schema)


def broadcast_if_small(aggregate: DataFrame) -> DataFrame:
    """Mark an aggregate for broadcast if it is small enough; otherwise leave it to a shuffle join.

    Spark estimates an aggregate's size from its input, so without the hint it would shuffle the
    other side of the join before the actual size is known.
    """
    collected = collect_if_small(aggregate)
    return aggregate if collected is None else broadcast(collected)


def _nullify_oversized_text(df: DataFrame) -> DataFrame:
    """Null out string and binary columns if their total size exceeds the byte limit.

    The added ``_fits`` column is true when they are within the limit.
    """
    text_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    if not text_cols:
        return df.withColumn("_fits", lit(True))
    row_bytes = sum(zeroifnull(octet_length(name)).cast("bigint") for name in text_cols)
    within_limit = F.sum(row_bytes).over(Window.partitionBy()) <= MAX_BROADCAST_BYTES
    masked_cols = {name: when(col("_fits"), col(name)) for name in text_cols}
    return df.withColumn("_fits", within_limit).withColumns(masked_cols)
