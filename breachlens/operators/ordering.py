"""Row numbers and lag/lead values within groups that may be too large for one task.

A window function sorts each group in a single task, so large groups are split into ordered blocks.
Windows run within each block, and a summary with one row per block propagates row offsets and
boundary values across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from breachlens.operators.merging import filter_by_batch_keys
from breachlens.operators.skew import Salting
from breachlens.scratch import materialize


def with_group_position(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Group sizes are measured first. Only skewed groups that would overload a task use
    ``with_group_position_by_block``; the rest use a plain window.

    Args:
        df: The input DataFrame.
        group: Grouping columns, which must not contain nulls.
        order_by: Columns that order a group's rows without ties.
        carry: Columns to add from the adjacent rows as the structs ``previous`` (lag) and
            ``next`` (lead). These are null at group boundaries.
    """
    salting = Salting.measure(df, group)
    if not salting.crowded:
        return _with_window_position(df, group, order_by, carry)
    skewed = with_group_position_by_block(
        df.filter(salting.is_crowded()), group, order_by, carry
    )
    return _with_window_position(
        df.filter(~salting.is_crowded()), group, order_by, carry
    ).unionByName(skewed)


def with_group_position_by_block(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add the ``with_group_position`` columns for a few large groups, or globally if ungrouped.

    ``block`` must be non-decreasing in the sort order and split the rows evenly. If it is omitted,
    the rows are range-partitioned and materialized to the scratch directory, which keeps the block
    boundaries stable.
    """
    if block is None:
        partitioned = df.repartitionByRange(*group, *order_by)
        with_blocks = materialize(
            partitioned.withColumn("_block", spark_partition_id()), "ranges"
        )
    else:
        with_blocks = df.withColumn("_block", block)
    local_positions = _with_window_position(
        with_blocks, [*group, "_block"], order_by, carry
    )
    joined = local_positions.join(
        _compute_block_offsets(with_blocks, group, order_by, carry), [*group, "_block"]
    )
    group_level_cols = {
        "position": col("_rows_before") + col("position"),
        "group_size": col("_group_size"),
        **{side: coalesce(side, f"_{side}") for side in ("previous", "next") if carry},
    }
    return (
        joined.withColumns(group_level_cols)
        .select(*local_positions.columns)
        .drop("_block")
    )


def with_previous_state(
    changes: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
) -> DataFrame:
    """Union each changed key's stored row, if any, with its changes and add the previous state.

    That state is the struct ``previous``, which is null in a key's first row. The stored row sorts
    first because its ``order_by`` columns are null.
    """
    timeline = changes.unionByName(
        filter_by_batch_keys(stored, changes, key), allowMissingColumns=True
    )
    sequenced = with_group_position(
        materialize(timeline, "timeline"), key, order_by, carry=state_cols
    )
    return sequenced.drop("position", "group_size", "next")


def rank_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def _with_window_position(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "position": row_number().over(window).cast("bigint"),
        "group_size": count("*").over(unbounded_window),
    }
    if carry:
        window_cols["previous"] = lag(struct(*carry)).over(window)
        window_cols["next"] = lead(struct(*carry)).over(window)
    return df.withColumns(window_cols)


def _compute_block_offsets(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Compute each block's row offset, its group size and the adjacent blocks' boundary values."""
    window = Window.partitionBy(*group).orderBy("_block")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = [count("*").alias("_rows")]
    window_cols = {
        "_rows_before": F.sum("_rows").over(window) - col("_rows"),
        "_group_size": F.sum("_rows").over(unbounded_window),
    }
    if carry:
        aggregates.append(min_by(struct(*carry), struct(*order_by)).alias("_first"))
        aggregates.append(max_by(struct(*carry), struct(*order_by)).alias("_last"))
        window_cols["_previous"] = lag("_last").over(window)
        window_cols["_next"] = lead("_first").over(window)
    return df.groupBy(*group, "_block").agg(*aggregates).withColumns(window_cols)
