"""Exact percentiles of integer values in groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here, a first pass
builds a histogram and finds the few bins that contain the target positions. A second pass
processes only the values in those bins, so most rows are never shuffled.
"""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from breachlens.functions.numbers import widen_to_decimal
from breachlens.operators.broadcasts import collect_if_small

# Bins are narrow near zero, where values cluster. The last width caps the distinct values per bin.
_BIN_WIDTHS = (2**8, 2**12, 2**16, 2**20)


def compute_percentile_bounds(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    percents: Sequence[int],
    frequency_col: str | None = None,
    **counts: Column,
) -> DataFrame:
    """Compute each group's ``value_count`` and a ``p<percent>`` bounds struct for each percent.

    The struct holds the values ``low`` and ``high`` around position ``percent / 100 * (n - 1)`` in
    the ascending non-null values, and the interpolation ``weight`` of ``high``. It is null if the
    group has no values. Each entry in ``counts`` adds a count aggregate without an extra pass.
    Group columns must not be null. ``frequency_col`` holds the number of observations each row
    represents.
    """
    frequency = col(frequency_col) if frequency_col else lit(1)
    binned = df.withColumns({"_range": _bin_start(col(value)), "_times": frequency})
    groups = _find_percentile_bins(binned, group, percents, counts)
    collected = collect_if_small(groups)
    groups = groups if collected is None else collected
    target_bins = groups.select(*group, "value_count", inline("_wanted"))
    bin_window = Window.partitionBy(*group, "_range").orderBy(value)
    value_positions = (
        binned.join(
            target_bins if collected is None else broadcast(target_bins),
            [*group, "_range"],
        )
        .groupBy(*group, "_range", value, "value_count", "_before")
        .agg(F.sum("_times").alias("_rows"))
        .withColumn(
            "_before", col("_before") + F.sum("_rows").over(bin_window) - col("_rows")
        )
    )

    def build_bounds(percent: int) -> Column:
        low, high = (
            F.max(when(_bin_contains(pos), col(value)))
            for pos in _percentile_positions(percent)
        )
        weight = (F.max("value_count") - 1) * percent % 100 / 100
        return struct(low.alias("low"), high.alias("high"), weight.alias("weight"))

    group_bounds = value_positions.groupBy(*group).agg(
        *(build_bounds(p).alias(f"p{p}") for p in percents)
    )
    return groups.drop("_wanted").join(group_bounds, list(group), "left")


def interpolated(bounds: Column) -> Column:
    """Return the percentile as a double, linearly interpolated between its bounds."""
    return _interpolate_exact(bounds).cast("double")


def rounded(bounds: Column) -> Column:
    """Return the interpolated percentile, rounded half away from zero to an integer."""
    return F.round(_interpolate_exact(bounds)).cast("bigint")


def _interpolate_exact(bounds: Column) -> Column:
    low = widen_to_decimal(bounds["low"])
    high = widen_to_decimal(bounds["high"])
    return low + (high - low) * bounds["weight"].cast("decimal(3,2)")


def _bin_start(value: Column) -> Column:
    width = lit(_BIN_WIDTHS[-1])
    for bin_width, threshold in reversed(list(zip(_BIN_WIDTHS, _BIN_WIDTHS[1:]))):
        width = when(value.between(-threshold, threshold - 1), bin_width).otherwise(
            width
        )
    return value - pmod(value, width)


def _find_percentile_bins(
    binned: DataFrame,
    group: Sequence[str],
    percents: Sequence[int],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group with its counts and the one or two bins for each percentile."""
    window = Window.partitionBy(*group).orderBy("_range")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_checks = (
        _bin_contains(pos)
        for percent in percents
        for pos in _percentile_positions(percent)
    )
    is_target_bin = functools.reduce(operator.or_, position_checks)
    non_null_count = F.sum(when(isnotnull("_range"), col("_times")).otherwise(0))
    return (
        binned.groupBy(*group, "_range")
        .agg(
            non_null_count.alias("_rows"),
            *(c.alias(name) for name, c in counts.items()),
        )
        .withColumn("value_count", F.sum("_rows").over(unbounded_window))
        .withColumn("_before", F.sum("_rows").over(window) - col("_rows"))
        .groupBy(*group, "value_count")
        .agg(
            collect_list(when(is_target_bin, struct("_range", "_before"))).alias(
                "_wanted"
            ),
            *(F.sum(name).alias(name) for name in counts),
        )
    )


def _percentile_positions(percent: int) -> tuple[Column, Column]:
    """Return the floor and ceiling of a percentile's 0-based position."""
    scaled_position = f"(value_count - 1) * {percent:d}"
    return expr(f"{scaled_position} div 100"), expr(f"({scaled_position} + 99) div 100")


def _bin_contains(position: Column) -> Column:
    return (col("_before") <= position) & (position < col("_before") + col("_rows"))
