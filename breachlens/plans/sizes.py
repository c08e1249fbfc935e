"""Breach size statistics: exact and approximate percentiles, and the largest breaches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    row_number,
    when,
    year,
)

from breachlens.functions.numbers import widen_to_decimal
from breachlens.operators.quantiles import interpolated, compute_percentile_bounds
from breachlens.plans.industry import with_month

SIZE_PERCENTS = (25, 50, 75, 90, 99)
LARGEST_PER_GROUP = 10

ESTIMATED_QUANTILES = {"approx_median": 0.5, "approx_p90": 0.9, "approx_p99": 0.99}
# A KLL sketch of this size uses about 50 kB and has a rank error of about 0.1%.
SKETCH_SIZE = 2_000

_GROUP_COLUMNS = ["event_year", "industry"]


def compute_size_percentiles(staged_df: DataFrame) -> DataFrame:
    """Compute exact, interpolated percentiles of non-null breach sizes per year and industry."""
    sized_breaches = _with_year(staged_df).filter(isnotnull("records_affected"))
    bounds = compute_percentile_bounds(
        sized_breaches, _GROUP_COLUMNS, "records_affected", [*SIZE_PERCENTS, 100]
    )
    return bounds.select(
        *_GROUP_COLUMNS,
        col("value_count").alias("sized_count"),
        *(
            interpolated(col(f"p{percent}")).alias(f"p{percent}")
            for percent in SIZE_PERCENTS
        ),
        col("p100.high").alias("max_records"),
    )


def estimate_size_percentiles(staged_df: DataFrame) -> DataFrame:
    """Estimate median and tail sizes per month and industry in one pass with fixed memory per group.

    The KLL sketch stores sizes as integers, so each estimate is an observed breach size.
    """
    grouped = with_month(staged_df).groupBy("period_start", "industry")
    sketches = grouped.agg(
        count("records_affected").alias("sized_count"),
        kll_sketch_agg_bigint("records_affected", SKETCH_SIZE).alias("sketch"),
    )
    non_empty_sketch = when(col("sized_count") > 0, col("sketch"))
    estimates = {
        name: kll_sketch_get_quantile_bigint(non_empty_sketch, lit(quantile))
        for name, quantile in ESTIMATED_QUANTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def largest_breaches(
    cleaned_df: DataFrame, limit: int = LARGEST_PER_GROUP
) -> DataFrame:
    """Return the largest breaches per year and industry, with their share of the group's records.

    For limits up to 1,000, Spark keeps only each task's top rows per group before the shuffle.
    """
    size = col("records_affected")
    sized_breaches = _with_year(cleaned_df).filter(size > 0)
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(size.desc(), "event_id")
    )
    largest = sized_breaches.withColumn("size_rank", rank).filter(
        col("size_rank") <= limit
    )
    totals = sized_breaches.groupBy(*_GROUP_COLUMNS).agg(
        F.sum(widen_to_decimal(size)).cast("double").alias("total")
    )
    return largest.join(totals, _GROUP_COLUMNS).select(
        *_GROUP_COLUMNS,
        "size_rank",
        "event_id",
        "event_date",
        "organization",
        size,
        (size / col("total")).alias("records_share"),
    )


def _with_year(breaches: DataFrame) -> DataFrame:
    return breaches.withColumn("event_year", year("event_date"))
