"""Breach metrics by organization: repeat victims, distinct counts and heavy hitters."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    sequence,
)

from breachlens.functions.text import has_text, slug
from breachlens.operators.series import HISTORY_MONTHS, months_before
from breachlens.plans.industry import with_month

TRAILING_MONTHS = 12
# A HyperLogLog sketch with 2 ** 14 registers has a relative error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# Minimum share of an industry's rows for an organization to be reported. With MAX_TRACKED_ITEMS
# counters the error is under 0.1% of the rows, so a 1% share is always reported and 0.5% never is.
MIN_FREQUENT_SHARE = 0.0075
MAX_TRACKED_ITEMS = 5_000


def filter_named_breaches(cleaned_df: DataFrame) -> DataFrame:
    """Filter to breaches with an organization name and add ``organization_key``."""
    name = col("organization")
    return cleaned_df.filter(has_text(name)).withColumn("organization_key", slug(name))


def find_repeat_victims(cleaned_df: DataFrame) -> DataFrame:
    """Return organizations breached on multiple dates, with the shortest and longest gaps."""
    daily_counts = (
        filter_named_breaches(cleaned_df)
        .groupBy("organization_key", "event_date")
        .agg(
            count("*").alias("breaches"),
            count_if("ransomware_flag").alias("ransomware"),
        )
    )
    # Each window partition has one row per date, regardless of the organization's report count.
    organization_window = Window.partitionBy("organization_key").orderBy("event_date")
    return (
        daily_counts.withColumn(
            "gap", datediff("event_date", lag("event_date").over(organization_window))
        )
        .groupBy("organization_key")
        .agg(
            F.sum("breaches").alias("breach_count"),
            count("*").alias("breach_days"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.min("gap").alias("shortest_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            F.sum("ransomware").alias("ransomware_count"),
        )
        .filter(col("breach_days") > 1)
    )


def estimate_distinct_organizations(cleaned_df: DataFrame, as_of: date) -> DataFrame:
    """Estimate the distinct breached organizations per industry over trailing 12-month windows.

    Each breach is added to one monthly HyperLogLog sketch, and each window merges its 12 sketches.
    """
    first_month = months_before(as_of, HISTORY_MONTHS)
    recent_breaches = cleaned_df.filter(
        col("event_date") >= months_before(first_month, TRAILING_MONTHS - 1)
    )
    monthly_sketches = (
        with_month(filter_named_breaches(recent_breaches))
        .groupBy("period_start", "industry")
        .agg(
            count("*").alias("breaches"),
            hll_sketch_agg("organization_key", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(TRAILING_MONTHS - 1)))
        )
        .withColumn("period_start", add_months("period_start", "age"))
        .filter(col("period_start").between(first_month, as_of))
        .groupBy("period_start", "industry")
        .agg(
            F.sum("breaches").alias("breach_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_organizations"),
        )
    )


def estimate_frequent_organizations(cleaned_df: DataFrame) -> DataFrame:
    """Estimate report counts for organizations with about 1% or more of an industry's reports.

    Each task shuffles a fixed number of counters per industry instead of one per organization.
    """
    k = round(2 / MIN_FREQUENT_SHARE)
    top_k = expr(f"approx_top_k(organization_key, {k}, {MAX_TRACKED_ITEMS})")
    return (
        filter_named_breaches(cleaned_df)
        .groupBy("industry")
        .agg(top_k.alias("leaders"), count("*").alias("industry_rows"))
        .select(
            "industry",
            inline("leaders").alias("organization_key", "approx_count"),
            "industry_rows",
        )
        .filter(col("approx_count") >= col("industry_rows") * MIN_FREQUENT_SHARE)
    )
