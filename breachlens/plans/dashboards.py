"""Mart queries for the trend, ransomware and pressure dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, first

from breachlens.operators.ordering import rank_top_rows

DEFAULT_INDUSTRY_LIMIT = 5
RANSOMWARE_RANKING_LIMIT = 10


def list_industries(df: DataFrame) -> DataFrame:
    """Return the distinct industries in the mart or its source breaches, in code point order."""
    return df.select("industry").distinct().orderBy("industry")


def industry_trends(
    industry_mart: DataFrame, industries: Sequence[str] | None = None
) -> DataFrame:
    """Return monthly breach counts and median sizes for the selected industries.

    Defaults to the first five industries by name. An empty sequence selects all industries.
    """
    filtered = industry_mart
    if industries is None:
        default_industries = list_industries(industry_mart).limit(
            DEFAULT_INDUSTRY_LIMIT
        )
        filtered = industry_mart.join(default_industries, "industry", "left_semi")
    elif industries:
        filtered = industry_mart.filter(col("industry").isin(*industries))
    return _select_ordered_by_month(
        filtered, "industry", "breach_count", "median_records"
    )


def ransomware_leaders(
    industry_mart: DataFrame, limit: int = RANSOMWARE_RANKING_LIMIT
) -> DataFrame:
    """Return the industries with the highest ransomware share in the mart's latest month."""
    order = [desc("period_start"), desc("ransomware_share"), "industry"]
    window = Window.orderBy(*order)
    top_rows = rank_top_rows(industry_mart, order, limit, "share_rank")
    # The latest month may have fewer industries than the limit, so filter out earlier months.
    with_latest = top_rows.withColumn("latest", first("period_start").over(window))
    return with_latest.filter(col("period_start") == col("latest")).select(
        "share_rank", "industry", "breach_count", "ransomware_count", "ransomware_share"
    )


def ransomware_trend(industry_mart: DataFrame) -> DataFrame:
    """Return the monthly ransomware share for each industry."""
    return _select_ordered_by_month(industry_mart, "industry", "ransomware_share")


def pressure_trend(pressure_mart: DataFrame) -> DataFrame:
    """Return monthly catalog additions and mean CVSS score."""
    return _select_ordered_by_month(pressure_mart, "kev_added_count", "avg_cvss_recent")


def _select_ordered_by_month(mart: DataFrame, *columns: str) -> DataFrame:
    return mart.select("period_start", *columns).orderBy("period_start", columns[0])
