"""Exploited CVE metrics: severity trends, time to exploitation, vendor exposure and top CWEs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    lower,
    percentile,
    row_number,
    trim,
    year,
)

from breachlens.functions.dates import month_start, utc_day
from breachlens.functions.risk import mean_score
from breachlens.functions.text import empty_to_null, null_to_unknown
from breachlens.plans.pressure import get_first_listings

# Severity ratings and the network attack vector, as defined by CVSS.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
NETWORK_VECTOR = "NETWORK"

WEAKNESSES_PER_YEAR = 10


def compute_monthly_severity(enriched: DataFrame) -> DataFrame:
    """Compute the mean CVSS score and CVE counts by severity for each publication month."""
    severity = null_to_unknown(col("cvss_severity"))
    return (
        enriched.filter(isnotnull("published_date"))
        .groupBy(month_start(utc_day(col("published_date"))).alias("period_start"))
        .agg(
            count("*").alias("cve_count"),
            count("cvss_base_score").alias("scored_count"),
            mean_score(col("cvss_base_score")).alias("avg_cvss"),
            *(
                count_if(severity == name).alias(f"{name.lower()}_count")
                for name in SEVERITIES
            ),
            count_if(~severity.isin(*SEVERITIES)).alias("other_count"),
        )
    )


def compute_time_to_exploitation(
    raw_catalog: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Summarize days from CVE publication to first KEV listing, by listing year and severity."""
    published = enriched.filter(isnotnull("published_date"))
    delay_days = datediff("date_added", utc_day(col("published_date")))
    # Exact percentiles keep one counter per distinct delay, so the date range bounds memory use.
    percentiles = percentile(delay_days, [0.5, 0.9])
    return (
        get_first_listings(raw_catalog)
        .join(published, "cve_id")
        .groupBy(
            year("date_added").alias("added_year"),
            null_to_unknown(col("cvss_severity")).alias("cvss_severity"),
        )
        .agg(
            count("*").alias("cve_count"),
            count_if(delay_days <= 0).alias("by_publication_count"),
            count_if(delay_days <= 30).alias("within_30d_count"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
        )
    )


def vendor_exposure(staged_catalog: DataFrame, enriched: DataFrame) -> DataFrame:
    """Aggregate exploited CVEs, affected products, ransomware use and CVSS scores by vendor."""
    vendor_key = null_to_unknown(empty_to_null(lower(trim("vendor_project"))))
    return (
        staged_catalog.join(enriched, "cve_id", "left")
        .groupBy(vendor_key.alias("vendor_key"))
        .agg(
            count("*").alias("cve_count"),
            count_distinct("product").alias("product_count"),
            count_if("known_ransomware_campaign_use").alias("ransomware_count"),
            count("cvss_base_score").alias("scored_count"),
            mean_score(col("cvss_base_score")).alias("avg_cvss"),
            F.max("cvss_base_score").alias("max_cvss"),
            F.max("date_added").alias("last_added"),
        )
    )


def rank_weaknesses(
    staged_catalog: DataFrame, enriched: DataFrame, limit: int = WEAKNESSES_PER_YEAR
) -> DataFrame:
    """Rank each year's top CWEs by exploited CVE count, with mean CVSS and network vector count."""
    cwe_stats = (
        staged_catalog.join(enriched.filter(isnotnull("cwe_id")), "cve_id")
        .groupBy(year("date_added").alias("added_year"), "cwe_id")
        .agg(
            count("*").alias("cve_count"),
            count_if(col("attack_vector") == NETWORK_VECTOR).alias("network_count"),
            mean_score(col("cvss_base_score")).alias("avg_cvss"),
        )
    )
    # Window partitions stay small: one row per CWE, and the taxonomy is fixed.
    window = Window.partitionBy("added_year")
    return cwe_stats.select(
        "added_year",
        row_number()
        .over(window.orderBy(desc("cve_count"), "cwe_id"))
        .alias("weakness_rank"),
        "cwe_id",
        "cve_count",
        (col("cve_count") / F.sum("cve_count").over(window)).alias("year_share"),
        "network_count",
        "avg_cvss",
    ).filter(col("weakness_rank") <= limit)
