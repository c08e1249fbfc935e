"""Analyses of the stored breaches: sectors, trends, sizes, organizations and data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlens.plans import (
    forecast,
    industry,
    late_reports,
    linking,
    organizations,
    quality,
    sectors,
    sizes,
    trends,
)
from breachlens.queries.defaults import AS_OF, STORED_UNTIL
from breachlens.queries.views import Views


def sector_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank industries by all-time breach and ransomware activity."""
    return sectors.sector_ranking(Views(spark, folder).staged_breaches())


def mega_breach_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lift in mega breach rate by industry, breach type and location."""
    return sectors.compute_mega_breach_lift(Views(spark, folder).staged_breaches())


def breach_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate breaches by year, industry and type, including all subtotals."""
    return sectors.build_summary_cube(Views(spark, folder).staged_breaches())


def breach_trend_changes(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute month-over-month, year-over-year and trailing-year metrics by industry."""
    return trends.compute_trend_changes(Views(spark, folder).staged_breaches(), as_of)


def industry_trend_slopes(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute linear trends in breach frequency and severity per industry."""
    return trends.compute_trend_slopes(Views(spark, folder).staged_breaches(), as_of)


def breach_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in monthly breach counts per industry against a prior 12-month baseline."""
    return trends.detect_spikes(Views(spark, folder).staged_breaches())


def pressure_impact_correlation(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Correlate vulnerability pressure with breach outcomes at lags of 0 to 3 months."""
    views = Views(spark, folder)
    return trends.compute_pressure_correlation(
        views.staged_breaches(), views.pressure(as_of)
    )


def forecast_breach_counts(
    spark: SparkSession, folder: str, as_of: date = STORED_UNTIL
) -> DataFrame:
    """Forecast six months of breach and ransomware counts per industry, with 90% intervals."""
    return forecast.forecast_counts(Views(spark, folder).cleaned_breaches(), as_of)


def nowcast_breach_counts(
    spark: SparkSession, folder: str, as_of: date = STORED_UNTIL
) -> DataFrame:
    """Estimate final monthly breach counts per industry, adjusting for late-arriving reports."""
    return late_reports.nowcast_counts(Views(spark, folder).cleaned_breaches(), as_of)


def breach_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact breach size percentiles per year and industry."""
    return sizes.compute_size_percentiles(Views(spark, folder).staged_breaches())


def approx_industry_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail percentiles of breach size per month and industry in one pass."""
    return sizes.estimate_size_percentiles(Views(spark, folder).staged_breaches())


def largest_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten largest breaches per year and industry, with their share of affected records."""
    return sizes.largest_breaches(Views(spark, folder).cleaned_breaches())


def repeat_breached_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Find organizations with repeat breaches and the time between those breaches."""
    return organizations.find_repeat_victims(Views(spark, folder).cleaned_breaches())


def approx_distinct_organizations(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the distinct count of breached organizations per industry and trailing year."""
    return organizations.estimate_distinct_organizations(
        Views(spark, folder).cleaned_breaches(), as_of
    )


def approx_frequent_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequently reported organizations (heavy hitters) per industry."""
    return organizations.estimate_frequent_organizations(
        Views(spark, folder).cleaned_breaches()
    )


def incident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster reports of the same incident for deduplication."""
    return linking.cluster_incidents(Views(spark, folder).cleaned_breaches())


def incident_industry_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute industry mart metrics after deduplicating to the first report of each incident."""
    incidents = linking.get_first_reports(Views(spark, folder).cleaned_breaches())
    return industry.industry_time_metrics(incidents)


def organization_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Map organization name variants and typos to the most frequent spelling."""
    views = Views(spark, folder)
    return linking.resolve_organization_aliases(
        views.read("breach_events"), views.read("portal_archive")
    )


def breach_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count breaches per industry that the marts drop or misreport because of missing values."""
    return quality.compute_data_quality(Views(spark, folder).read("breach_events"))


def breach_reporting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lag from breach to ingestion for each month."""
    return quality.compute_reporting_lag(Views(spark, folder).cleaned_breaches())
