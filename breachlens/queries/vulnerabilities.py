"""Analytical queries over the stored KEV catalog and its severity data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlens.plans import linking, pressure, vulnerabilities
from breachlens.queries.defaults import AS_OF
from breachlens.queries.views import Views
from breachlens.settings import Settings


def kev_window_counts(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count KEV additions in 30- and 90-day forward and trailing windows from each month start."""
    catalog = Views(spark, folder).read("kev_entries")
    return pressure.compute_window_counts(
        catalog, as_of, pressure.FORWARD_AND_TRAILING_WINDOWS
    )


def kev_daily_pressure(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute rolling KEV additions and remediations currently due for each day."""
    return pressure.compute_daily_pressure(Views(spark, folder).staged_catalog(), as_of)


def cvss_monthly_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean CVSS score and severity breakdown by publication month."""
    return vulnerabilities.compute_monthly_severity(
        Views(spark, folder).read("cve_enriched")
    )


def time_to_exploitation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days from CVE publication to KEV listing, by year and severity."""
    views = Views(spark, folder)
    return vulnerabilities.compute_time_to_exploitation(
        views.read("kev_entries"), views.read("cve_enriched")
    )


def vendor_exposure(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Summarize each vendor's exploited vulnerabilities."""
    views = Views(spark, folder, settings)
    return vulnerabilities.vendor_exposure(
        views.staged_catalog(), views.read("cve_enriched")
    )


def weakness_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """List each year's ten most exploited weakness classes."""
    views = Views(spark, folder)
    return vulnerabilities.rank_weaknesses(
        views.staged_catalog(), views.read("cve_enriched")
    )


def related_cve_groups(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Group CVEs linked by cross-references in their notes."""
    return linking.group_related_cves(Views(spark, folder, settings).staged_catalog())
