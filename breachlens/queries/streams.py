"""Streaming queries that process all available landed input and return the sink table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlens.queries.defaults import AS_OF, REFRESHED_AS_OF
from breachlens.queries.views import Views
from breachlens.scratch import materialize
from breachlens.sources.dataset import Dataset
from breachlens.streaming import breaches, exports, vulnerabilities
from breachlens.tables import INDUSTRY_MART, RAW_BREACHES


def stream_portal_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Convert incoming exports and return the ledger of per-export conversion results."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy()
    exports.convert_exports(
        warehouse, dataset.stream("portal_files")
    ).awaitTermination()
    return warehouse.read(exports.EXPORT_LEDGER)


def stream_breach_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming load rows into the raw breach table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("breach_events")
    breaches.upsert_breaches(
        warehouse, dataset.stream("breach_loads")
    ).awaitTermination()
    return warehouse.read(RAW_BREACHES)


def stream_industry_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the industry mart as new breaches and corrections arrive."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("breach_events")
    breaches.maintain_industry_mart(
        warehouse, dataset.stream("breach_loads")
    ).awaitTermination()
    return warehouse.read(INDUSTRY_MART)


def stream_mega_breach_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per breach when an incoming report qualifies it as a mega breach."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("breach_events")
    breaches.alert_on_mega_breaches(
        warehouse, dataset.stream("breach_loads")
    ).awaitTermination()
    return warehouse.read(breaches.MEGA_BREACH_ALERTS)


def stream_score_breaches(
    spark: SparkSession, folder: str, as_of: date = AS_OF, model_path: str | None = None
) -> DataFrame:
    """Score each incoming report with the saved model, or with one trained on the stored tables."""
    views = Views(spark, folder)
    warehouse = views.working_copy()
    model_path = views.model_path(model_path, as_of)
    pressure = materialize(views.pressure(as_of), "pressure")
    loads = views.stream("breach_loads")
    breaches.score_reports(warehouse, loads, model_path, pressure).awaitTermination()
    return warehouse.read(breaches.BREACH_SCORES)


def stream_kev_pressure(
    spark: SparkSession, folder: str, as_of: date = REFRESHED_AS_OF
) -> DataFrame:
    """Update the KEV catalog and its monthly counts as feeds arrive."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("kev_entries")
    vulnerabilities.maintain_pressure(
        warehouse, dataset.stream("kev_feeds"), as_of
    ).awaitTermination()
    return warehouse.read(vulnerabilities.LIVE_PRESSURE)


def stream_cve_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Track each CVE's fetch state and latest valid severity data."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy()
    vulnerabilities.track_enrichment(
        warehouse, dataset.stream("nvd_responses")
    ).awaitTermination()
    return warehouse.read(vulnerabilities.FETCH_STATE)


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor hourly NVD API failures, rate limits and retries."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy()
    vulnerabilities.watch_fetch_health(
        warehouse, dataset.stream("nvd_responses")
    ).awaitTermination()
    return warehouse.read(vulnerabilities.FETCH_HEALTH)


def stream_enrichment_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each newly listed CVE was enriched within a week."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("kev_entries")
    feeds = dataset.stream("kev_feeds")
    responses = dataset.stream("nvd_responses")
    vulnerabilities.measure_enrichment_delay(
        warehouse, feeds, responses
    ).awaitTermination()
    return warehouse.read(vulnerabilities.ENRICHMENT_DELAYS)
