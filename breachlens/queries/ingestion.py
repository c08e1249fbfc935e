"""Queries that upsert breach loads and KEV feeds, or preview the changes they would make."""

from pyspark.sql import DataFrame, SparkSession

from breachlens.jobs import history, ingest
from breachlens.plans import catalog, loads, quality
from breachlens.settings import Settings
from breachlens.sources.dataset import Dataset
from breachlens.tables import RAW_BREACHES, RAW_CATALOG


def parse_breach_loads(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Parse breach load rows into typed columns and flag unparseable dates and counts."""
    return loads.parse_loads(
        Dataset(spark, folder).read("breach_loads"), settings.date_formats
    )


def ingest_breaches(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Upsert the breach loads and return the full raw breach table."""
    dataset = Dataset(spark, folder, settings)
    warehouse = dataset.working_copy("breach_events")
    ingest.ingest_breaches(warehouse, dataset.read("breach_loads"))
    return warehouse.read(RAW_BREACHES)


def breach_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each load's rejected, superseded, inserted, updated and unchanged rows."""
    dataset = Dataset(spark, folder)
    return loads.summarize_loads(
        dataset.read("breach_events"), dataset.read("breach_loads")
    )


def breach_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of each breach, including those that upserts overwrite."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("breach_events")
    history.record_revisions(warehouse, dataset.read("breach_loads"))
    return warehouse.read(history.BREACH_HISTORY)


def ingest_kev(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Upsert the KEV feed entries and return the full raw catalog."""
    dataset = Dataset(spark, folder, settings)
    warehouse = dataset.working_copy("kev_entries")
    ingest.ingest_catalog(warehouse, dataset.read("kev_feeds"))
    return warehouse.read(RAW_CATALOG)


def kev_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's parse status and its counts of rejected and added entries."""
    dataset = Dataset(spark, folder)
    return catalog.summarize_feeds(
        dataset.read("kev_entries"), dataset.read("kev_feeds")
    )


def kev_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed's new listings and changes to due dates and ransomware use."""
    dataset = Dataset(spark, folder)
    return catalog.detect_catalog_changes(
        dataset.read("kev_entries"), dataset.read("kev_feeds")
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate key and not-null violations that would block writing each source."""
    sources = ("breach_loads", "kev_feeds", "breach_events", "kev_entries")
    return quality.count_source_violations(*map(Dataset(spark, folder).read, sources))
