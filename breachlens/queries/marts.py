"""Queries that build the staged tables and the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlens import tables
from breachlens.jobs import marts, refresh
from breachlens.jobs.preview import preview_settings
from breachlens.queries.defaults import AS_OF, PROPOSED_SETTINGS, REFRESHED_AS_OF
from breachlens.queries.views import Views
from breachlens.scratch import scratch_folder
from breachlens.settings import Settings
from breachlens.sources.dataset import STORED_TABLES, Dataset


def stage_kev(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Stage and return the latest KEV listing for each CVE."""
    warehouse = Dataset(spark, folder, settings).working_copy("kev_entries")
    marts.stage_catalog(warehouse)
    return warehouse.read(tables.STAGED_CATALOG).drop("updated_at")


def stage_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return breaches that have an event date, with ransomware and mega breach flags."""
    warehouse = Dataset(spark, folder).working_copy("breach_events")
    marts.stage_breaches(warehouse)
    return warehouse.read(tables.STAGED_BREACHES).drop("updated_at")


def industry_time_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the industry mart.

    Contains breach count, ransomware share, median size and mega breach rate by month and industry.
    """
    warehouse = Dataset(spark, folder).working_copy("breach_events")
    marts.build_industry_mart(warehouse)
    return warehouse.read(tables.INDUSTRY_MART)


def incremental_industry_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the industry mart from the breach loads and return the restated rows."""
    dataset = Dataset(spark, folder)
    return marts.update_industry_mart(
        dataset.working_copy("breach_events"), dataset.read("breach_loads")
    )


def kev_pressure(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build and return the pressure mart: KEV additions and mean CVSS for 37 consecutive months."""
    warehouse = Dataset(spark, folder, settings).working_copy(
        "kev_entries", "cve_enriched"
    )
    marts.build_pressure_mart(warehouse, as_of)
    return warehouse.read(tables.PRESSURE_MART)


def model_training_set(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build and return the training mart: breaches with monthly pressure and high-impact labels."""
    warehouse = Dataset(spark, folder, settings).working_copy(*STORED_TABLES)
    marts.build_training_mart(warehouse, as_of)
    return warehouse.read(tables.TRAINING_MART)


def point_in_time_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build a training set using only pressure features known before each breach's event date."""
    return Views(spark, folder).point_in_time_training_set()


def build_marts(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild both staged tables and the three marts, and return a summary of the output."""
    return marts.build_marts(
        Dataset(spark, folder, settings).working_copy(*STORED_TABLES), as_of
    )


def full_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date = REFRESHED_AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Ingest all landed input, rebuild the marts and return the training mart."""
    dataset = Dataset(spark, folder, settings)
    warehouse = dataset.working_copy(*STORED_TABLES)
    refresh.full_refresh(warehouse, refresh.LandedInput.of(dataset), as_of)
    return warehouse.read(tables.TRAINING_MART)


def preview_settings_change(
    spark: SparkSession,
    folder: str,
    as_of: date = REFRESHED_AS_OF,
    settings: Settings = PROPOSED_SETTINGS,
) -> DataFrame:
    """Return a column-level diff of refresh output under the current and proposed settings."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy(*STORED_TABLES)
    landed = refresh.LandedInput.of(dataset)
    return preview_settings(
        warehouse, landed, settings, as_of, scratch_folder(spark, "proposed")
    )
