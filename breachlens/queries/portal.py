"""Queries on the healthcare portal's exports."""

from pyspark.sql import DataFrame, SparkSession

from breachlens.jobs import conversion, ingest
from breachlens.plans import portal
from breachlens.plans.reconciliation import reconcile
from breachlens.plans.staging import clean_breaches
from breachlens.scratch import materialize, scratch_folder
from breachlens.sources.csv_documents import CsvTexts
from breachlens.sources.dataset import Dataset


def bind_portal_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each export's headers to the expected fields and flag invalid exports."""
    return portal.map_headers(_read_exports(spark, folder))


def convert_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each export to unified breach CSV and return the rows written."""
    output_path = scratch_folder(spark, "exports")
    return conversion.convert_exports(_read_exports(spark, folder), output_path).rows


def convert_portal_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the single large archive export to unified breach CSV and return the rows written."""
    archive = Dataset(spark, folder).read("portal_archive")
    return conversion.convert_archive(archive, scratch_folder(spark, "archive")).rows


def load_portal_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the converted exports into the raw breach table and return the upserted rows."""
    warehouse = Dataset(spark, folder).working_copy("breach_events")
    _, upserted = ingest.load_exports(warehouse, _read_exports(spark, folder))
    return upserted


def portal_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find disclosures that would be loaded under two IDs, with and without a duplicate suffix."""
    disclosures, _ = portal.parse_exports(_read_exports(spark, folder))
    converted = materialize(portal.convert_disclosures(disclosures), "converted")
    return portal.find_id_conflicts(
        converted, Dataset(spark, folder).read("breach_events")
    )


def portal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Match each archived disclosure to its organization's nearest stored report."""
    dataset = Dataset(spark, folder)
    return reconcile(
        dataset.read("portal_archive"), clean_breaches(dataset.read("breach_events"))
    )


def _read_exports(spark: SparkSession, folder: str) -> CsvTexts:
    return CsvTexts(Dataset(spark, folder).read("portal_files"))
