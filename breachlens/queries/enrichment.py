"""Queries for CVE enrichment from NVD API responses."""

from pyspark.sql import DataFrame, SparkSession

from breachlens.jobs import ingest
from breachlens.plans import enrichment
from breachlens.sources.dataset import Dataset
from breachlens.tables import ENRICHED_CVES


def enrichment_worklist(
    spark: SparkSession, folder: str, limit: int | None = enrichment.WORKLIST_LIMIT
) -> DataFrame:
    """List the catalog CVE IDs to fetch in an enrichment run, up to ``limit``."""
    return enrichment.build_worklist(Dataset(spark, folder).read("kev_entries"), limit)


def flatten_nvd_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each valid NVD response to its timestamps, one CVSS score and its first CWE."""
    return enrichment.flatten_responses(Dataset(spark, folder).read("nvd_responses"))


def enrich_cves(
    spark: SparkSession, folder: str, limit: int | None = None
) -> DataFrame:
    """Upsert severity data for catalog CVEs and return the full enrichment table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("kev_entries", "cve_enriched")
    ingest.enrich_cves(warehouse, dataset.read("nvd_responses"), limit)
    return warehouse.read(ENRICHED_CVES)


def enrichment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count catalog CVEs by the outcome of their latest fetch."""
    return enrichment.count_outcomes(_load_lookups(Dataset(spark, folder)))


def failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """List catalog CVEs whose latest fetch failed, with the response status."""
    return enrichment.get_retryable_lookups(_load_lookups(Dataset(spark, folder)))


def cvss_rescoring(spark: SparkSession, folder: str) -> DataFrame:
    """List the CVSS scores that pending responses would raise, lower, add or remove."""
    dataset = Dataset(spark, folder)
    return enrichment.detect_score_changes(
        dataset.read("cve_enriched"), _load_lookups(dataset)
    )


def enrichment_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """List catalog CVEs that still have no score after enrichment, with the reason."""
    tables = ("kev_entries", "cve_enriched", "nvd_responses")
    return enrichment.get_enrichment_backlog(*map(Dataset(spark, folder).read, tables))


def _load_lookups(dataset: Dataset) -> DataFrame:
    cve_ids = enrichment.get_catalog_ids(dataset.read("kev_entries"))
    return enrichment.join_fetch_state(cve_ids, dataset.read("nvd_responses"))
