"""End-to-end refresh from landed input to the marts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from breachlens.jobs import ingest, marts
from breachlens.plans.portal import PORTAL_URL
from breachlens.session import run_concurrently
from breachlens.sources.csv_documents import CsvDocuments, CsvTexts
from breachlens.sources.dataset import Dataset
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import CORE_TABLES, STAGED_CATALOG


@dataclass(frozen=True)
class LandedInput:
    """Input that has landed since the last refresh. Every source is optional."""

    exports: CsvDocuments | None = None
    breach_loads: DataFrame | None = None
    feeds: DataFrame | None = None
    responses: DataFrame | None = None
    portal_url: str = PORTAL_URL

    @classmethod
    def of(cls, dataset: Dataset) -> "LandedInput":
        """Read all input tables from a dataset."""
        other_inputs = map(dataset.read, ("breach_loads", "kev_feeds", "nvd_responses"))
        return cls(CsvTexts(dataset.read("portal_files")), *other_inputs)


def full_refresh(warehouse: Warehouse, landed: LandedInput, as_of: date) -> DataFrame:
    """Upsert the input, rebuild the staged tables and marts, and summarize all eight tables.

    The breach and vulnerability branches are independent upstream of the marts, so they run
    concurrently. Every step is atomic and idempotent, so an interrupted refresh can be recovered
    by rerunning it.
    """
    warehouse.create(*CORE_TABLES)

    def refresh_breaches() -> None:
        # Apply loads last so they take precedence over exports. One table rewrite covers both.
        if landed.exports is not None:
            write = (
                warehouse.upsert if landed.breach_loads is None else warehouse.append
            )
            ingest.load_exports(warehouse, landed.exports, landed.portal_url, write)
        if landed.breach_loads is not None:
            ingest.ingest_breaches(warehouse, landed.breach_loads)
        marts.stage_breaches(warehouse)

    def refresh_vulnerabilities() -> None:
        if landed.feeds is not None:
            ingest.ingest_catalog(warehouse, landed.feeds)
        # Stage before enriching so that newly listed ids are looked up in the same run.
        marts.stage_catalog(warehouse)
        if landed.responses is not None:
            ingest.enrich_cves(warehouse, landed.responses, listed_in=STAGED_CATALOG)

    run_concurrently(warehouse.spark, [refresh_breaches, refresh_vulnerabilities])
    marts.build_marts_from_staged(warehouse, as_of)
    return marts.describe_tables(warehouse, CORE_TABLES)
