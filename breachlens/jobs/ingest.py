"""Ingest landed input into the raw tables and the enrichment table.

Each upsert is atomic, so an interrupted job leaves its table either unchanged or fully updated.
Jobs are idempotent: rerunning one on the same input produces the same table.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from breachlens.jobs import rejects
from breachlens.operators.merging import upsert_rows
from breachlens.plans import catalog, enrichment, loads, portal
from breachlens.scratch import cached, materialize
from breachlens.session import run_concurrently
from breachlens.sources.csv_documents import CsvDocuments
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import ENRICHED_CVES, RAW_BREACHES, RAW_CATALOG, Table

log = logging.getLogger(__name__)

# ``Warehouse.upsert`` in batch jobs, or ``Warehouse.append`` in streaming jobs.
Writer = Callable[[Table, DataFrame], int]


@dataclass(frozen=True)
class IngestReport:
    """Record counts for one ingestion run.

    Attributes:
        table: Name of the target table.
        submitted: Number of input rows, entries or ids.
        upserted: Number of keys inserted or updated.
        set_aside: Number of input records that were rejected or whose lookup failed.
        unusable_files: Number of files rejected entirely.
    """

    table: str
    submitted: int
    upserted: int
    set_aside: int = 0
    unusable_files: int = 0


def load_exports(
    warehouse: Warehouse,
    exports: CsvDocuments,
    source_url: str = portal.PORTAL_URL,
    write: Writer | None = None,
) -> tuple[IngestReport, DataFrame]:
    """Convert portal exports and upsert them into the raw breach table in arrival order.

    Returns the report and the upserted rows, each with its latest ``file_id`` and ``was_stored``.
    If another upsert follows, pass the warehouse's ``append`` as ``write`` to avoid a rewrite.
    """
    write = write or warehouse.upsert
    warehouse.create(RAW_BREACHES)
    parsed = portal.parse_exports(exports, warehouse.settings.date_formats)

    def convert_and_upsert() -> tuple[int, int, DataFrame]:
        converted = portal.convert_disclosures(parsed.disclosures, source_url)
        converted = materialize(converted, "converted")
        upserts = portal.build_disclosure_upserts(
            warehouse.read(RAW_BREACHES), converted
        )
        upserts = materialize(upserts, "loaded-exports")
        return converted.count(), write(RAW_BREACHES, upserts), upserts

    write_rejects = partial(warehouse.upsert, rejects.UNUSABLE_EXPORTS, parsed.unusable)
    (submitted, upserted, upserts), unusable = run_concurrently(
        warehouse.spark, [convert_and_upsert, write_rejects]
    )
    return (
        _log_report(IngestReport(RAW_BREACHES.name, submitted, upserted, 0, unusable)),
        upserts,
    )


def ingest_breaches(warehouse: Warehouse, breach_loads: DataFrame) -> IngestReport:
    """Upsert unified breach loads into the raw breach table, quarantining rows without an id."""
    warehouse.create(RAW_BREACHES)
    existing = warehouse.read(RAW_BREACHES)
    upserted = loads.build_breach_upserts(
        existing, breach_loads, warehouse.settings.date_formats
    )
    return store_breaches(warehouse.upsert, breach_loads, upserted)


def store_breaches(
    write: Writer, breach_loads: DataFrame, upserted: DataFrame
) -> IngestReport:
    """Write the upserts to the raw breach table and quarantine rejected rows."""
    counts = run_concurrently(
        breach_loads.sparkSession,
        [
            breach_loads.count,
            lambda: write(RAW_BREACHES, upserted),
            lambda: write(
                rejects.REJECTED_LOAD_ROWS, loads.get_rejected_rows(breach_loads)
            ),
        ],
    )
    return _log_report(IngestReport(RAW_BREACHES.name, *counts))


def ingest_catalog(warehouse: Warehouse, feeds: DataFrame) -> IngestReport:
    """Upsert catalog feed entries into the raw catalog.

    Unreadable feeds and entries missing an id or a listing date are quarantined.
    """
    warehouse.create(RAW_CATALOG)
    with cached(
        catalog.flatten_feeds(feeds, warehouse.settings.date_formats)
    ) as flattened:
        existing = warehouse.read(RAW_CATALOG)
        entries = catalog.get_accepted_entries(flattened)
        upserted = upsert_rows(existing, entries, RAW_CATALOG, catalog.ENTRY_ORDER)
        return store_entries(warehouse.upsert, feeds, flattened, upserted)


def store_entries(
    write: Writer, feeds: DataFrame, flattened: DataFrame, upserted: DataFrame
) -> IngestReport:
    """Write the upserts to the raw catalog and quarantine rejected entries and unreadable feeds."""
    # Count first to populate the cache of flattened feeds, which all three writes then read.
    submitted = catalog.get_all_entries(flattened).count()
    outputs = {
        RAW_CATALOG: upserted,
        rejects.REJECTED_ENTRIES: catalog.get_rejected_entries(flattened),
        rejects.UNREADABLE_FEEDS: catalog.get_unreadable_feeds(flattened, feeds),
    }
    counts = run_concurrently(
        feeds.sparkSession, (partial(write, table, df) for table, df in outputs.items())
    )
    return _log_report(IngestReport(RAW_CATALOG.name, submitted, *counts))


def enrich_cves(
    warehouse: Warehouse,
    responses: DataFrame,
    limit: int | None = None,
    listed_in: Table = RAW_CATALOG,
) -> IngestReport:
    """Upsert severity data for all catalog ids, or the first ``limit`` in lexicographic order.

    Overwrites the failed lookups table with the ids whose latest fetch failed, and their status.
    """
    warehouse.create(ENRICHED_CVES)
    cve_ids = enrichment.get_catalog_ids(warehouse.read(listed_in), limit)
    if limit is not None:
        responses = responses.join(cve_ids, "cve_id", "left_semi")
    lookups = materialize(enrichment.join_fetch_state(cve_ids, responses), "lookups")
    upserted = enrichment.build_enrichment_upserts(
        warehouse.read(ENRICHED_CVES), lookups
    )
    counts = run_concurrently(
        warehouse.spark,
        [
            lookups.count,
            lambda: warehouse.upsert(ENRICHED_CVES, upserted),
            lambda: warehouse.replace(
                rejects.FAILED_LOOKUPS, enrichment.get_retryable_lookups(lookups)
            ),
        ],
    )
    return _log_report(IngestReport(ENRICHED_CVES.name, *counts))


def _log_report(report: IngestReport) -> IngestReport:
    log.info("%s", report)
    return report
