"""Definitions of the tables written only by streaming jobs."""

from breachlens.plans import portal
from breachlens.plans.loads import LOAD_ORDER
from breachlens.plans.pressure import MART_WINDOWS
from breachlens.tables import ENRICHED_CVES, RAW_BREACHES, Table

CONVERTED_DISCLOSURES = Table(
    "live.converted_disclosures",
    {
        "file_id": "bigint",
        **{name: RAW_BREACHES.columns[name] for name in portal.CONVERTED_COLUMNS},
    },
    key=("file_id", "event_id"),
    required=("event_date",),
)

EXPORT_LEDGER = Table(
    "live.export_ledger",
    {
        "file_id": "bigint",
        "usable": "boolean",
        "record_count": "bigint",
        "converted_count": "bigint",
        "undated_count": "bigint",
        "suffixed_count": "bigint",
    },
    key=("file_id",),
)

LOAD_LEDGER = Table(
    "live.load_ledger",
    {
        "load_id": "bigint",
        "record_count": "bigint",
        "rejected_count": "bigint",
        "bad_date_count": "bigint",
        "bad_size_count": "bigint",
        "current_count": "bigint",
        "current_new_count": "bigint",
    },
    key=("load_id",),
)

MEGA_BREACH_ALERTS = Table(
    "live.mega_breach_alerts",
    {
        "event_id": "string",
        "load_id": "bigint",
        "line_no": "bigint",
        "loaded_at": "timestamp",
        "event_date": "date",
        "organization": "string",
        "records_affected": "bigint",
        "stored_records": "bigint",
    },
    key=("event_id",),
)

BREACH_SCORES = Table(
    "live.breach_scores",
    {
        "load_id": "bigint",
        "line_no": "bigint",
        "event_id": "string",
        "event_date": "date",
        "p_high_impact": "double",
    },
    key=LOAD_ORDER,
    required=("event_id", "event_date", "p_high_impact"),
)

LIVE_PRESSURE = Table(
    "live.kev_pressure",
    {"period_start": "date", **dict.fromkeys(MART_WINDOWS, "bigint")},
    key=("period_start",),
    required=tuple(MART_WINDOWS),
)

FETCH_STATE = Table(
    "live.cve_enrichment",
    {
        "cve_id": "string",
        "response_count": "bigint",
        "last_outcome": "string",
        "last_ok_at": "timestamp",
        **{name: ENRICHED_CVES.columns[name] for name in ENRICHED_CVES.values},
    },
    key=("cve_id",),
)

FETCH_HEALTH = Table(
    "live.fetch_health",
    {
        "window_start": "timestamp",
        "response_count": "bigint",
        "ok_count": "bigint",
        "skipped_count": "bigint",
        "failed_count": "bigint",
        "rate_limited_count": "bigint",
        "retry_count": "bigint",
        "failure_rate": "double",
    },
    key=("window_start",),
)

ENRICHMENT_DELAYS = Table(
    "live.enrichment_delay",
    {
        "cve_id": "string",
        "first_seen_at": "timestamp",
        "enriched_at": "timestamp",
        "delay_seconds": "bigint",
    },
    key=("cve_id",),
    required=("first_seen_at",),
)

SUCCESSFUL_RESPONSES = Table(
    "live.good_answers",
    {"cve_id": "string", "enriched_at": "timestamp"},
    key=("cve_id", "enriched_at"),
)

LIVE_TABLES = (
    CONVERTED_DISCLOSURES,
    EXPORT_LEDGER,
    LOAD_LEDGER,
    MEGA_BREACH_ALERTS,
    BREACH_SCORES,
    LIVE_PRESSURE,
    FETCH_STATE,
    FETCH_HEALTH,
    ENRICHMENT_DELAYS,
    SUCCESSFUL_RESPONSES,
)
