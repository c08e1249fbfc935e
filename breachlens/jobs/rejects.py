"""Quarantine tables that hold rejected input for manual review."""

from breachlens.plans.catalog import ENTRY_FIELDS
from breachlens.sources.inputs import BREACH_LOADS, KEV_FEEDS
from breachlens.tables import RAW_CATALOG, Table

UNUSABLE_EXPORTS = Table(
    "rejects.portal_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "missing_roles": "string",
        "found_headers": "array<string>",
    },
    key=("file_id",),
)

UNUSABLE_LOADS = Table(
    "rejects.breach_files",
    {"file_name": "string", "missing_columns": "array<string>", "is_empty": "boolean"},
    key=("file_name",),
)

REJECTED_LOAD_ROWS = Table(
    "rejects.breach_rows", BREACH_LOADS, key=("load_id", "line_no")
)

REJECTED_ENTRIES = Table(
    "rejects.kev_entries",
    {
        "feed_id": "bigint",
        "entry_no": "int",
        "written_date_added": "string",
        **{column: RAW_CATALOG.columns[column] for column in ENTRY_FIELDS.values()},
    },
    key=("feed_id", "entry_no"),
)

UNREADABLE_FEEDS = Table("rejects.kev_feeds", KEV_FEEDS, key=("feed_id",))

FAILED_LOOKUPS = Table(
    "rejects.failed_lookups",
    {"cve_id": "string", "status_text": "string"},
    key=("cve_id",),
)

REJECT_TABLES = (
    UNUSABLE_EXPORTS,
    UNUSABLE_LOADS,
    REJECTED_LOAD_ROWS,
    REJECTED_ENTRIES,
    UNREADABLE_FEEDS,
    FAILED_LOOKUPS,
)
