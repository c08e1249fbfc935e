"""SCD Type 2 history table that preserves breach versions overwritten by upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from breachlens.operators.merging import select_distinct_keys
from breachlens.plans.loads import LOAD_ORDER, get_accepted_rows
from breachlens.plans.revisions import (
    VERSIONED_COLUMNS,
    build_initial_versions,
    build_version_history,
)
from breachlens.scratch import materialize
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import RAW_BREACHES, Table

_VERSIONED_SCHEMA = {name: RAW_BREACHES.columns[name] for name in VERSIONED_COLUMNS}

BREACH_HISTORY = Table(
    "mart.breach_revision_history",
    {
        "event_id": "string",
        "version_no": "int",
        **_VERSIONED_SCHEMA,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
    },
    key=("event_id", "version_no"),
    required=("valid_from", "is_current"),
    position=RAW_BREACHES.position,
)

# All load rows applied to the history. No-op rows are kept, as a late load can make them changes.
APPLIED_REPORTS = Table(
    "staging.applied_breach_reports",
    {
        **dict.fromkeys(LOAD_ORDER, "bigint"),
        "event_id": "string",
        **_VERSIONED_SCHEMA,
        "ingested_at": "timestamp",
    },
    key=(*LOAD_ORDER, "event_id"),
)


def record_revisions(warehouse: Warehouse, loads_df: DataFrame) -> int:
    """Update the history from loads before ingestion and return the number of versions written.

    Existing breaches with no history are seeded as initial versions. Each event ID in the loads has
    its versions recomputed from all its reports, so late, duplicate and out-of-order loads are safe.
    Adding reports never reduces the version count, so the upsert leaves no stale versions.
    """
    warehouse.create(RAW_BREACHES, BREACH_HISTORY)
    accepted_df = get_accepted_rows(loads_df, warehouse.settings.date_formats)
    incoming_df = materialize(
        accepted_df.select(*APPLIED_REPORTS.columns).distinct(), "reports"
    )
    warehouse.upsert(APPLIED_REPORTS, incoming_df)
    incoming_ids_df = select_distinct_keys(incoming_df, ["event_id"])

    first_versions_df = warehouse.read(BREACH_HISTORY, with_positions=True).filter(
        "version_no = 1"
    )
    untracked_df = build_initial_versions(warehouse.read(RAW_BREACHES)).join(
        first_versions_df, "event_id", "left_anti"
    )
    baseline_df = (
        first_versions_df.filter(isnull("first_position"))
        .select(*untracked_df.columns)
        .union(untracked_df)
    )
    revised_df = build_version_history(
        baseline_df, warehouse.read(APPLIED_REPORTS, keys=incoming_ids_df)
    )
    unrevised_df = untracked_df.join(incoming_ids_df, "event_id", "left_anti")
    versions_df = revised_df.unionByName(unrevised_df, allowMissingColumns=True)
    return warehouse.upsert(BREACH_HISTORY, versions_df)
