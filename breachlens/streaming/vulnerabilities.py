"""Streaming jobs for catalog feeds and scoring responses: pressure, enrichment and fetch health."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, isnotnull, isnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from breachlens.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_hour
from breachlens.jobs.ingest import store_entries
from breachlens.operators.merging import (
    filter_by_batch_keys,
    upsert_rows_in_source_order,
)
from breachlens.operators.skew import Salting
from breachlens.plans.catalog import ENTRY_ORDER, get_accepted_entries, flatten_feeds
from breachlens.plans.enrichment import (
    get_catalog_ids,
    aggregate_fetch_state,
    is_ok,
    read_responses,
)
from breachlens.plans.pressure import (
    WINDOWS_BY_DIRECTION,
    update_window_counts,
    compute_window_counts,
)
from breachlens.scratch import cached, materialize
from breachlens.sources.warehouse import Warehouse
from breachlens.streaming.repeats import deduplicate_stream
from breachlens.streaming.runner import start_stream
from breachlens.streaming.tables import (
    ENRICHMENT_DELAYS,
    FETCH_HEALTH,
    FETCH_STATE,
    SUCCESSFUL_RESPONSES,
    LIVE_PRESSURE,
)
from breachlens.tables import RAW_CATALOG, Table

RATE_LIMITED_STATUS = 429
# A newly listed vulnerability should be enriched within a week.
ENRICHMENT_DEADLINE_HOURS = 168


def maintain_pressure(
    warehouse: Warehouse, feeds: DataFrame, as_of: date, interval: str | None = None
) -> StreamingQuery:
    """Upsert feed entries into the raw catalog and incrementally update the monthly counts.

    The counts for months up to ``as_of`` are rebuilt on startup, so they match the catalog after
    any interruption. A replayed batch changes them only if its entries are not already in the
    catalog.
    """
    warehouse.create(RAW_CATALOG)
    windows = WINDOWS_BY_DIRECTION[warehouse.settings.window_direction]
    warehouse.replace(
        LIVE_PRESSURE,
        compute_window_counts(warehouse.read(RAW_CATALOG), as_of, windows),
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(
            flatten_feeds(batch_df, warehouse.settings.date_formats)
        ) as flattened_df:
            entries_df = get_accepted_entries(flattened_df)
            existing_df = warehouse.read(
                RAW_CATALOG, with_positions=True, keys=entries_df.select("cve_id")
            )
            existing_df = materialize(existing_df, "known-listings")
            changed_df = upsert_rows_in_source_order(
                existing_df, entries_df, RAW_CATALOG, ENTRY_ORDER
            )
            store_entries(warehouse.append, batch_df, flattened_df, changed_df)
            counts_df = update_window_counts(
                warehouse.read(LIVE_PRESSURE), existing_df, entries_df, windows
            )
            warehouse.replace(LIVE_PRESSURE, counts_df)

    return start_stream(warehouse, "kev_pressure", feeds, write_batch, interval)


def track_enrichment(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track each CVE's response count, last outcome and last successfully fetched severity data."""
    fetch_state_df = aggregate_fetch_state(_deduplicate_responses(responses))
    return _start_aggregate_upserts(
        warehouse, "cve_enrichment", fetch_state_df, FETCH_STATE, interval
    )


def watch_fetch_health(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Aggregate the scoring service's outcomes, rate-limited responses and retries per UTC hour."""
    outcome_counts = {
        name: count_if(col("outcome") == name) for name in ("ok", "skipped", "failed")
    }
    hourly_df = (
        _deduplicate_responses(responses, "fetched_at", "outcome", "status", "attempt")
        .groupBy(utc_hour(col("fetched_at")).alias("window_start"))
        .agg(
            F.count("*").alias("response_count"),
            *(count.alias(f"{name}_count") for name, count in outcome_counts.items()),
            count_if(col("status") == RATE_LIMITED_STATUS).alias("rate_limited_count"),
            count_if(col("attempt") > 1).alias("retry_count"),
            (outcome_counts["failed"] / F.count("*")).alias("failure_rate"),
        )
    )
    return _start_aggregate_upserts(
        warehouse, "fetch_health", hourly_df, FETCH_HEALTH, interval
    )


def measure_enrichment_delay(
    warehouse: Warehouse,
    feeds: DataFrame,
    responses: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the delay until each new CVE's first successful response, within a one-week window.

    A CVE is new if it is absent from the raw catalog at startup, ignoring rows added by streamed
    feeds. A late-arriving feed can shift the window back to include any earlier response, so all
    successful response timestamps are persisted. Each batch recomputes only the CVEs it contains.
    """
    catalog_df = warehouse.read(RAW_CATALOG, with_positions=True)
    baseline_ids_df = get_catalog_ids(catalog_df.filter(isnull("first_position")))
    warehouse.create(ENRICHMENT_DELAYS, SUCCESSFUL_RESPONSES)
    feed_events_df = get_accepted_entries(
        flatten_feeds(feeds, warehouse.settings.date_formats)
    ).select("cve_id", col("fetched_at").alias("first_seen_at"))
    response_events_df = (
        read_responses(responses)
        .filter(is_ok())
        .select("cve_id", col("fetched_at").alias("enriched_at"))
    )

    def write_batch(batch_df: DataFrame) -> None:
        events_df = materialize(batch_df.distinct(), "sightings-and-answers")
        warehouse.append(
            SUCCESSFUL_RESPONSES, events_df.filter(isnotnull("enriched_at"))
        )
        existing_df = warehouse.read(ENRICHMENT_DELAYS, keys=events_df.select("cve_id"))
        first_seen_df = (
            events_df.unionByName(existing_df, allowMissingColumns=True)
            .filter(isnotnull("first_seen_at"))
            .groupBy("cve_id")
            .agg(F.min("first_seen_at").alias("first_seen_at"))
            .join(
                filter_by_batch_keys(baseline_ids_df, events_df, ["cve_id"]),
                "cve_id",
                "left_anti",
            )
        )
        first_seen_df = materialize(first_seen_df, "first-seen")
        matched_responses_df = warehouse.read(
            SUCCESSFUL_RESPONSES, keys=first_seen_df.select("cve_id")
        )
        delays_df = _compute_enrichment_delays(
            first_seen_df, materialize(matched_responses_df, "answers")
        )
        warehouse.append(ENRICHMENT_DELAYS, delays_df)

    combined_df = feed_events_df.unionByName(
        response_events_df, allowMissingColumns=True
    )
    return start_stream(
        warehouse, "enrichment_delay", combined_df, write_batch, interval
    )


def _compute_enrichment_delays(
    first_seen_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    delay_micros = unix_micros("enriched_at") - unix_micros("first_seen_at")
    within_deadline_df = (
        Salting.measure(responses_df, ["cve_id"])
        .join(responses_df, first_seen_df, spread_by="enriched_at")
        .filter(
            (delay_micros >= 0)
            & (delay_micros < ENRICHMENT_DEADLINE_HOURS * MICROS_PER_HOUR)
        )
        .groupBy("cve_id")
        .agg(F.min("enriched_at").alias("enriched_at"))
    )
    delays_df = first_seen_df.join(within_deadline_df, "cve_id", "left")
    return delays_df.withColumn(
        "delay_seconds", floor(delay_micros / MICROS_PER_SECOND)
    )


def _deduplicate_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Parse responses and deduplicate by ID, selecting only the ID and ``columns`` if given."""
    parsed_df = read_responses(responses)
    projected_df = parsed_df.select("response_id", *columns) if columns else parsed_df
    return deduplicate_stream(projected_df, "response_id")


def _start_aggregate_upserts(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    table: Table,
    interval: str | None,
) -> StreamingQuery:
    """Upsert each batch's updated groups. Spark holds their state, so the table is never read."""
    warehouse.create(table)
    updates_df = aggregate_df.select(*table.columns)
    return start_stream(
        warehouse, name, updates_df, partial(warehouse.append, table), interval
    )
