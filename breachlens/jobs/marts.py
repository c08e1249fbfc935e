"""Rebuild the staged tables and marts from the raw tables, or update incrementally after a load."""

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from breachlens.jobs.ingest import store_breaches
from breachlens.operators.merging import apply_upserts
from breachlens.plans import industry, loads, pressure, staging
from breachlens.scratch import materialize
from breachlens.session import run_concurrently
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import (
    ENRICHED_CVES,
    INDUSTRY_MART,
    PRESSURE_MART,
    RAW_BREACHES,
    RAW_CATALOG,
    SIZE_COUNTS,
    STAGED_BREACHES,
    STAGED_CATALOG,
    TRAINING_MART,
    Table,
)

REBUILT_TABLES = (
    STAGED_CATALOG,
    STAGED_BREACHES,
    INDUSTRY_MART,
    PRESSURE_MART,
    TRAINING_MART,
)

# Columns used to report a table's date range. Each table has at most one of them.
_DATE_COLUMNS = ("date_added", "event_date", "period_start")


def stage_catalog(warehouse: Warehouse) -> int:
    """Overwrite the staged catalog and return its row count."""
    staged = staging.stage_catalog(
        warehouse.read(RAW_CATALOG), warehouse.settings.ransomware_words
    )
    return warehouse.replace(STAGED_CATALOG, staged)


def stage_breaches(warehouse: Warehouse) -> int:
    """Overwrite the staged breach table and return its row count."""
    return warehouse.replace(STAGED_BREACHES, _build_staged_breaches(warehouse))


def build_industry_mart(warehouse: Warehouse, staged: DataFrame | None = None) -> int:
    """Rebuild the industry mart from ``staged`` if given, otherwise from the raw breach table."""
    staged = _build_staged_breaches(warehouse) if staged is None else staged
    return warehouse.replace(INDUSTRY_MART, industry.industry_time_metrics(staged))


def compute_pressure(
    warehouse: Warehouse, as_of: date, catalog: Table = RAW_CATALOG
) -> DataFrame:
    """Compute monthly pressure metrics from the stored catalog and enrichment tables."""
    entries = warehouse.read(catalog)
    enriched = warehouse.read(ENRICHED_CVES)
    windows = pressure.WINDOWS_BY_DIRECTION[warehouse.settings.window_direction]
    return pressure.monthly_pressure(entries, enriched, as_of, windows)


def compute_training_set(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute the training mart rows directly from the raw tables."""
    return pressure.training_set(
        _build_staged_breaches(warehouse), compute_pressure(warehouse, as_of)
    )


def build_pressure_mart(warehouse: Warehouse, as_of: date) -> int:
    """Rebuild the pressure mart directly from the raw catalog."""
    return warehouse.replace(PRESSURE_MART, compute_pressure(warehouse, as_of))


def build_training_mart(warehouse: Warehouse, as_of: date) -> int:
    """Rebuild the training mart directly from the raw tables."""
    return warehouse.replace(TRAINING_MART, compute_training_set(warehouse, as_of))


def build_marts(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Rebuild both staged tables and the three marts, and return their summary statistics.

    Each table is overwritten in its own atomic write, so all five stay readable if the job fails.
    """
    warehouse.create(RAW_BREACHES, RAW_CATALOG, ENRICHED_CVES)
    run_concurrently(
        warehouse.spark,
        [lambda: stage_catalog(warehouse), lambda: stage_breaches(warehouse)],
    )
    build_marts_from_staged(warehouse, as_of)
    return describe_tables(warehouse, REBUILT_TABLES)


def build_marts_from_staged(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild the three marts from the existing staged tables."""
    staged = warehouse.read(STAGED_BREACHES)

    def build_pressure_and_training_marts() -> None:
        pressure_df = materialize(
            compute_pressure(warehouse, as_of, STAGED_CATALOG), "pressure"
        )
        warehouse.replace(PRESSURE_MART, pressure_df)
        warehouse.replace(TRAINING_MART, pressure.training_set(staged, pressure_df))

    run_concurrently(
        warehouse.spark,
        [
            lambda: build_industry_mart(warehouse, staged),
            build_pressure_and_training_marts,
        ],
    )


def update_industry_mart(warehouse: Warehouse, breach_loads: DataFrame) -> DataFrame:
    """Ingest breach loads, incrementally update the industry mart and return the restated rows.

    The mart must be consistent with the raw table beforehand. It is written before the raw table,
    so a retry between the two writes can still find the updated breaches' previous groups.
    """
    warehouse.create(RAW_BREACHES)
    existing = warehouse.read(RAW_BREACHES, keys=breach_loads.select("event_id"))
    existing = materialize(existing, "known-breaches")
    upserted = loads.build_breach_upserts(
        existing, breach_loads, warehouse.settings.date_formats
    )
    setup_tasks = [
        lambda: materialize(upserted, "upserted"),
        lambda: count_sizes(warehouse),
    ]
    if not warehouse.exists(INDUSTRY_MART):
        setup_tasks.append(lambda: build_industry_mart(warehouse))
    upserted, *_ = run_concurrently(warehouse.spark, setup_tasks)
    restated, new_counts = restate_industry_mart(warehouse, existing, upserted)
    store_breaches(warehouse.upsert, breach_loads, upserted)
    counts = apply_upserts(
        warehouse.read(SIZE_COUNTS), new_counts, SIZE_COUNTS.key
    ).filter("breach_count > 0")
    warehouse.replace(SIZE_COUNTS, counts, basis=warehouse.state(RAW_BREACHES))
    return restated


def count_sizes(warehouse: Warehouse) -> None:
    """Recompute breach counts by size, unless they are up to date with the raw table."""
    raw_state = warehouse.state(RAW_BREACHES)
    if warehouse.basis(SIZE_COUNTS) != raw_state:
        warehouse.replace(
            SIZE_COUNTS,
            industry.compute_size_counts(warehouse.read(RAW_BREACHES)),
            raw_state,
        )


def restate_industry_mart(
    warehouse: Warehouse, existing: DataFrame, upserted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Update the mart to reflect the ``upserted`` raw rows replacing the ``existing`` ones.

    Each row adjusts a count by one and medians derive from the counts, so no other breach is read.
    Returns the restatements, and the updated size counts for the caller to persist.
    """
    deltas = materialize(industry.compute_size_counts(upserted, existing), "moves")
    affected_keys = deltas.select(*INDUSTRY_MART.key)
    counts = warehouse.read(SIZE_COUNTS, keys=affected_keys)
    new_counts = materialize(
        industry.apply_count_deltas(counts, deltas), "moved-counts"
    )
    old_metrics = warehouse.read(INDUSTRY_MART, keys=affected_keys)
    restated = industry.compute_restatements(
        old_metrics, apply_upserts(counts, new_counts, SIZE_COUNTS.key)
    )
    restated = materialize(restated, "restated")
    if not restated.isEmpty():
        mart = industry.apply_restatements(warehouse.read(INDUSTRY_MART), restated)
        warehouse.replace(INDUSTRY_MART, mart.hint("rebalance"))
    return restated, new_counts


def describe_tables(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return the row count and date range of each stored table."""

    def describe(table: Table) -> DataFrame:
        date_cols = [col(name) for name in _DATE_COLUMNS if name in table.columns]
        date_col = date_cols[0] if date_cols else lit(None).cast("date")
        return warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return functools.reduce(DataFrame.union, map(describe, tables))


def _build_staged_breaches(warehouse: Warehouse) -> DataFrame:
    return staging.stage_breaches(warehouse.read(RAW_BREACHES))
