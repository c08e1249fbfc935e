"""Streaming jobs for breach loads: raw table upserts, industry mart updates, alerts and scoring."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from breachlens.functions.risk import is_mega_breach
from breachlens.jobs.ingest import store_breaches
from breachlens.jobs.marts import (
    build_industry_mart,
    count_sizes,
    restate_industry_mart,
)
from breachlens.model.linear import LinearModel
from breachlens.operators.merging import (
    pre_streaming_value,
    filter_by_batch_keys,
    upsert_rows_in_source_order,
)
from breachlens.plans.loads import LOAD_ORDER, get_accepted_rows
from breachlens.plans.pressure import with_pressure
from breachlens.plans.staging import clean_breaches
from breachlens.scratch import cached, materialize
from breachlens.session import run_concurrently
from breachlens.sources.warehouse import Warehouse
from breachlens.streaming.repeats import deduplicate_stream
from breachlens.streaming.runner import start_stream
from breachlens.streaming.tables import BREACH_SCORES, MEGA_BREACH_ALERTS
from breachlens.tables import RAW_BREACHES, SIZE_COUNTS


def upsert_breaches(
    warehouse: Warehouse, breach_loads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert into the raw breach table. A row never overwrites one that is later in load order."""
    warehouse.create(RAW_BREACHES)

    def write_batch(batch_df: DataFrame) -> None:
        _, after_df = get_before_and_after_rows(warehouse, batch_df)
        store_breaches(warehouse.append, batch_df, after_df)

    return start_stream(
        warehouse, "breach_upserts", breach_loads, write_batch, interval
    )


def maintain_industry_mart(
    warehouse: Warehouse, breach_loads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert breaches like ``upsert_breaches`` and recompute the mart rows each batch affects.

    The mart and the size counts are rebuilt on startup, so they are consistent with the raw table
    regardless of previous runs.
    """
    warehouse.create(RAW_BREACHES)
    rebuild_tasks = (
        partial(build, warehouse) for build in (build_industry_mart, count_sizes)
    )
    run_concurrently(warehouse.spark, rebuild_tasks)

    def write_batch(batch_df: DataFrame) -> None:
        before_df, after_df = get_before_and_after_rows(warehouse, batch_df)

        def update_mart() -> None:
            _, size_counts_df = restate_industry_mart(warehouse, before_df, after_df)
            warehouse.append(SIZE_COUNTS, size_counts_df)

        write_breaches = partial(store_breaches, warehouse.append, batch_df, after_df)
        run_concurrently(warehouse.spark, [update_mart, write_breaches])

    return start_stream(
        warehouse, "industry_metrics", breach_loads, write_batch, interval
    )


def alert_on_mega_breaches(
    warehouse: Warehouse, breach_loads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one alert per mega breach, based on its first qualifying row in load order.

    No alert is raised for a breach that was already a mega breach before any stream modified the
    raw table. The alerts are therefore the same whether ``upsert_breaches`` runs before, during or
    after this stream.
    """
    warehouse.create(RAW_BREACHES, MEGA_BREACH_ALERTS)
    raw_df = warehouse.read(RAW_BREACHES, with_positions=True)
    baseline_df = raw_df.select(
        "event_id", pre_streaming_value("records_affected").alias("stored_records")
    )
    report_struct = struct(
        *LOAD_ORDER,
        col("ingested_at").alias("loaded_at"),
        "event_date",
        "organization",
        "records_affected",
    )
    first_reports_df = (
        get_accepted_rows(breach_loads, warehouse.settings.date_formats)
        .filter(is_mega_breach(col("records_affected")))
        .groupBy("event_id")
        .agg(F.min(report_struct).alias("first"))
        .select("event_id", "first.*")
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as reports_df:
            alerts_df = reports_df.join(
                filter_by_batch_keys(baseline_df, reports_df, ["event_id"]),
                "event_id",
                "left",
            )
            is_new_mega_breach = ~is_mega_breach(col("stored_records"))
            warehouse.append(MEGA_BREACH_ALERTS, alerts_df.filter(is_new_mega_breach))

    return start_stream(
        warehouse, "mega_breach_alerts", first_reports_df, write_batch, interval
    )


def score_reports(
    warehouse: Warehouse,
    breach_loads: DataFrame,
    model_path: str,
    pressure: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each dated load row with the saved model and append the deduplicated scores.

    Raises:
        FileNotFoundError: No model exists at ``model_path``.
    """
    model = LinearModel.load(warehouse.spark, model_path)
    warehouse.create(BREACH_SCORES)
    accepted_df = get_accepted_rows(breach_loads, warehouse.settings.date_formats)
    reports_df = with_pressure(clean_breaches(accepted_df), pressure)
    scores_df = deduplicate_stream(
        model.score(reports_df).select(*BREACH_SCORES.columns), *LOAD_ORDER
    )
    write_batch = partial(warehouse.append, BREACH_SCORES)
    return start_stream(warehouse, "breach_scores", scores_df, write_batch, interval)


def get_before_and_after_rows(
    warehouse: Warehouse, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the before and after images of the raw rows a batch changes, in one table scan."""
    existing_df = warehouse.read(
        RAW_BREACHES, with_positions=True, keys=batch_df.select("event_id")
    )
    existing_df = materialize(existing_df, "known-breaches")
    accepted_df = get_accepted_rows(batch_df, warehouse.settings.date_formats)
    after_df = upsert_rows_in_source_order(
        existing_df, accepted_df, RAW_BREACHES, LOAD_ORDER
    )
    after_df = materialize(after_df, "changed-breaches")
    return filter_by_batch_keys(existing_df, after_df, ["event_id"]), after_df
