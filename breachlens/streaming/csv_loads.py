"""Streaming ingestion of unified breach CSV files, with a ledger of row counts per load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from breachlens.functions.numbers import null_to_zero
from breachlens.jobs.ingest import store_breaches
from breachlens.jobs.rejects import UNUSABLE_LOADS
from breachlens.plans.loads import cast_load_columns
from breachlens.scratch import cached, materialize
from breachlens.sources import landed_files
from breachlens.sources.csv_documents import (
    CsvTexts,
    get_unusable_loads,
    parse_usable_loads,
)
from breachlens.sources.inputs import FILES_PER_BATCH
from breachlens.sources.warehouse import Warehouse
from breachlens.streaming.breaches import get_before_and_after_rows
from breachlens.streaming.runner import start_stream
from breachlens.streaming.tables import LOAD_LEDGER
from breachlens.tables import RAW_BREACHES

_CURRENT_COUNT_COLUMNS = ("current_count", "current_new_count")


def load_csv_files(
    warehouse: Warehouse,
    landing: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert CSV files into the raw breach table and update the load ledger.

    Handles late, duplicate and out-of-order files. Rows without an ID, and files that are empty or
    lack a required column, are quarantined. Each load's current row counts are recomputed on
    startup, so they match the raw table after any interruption, then updated incrementally.

    Raises:
        FileNotFoundError: The landing directory does not exist.
    """
    files_df = landed_files.stream_load_files(warehouse.spark, landing, files_per_batch)
    warehouse.create(RAW_BREACHES, LOAD_LEDGER, UNUSABLE_LOADS)
    ledger_df = warehouse.read(LOAD_LEDGER).drop(*_CURRENT_COUNT_COLUMNS)
    current_counts_df = _count_current_rows_by_load(
        warehouse.read(RAW_BREACHES, with_positions=True), 1
    )
    warehouse.replace(
        LOAD_LEDGER, ledger_df.join(current_counts_df, "load_id", "left").fillna(0)
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as texts_df:
            documents = CsvTexts(texts_df)
            parsed_df = parse_usable_loads(documents)
            grouped_rows = parsed_df.groupBy(*parsed_df.drop("loaded_at").columns)
            loads_df = materialize(
                grouped_rows.agg(F.min("loaded_at").alias("loaded_at")), "loads"
            )
            empty_files_df = landed_files.list_empty_files(warehouse.spark, landing)
            landed_df = documents.files.unionByName(
                empty_files_df, allowMissingColumns=True
            )
            new_unusable_df = get_unusable_loads(landed_df).join(
                warehouse.read(UNUSABLE_LOADS), "file_name", "anti"
            )
            warehouse.append(UNUSABLE_LOADS, new_unusable_df)
        before_df, after_df = get_before_and_after_rows(warehouse, loads_df)
        warehouse.append(
            LOAD_LEDGER, _build_ledger_rows(warehouse, loads_df, before_df, after_df)
        )
        store_breaches(warehouse.append, loads_df, after_df)

    return start_stream(warehouse, "csv_loads", files_df, write_batch, interval)


def _build_ledger_rows(
    warehouse: Warehouse, loads_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Build ledger rows for the loads in this batch and the loads whose rows they overwrite."""
    count_exprs = {
        "record_count": count("*"),
        "rejected_count": count_if("rejected"),
        "bad_date_count": count_if("bad_date"),
        "bad_size_count": count_if("bad_count"),
    }
    typed_df = cast_load_columns(loads_df, warehouse.settings.date_formats)
    batch_counts_df = typed_df.groupBy("load_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    deltas_df = _count_current_rows_by_load(after_df, 1).union(
        _count_current_rows_by_load(before_df, -1)
    )
    updates_df = materialize(
        batch_counts_df.unionByName(deltas_df, allowMissingColumns=True), "ledger-news"
    )
    combined_df = updates_df.unionByName(
        warehouse.read(LOAD_LEDGER, keys=updates_df.select("load_id"))
    )
    ledger_df = combined_df.groupBy("load_id").agg(
        *(F.max(name).alias(name) for name in count_exprs),
        *(null_to_zero(F.sum(name)).alias(name) for name in _CURRENT_COUNT_COLUMNS),
    )
    return ledger_df.filter(isnotnull("record_count"))


def _count_current_rows_by_load(raw_df: DataFrame, sign: int) -> DataFrame:
    """Count the rows last written by each load, and the subset that did not predate streaming."""
    streamed_df = raw_df.filter(isnotnull("last_position"))
    return streamed_df.groupBy(col("last_position.load_id").alias("load_id")).agg(
        (sign * count("*")).alias("current_count"),
        (sign * count("first_position")).alias("current_new_count"),
    )
