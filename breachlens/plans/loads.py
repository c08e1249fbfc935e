"""Type casting of unified breach loads and their upserts into the raw breach table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
)

from breachlens.functions.dates import DATE_FORMATS, lenient_date
from breachlens.functions.numbers import lenient_count, null_to_zero
from breachlens.functions.text import empty_to_null
from breachlens.operators.merging import upsert_rows
from breachlens.operators.ordering import with_previous_state
from breachlens.sources.inputs import BREACH_CSV_COLUMNS
from breachlens.tables import RAW_BREACHES

# Rows are applied in this order, regardless of their load timestamp.
LOAD_ORDER = ("load_id", "line_no")


def cast_load_columns(
    loads: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Cast the load columns and flag parse failures and missing IDs. Malformed values never raise.

    Empty strings and unparseable dates become null; missing and unparseable counts become 0.
    """
    normalized = loads.withColumns(
        {name: empty_to_null(col(name)) for name in BREACH_CSV_COLUMNS}
    )
    parsed = normalized.withColumns(
        {
            "_date": lenient_date(col("event_date"), date_formats),
            "_count": lenient_count(col("records_affected")),
        }
    )
    return parsed.withColumns(
        {
            "event_date": col("_date"),
            "records_affected": null_to_zero("_count"),
            "bad_date": isnotnull("event_date") & isnull("_date"),
            "bad_count": isnotnull("records_affected") & isnull("_count"),
            "rejected": isnull("event_id"),
        }
    ).drop("_date", "_count")


def parse_loads(
    loads: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Deduplicate redelivered rows and apply ``cast_load_columns``."""
    return cast_load_columns(loads.drop("loaded_at").distinct(), date_formats)


def get_accepted_rows(
    loads: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the typed rows that have an ID, with the raw table and load order columns."""
    accepted = cast_load_columns(loads, date_formats).filter(~col("rejected"))
    return accepted.select(
        *LOAD_ORDER, *BREACH_CSV_COLUMNS, col("loaded_at").alias("ingested_at")
    )


def get_rejected_rows(loads: DataFrame) -> DataFrame:
    """Return the distinct rows that have no ID, with their original values."""
    return loads.filter(empty_to_null(col("event_id")).isNull()).distinct()


def build_breach_upserts(
    existing_df: DataFrame, loads: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the final row for each incoming ID after upserting all loads in order."""
    return upsert_rows(
        existing_df, get_accepted_rows(loads, date_formats), RAW_BREACHES, LOAD_ORDER
    )


def summarize_loads(existing_df: DataFrame, loads: DataFrame) -> DataFrame:
    """Count the rejected, superseded, inserted, updated and unchanged rows in each load.

    A row is superseded by a later row with the same ID in the same load. Each load is compared
    with the table state after all earlier loads.
    """
    values = struct(*RAW_BREACHES.values)
    latest_rows = (
        get_accepted_rows(loads)
        .groupBy("event_id", "load_id")
        .agg(max_by(values, "line_no").alias("last"))
        .select("event_id", "load_id", "last.*")
    )
    timeline = with_previous_state(
        latest_rows,
        existing_df.drop("ingested_at"),
        ["event_id"],
        ["load_id"],
        RAW_BREACHES.values,
    )
    change_counts = timeline.groupBy("load_id").agg(
        count_if(isnull("previous")).alias("inserted"),
        count_if(col("previous") != values).alias("updated"),
        count_if(col("previous") == values).alias("unchanged"),
    )
    row_counts = (
        cast_load_columns(loads)
        .select(*LOAD_ORDER, "rejected")
        .distinct()
        .groupBy("load_id")
        .agg(count("*").alias("submitted"), count_if("rejected").alias("rejected"))
    )
    superseded = expr("submitted - rejected - inserted - updated - unchanged").alias(
        "superseded"
    )
    summary = row_counts.join(change_counts, "load_id", "left").fillna(
        0, ["inserted", "updated", "unchanged"]
    )
    return summary.select(
        *row_counts.columns, superseded, "inserted", "updated", "unchanged"
    )
