"""Conversion of the healthcare portal's disclosure exports into unified breach rows.

Exports have no IDs, and their headers vary in wording and order. Columns are therefore resolved by
substring matching, and IDs are derived from the organization name and the date.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    date_format,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nullifzero,
    regexp_replace,
    struct,
    transform,
    when,
)

from breachlens.functions.dates import DATE_FORMATS, lenient_date
from breachlens.functions.evaluation import prevent_pushdown
from breachlens.functions.numbers import lenient_count, null_to_zero
from breachlens.functions.text import UNKNOWN, empty_to_null, slug
from breachlens.operators.merging import filter_by_batch_keys, upsert_rows
from breachlens.operators.ordering import with_group_position
from breachlens.scratch import materialize
from breachlens.sources.csv_documents import CsvDocuments
from breachlens.tables import RAW_BREACHES

# Header substrings that identify each column role, in priority order.
HEADER_PHRASES_BY_ROLE = {
    "date": ("breach submission date", "submission date", "date"),
    "name": ("name of covered entity", "covered entity"),
    "breach_type": ("type of breach", "breach type"),
    "affected": ("individuals affected", "affected"),
    "state": ("state",),
    "location": ("location of breached information", "location"),
}
REQUIRED_ROLES = ("date", "name", "breach_type", "affected")

# Source metadata for converted rows, and the placeholder and suffix used in generated IDs.
PORTAL_INDUSTRY = "healthcare"
PORTAL_URL = "https://portal.example/breaches"
MISSING_NAME_PLACEHOLDER = "nan"
DUPLICATE_SUFFIX = "-dup"

CONVERTED_COLUMNS = (
    "event_id",
    "event_date",
    "industry",
    "breach_type",
    "records_affected",
    "location",
    "source_url",
)


def map_headers(exports: CsvDocuments) -> DataFrame:
    """Return the header matched to each role per export, and whether the export is ``usable``."""
    headers = (
        get("header", _index(role)).alias(f"{role}_header")
        for role in HEADER_PHRASES_BY_ROLE
    )
    return _with_header_mapping(exports.files).select(
        "file_id", *headers, "missing_roles", "usable"
    )


def get_unusable_exports(exports: CsvDocuments) -> DataFrame:
    """Return the exports that cannot be converted, with their missing roles and actual headers."""
    unusable = _with_header_mapping(exports.files).filter(~col("usable"))
    return unusable.select(
        "file_id", "file_name", "missing_roles", col("header").alias("found_headers")
    )


def validate_exports(exports: CsvDocuments) -> None:
    """Raise ``ValueError`` if any export lacks a required column, naming one such export."""
    if export := get_unusable_exports(exports).first():
        found_headers = [header for header in export.found_headers or [] if header]
        raise ValueError(
            f"{export.file_name} has no column for {export.missing_roles} in {found_headers}"
        )


class ParsedExports(NamedTuple):
    """One typed disclosure per record of the usable exports, plus the ``get_unusable_exports`` rows."""

    disclosures: DataFrame
    unusable: DataFrame


def parse_exports(
    exports: CsvDocuments, date_formats: Sequence[str] = DATE_FORMATS
) -> ParsedExports:
    """Eagerly map the headers and parse the records in a single pass over the exports."""
    error_details = struct(
        "file_name", "missing_roles", col("header").alias("found_headers")
    )
    mapped_files = _with_header_mapping(exports.files).withColumn(
        "unusable", when(~col("usable"), error_details)
    )
    fields = {role: get("cells", _index(role)) for role in HEADER_PHRASES_BY_ROLE}
    # The source column is chosen per file, so an empty state doesn't fall back to the location.
    location = (
        when(_index("state").isNotNull(), fields["state"])
        .when(_index("location").isNotNull(), fields["location"])
        .otherwise(UNKNOWN)
    )
    event_date = lenient_date(fields["date"], date_formats)
    typed_cols = _parse_disclosure_columns(
        fields["name"], event_date, fields["breach_type"], fields["affected"], location
    )
    records = exports.records(mapped_files, col("usable"))
    parsed = records.select(
        "file_id", "landed_at", "record_no", *typed_cols, "unusable"
    )
    parsed = materialize(parsed, "disclosures")
    return ParsedExports(
        parsed.filter(isnotnull("record_no")).drop("unusable"),
        parsed.filter(isnull("record_no")).select("file_id", "unusable.*"),
    )


def convert_disclosures(
    disclosures: DataFrame, source_url: str = PORTAL_URL
) -> DataFrame:
    """Convert dated disclosures from ``parse_exports`` to breaches with IDs unique per export."""
    converted_df = _to_breach_rows(disclosures, ["file_id"], "record_no", source_url)
    return converted_df.select("file_id", "landed_at", "record_no", *CONVERTED_COLUMNS)


def convert_archive(
    archive: DataFrame,
    source_url: str = PORTAL_URL,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Convert the dated rows of a single very large export to breaches with unique IDs."""
    typed_cols = _parse_disclosure_columns(
        col("name_of_covered_entity"),
        lenient_date(col("breach_submission_date"), date_formats),
        col("type_of_breach"),
        col("individuals_affected"),
        col("state_code"),
    )
    disclosures = materialize(archive.select("row_no", *typed_cols), "disclosures")
    return _to_breach_rows(disclosures, [], "row_no", source_url).select(
        "row_no", *CONVERTED_COLUMNS
    )


def build_disclosure_upserts(
    existing_df: DataFrame, converted_df: DataFrame
) -> DataFrame:
    """Return the raw breach row for each converted ID after upserting exports in landing order.

    Exports supply no organization or description, so existing values are overwritten with null.
    """
    null_string = lit(None).cast("string")
    batch = converted_df.withColumns(
        {
            "organization": null_string,
            "description": null_string,
            "ingested_at": col("landed_at"),
        }
    )
    upserted = upsert_rows(existing_df, batch, RAW_BREACHES, ["landed_at", "file_id"])
    return upserted.select(*RAW_BREACHES.columns, "file_id", "was_stored")


def export_ledger(exports: CsvDocuments, disclosures: DataFrame) -> DataFrame:
    """Count the total, converted, undated and duplicate-suffixed records in each export."""
    has_date = isnotnull("event_date")
    row_count = col("count")
    aggregates = {
        "record_count": F.sum(row_count),
        "converted_count": F.sum(when(has_date, row_count)),
        "undated_count": F.sum(when(~has_date, row_count)),
        "suffixed_count": F.sum(when(has_date & (row_count > 1), row_count)),
    }
    id_counts = disclosures.groupBy("file_id", "name_part", "event_date").count()
    file_counts = id_counts.groupBy("file_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    ledger = map_headers(exports).join(file_counts, "file_id", "left")
    return ledger.select(
        "file_id", "usable", *(null_to_zero(name).alias(name) for name in aggregates)
    )


def find_id_conflicts(converted_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Find IDs that would be stored both with and without a duplicate suffix.

    A disclosure's ID gains a suffix when a later export contains another record with the same name
    and date, so the disclosure is inserted again under the new ID.
    """
    suffix_pattern = rf"{DUPLICATE_SUFFIX}[0-9]++\z"
    event_id = col("event_id")
    all_ids = converted_df.select("event_id", "file_id").unionByName(
        existing_df.select("event_id"), allowMissingColumns=True
    )
    suffixed_counts = materialize(
        all_ids.filter(
            event_id.contains(DUPLICATE_SUFFIX) & event_id.rlike(suffix_pattern)
        )
        .groupBy(regexp_replace(event_id, suffix_pattern, "").alias("base_id"))
        .agg(
            count_distinct("event_id").alias("suffixed_ids"),
            count_distinct("file_id").alias("suffixed_files"),
        ),
        "suffixed-ids",
    )
    existing_base_ids = filter_by_batch_keys(
        existing_df.select(event_id.alias("base_id")), suffixed_counts, ["base_id"]
    )
    converted_id_counts = converted_df.groupBy(event_id.alias("base_id")).count()
    return (
        suffixed_counts.join(
            existing_base_ids.withColumn("stored", lit(True)), "base_id", "left"
        )
        .join(converted_id_counts, "base_id", "left")
        .select(
            "base_id",
            "suffixed_ids",
            isnotnull("stored").alias("base_stored"),
            null_to_zero("count").alias("base_files"),
            "suffixed_files",
        )
        .filter(col("base_stored") | (col("base_files") > 0))
    )


def _index(role: str) -> Column:
    return col(f"{role}_index")


def _with_header_mapping(files: DataFrame) -> DataFrame:
    def find_header_index(phrase: str) -> Column:
        matches = transform("lowered", lambda header: header.contains(phrase))
        return nullifzero(array_position(matches, True)).cast("int") - 1

    indexes = {
        f"{role}_index": coalesce(*map(find_header_index, phrases))
        for role, phrases in HEADER_PHRASES_BY_ROLE.items()
    }
    missing_roles = concat_ws(
        ",", *(when(_index(role).isNull(), role) for role in REQUIRED_ROLES)
    )
    normalized = files.withColumn(
        "lowered", prevent_pushdown(transform("header", lower))
    )
    mapped_files = normalized.withColumns(indexes).withColumn(
        "missing_roles", missing_roles
    )
    return mapped_files.withColumn("usable", col("missing_roles") == "")


def _parse_disclosure_columns(
    name: Column,
    event_date: Column,
    breach_type: Column,
    records_affected: Column,
    location: Column,
) -> list[Column]:
    name_part = coalesce(slug(empty_to_null(name)), lit(MISSING_NAME_PLACEHOLDER))
    return [
        prevent_pushdown(event_date).alias("event_date"),
        name_part.alias("name_part"),
        empty_to_null(breach_type).alias("breach_type"),
        null_to_zero(lenient_count(records_affected)).alias("records_affected"),
        empty_to_null(location).alias("location"),
    ]


def _to_breach_rows(
    disclosures: DataFrame,
    export_key_cols: Sequence[str],
    order_col: str,
    source_url: str,
) -> DataFrame:
    numbered = with_group_position(
        disclosures.filter(isnotnull("event_date")),
        [*export_key_cols, "name_part", "event_date"],
        [order_col],
    )
    suffix = when(col("group_size") > 1, concat(lit(DUPLICATE_SUFFIX), "position"))
    date_part = date_format("event_date", "yyyyMMdd")
    return numbered.withColumns(
        {
            "event_id": concat("name_part", lit("-"), date_part, suffix.otherwise("")),
            "industry": lit(PORTAL_INDUSTRY),
            "source_url": lit(source_url),
        }
    )
