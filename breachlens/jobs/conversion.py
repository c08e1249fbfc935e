"""Convert portal exports to unified breach CSVs. Each run needs a new or empty output directory."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from breachlens.filesystem import list_names
from breachlens.functions.dates import DATE_FORMATS
from breachlens.plans import portal
from breachlens.scratch import materialize
from breachlens.session import run_concurrently
from breachlens.sources.csv_documents import (
    CsvDocuments,
    write_csv,
    write_csv_documents,
)

log = logging.getLogger(__name__)

_EXPORT_COLUMNS = ("file_id", *portal.CONVERTED_COLUMNS)
# Write one file per 2 ** 18 record numbers so that large exports are split across tasks.
_PART_BITS = 18


@dataclass(frozen=True)
class ConversionResult:
    """Output rows and counts from a conversion run."""

    rows: DataFrame
    rows_written: int
    unusable_files: int = 0


def convert_exports(
    exports: CsvDocuments,
    output_dir: str,
    source_url: str = portal.PORTAL_URL,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> ConversionResult:
    """Write each usable export's seven columns to ``<output_dir>/breaches/file_id=<id>``.

    Unusable exports are listed in ``<output_dir>/unusable`` as JSON, with their missing required
    columns and actual headers.
    """
    spark = exports.files.sparkSession
    _require_empty_output(spark, output_dir)
    disclosures_df, unusable_df = portal.parse_exports(exports, date_formats)

    def write_breaches() -> DataFrame:
        converted_df = materialize(
            portal.convert_disclosures(disclosures_df, source_url), "converted"
        )
        write_csv_documents(
            _partition_by_export(converted_df), f"{output_dir}/breaches", "file_id"
        )
        return converted_df.select(*_EXPORT_COLUMNS)

    def write_unusable() -> int:
        unusable_df.write.json(f"{output_dir}/unusable")
        return unusable_df.count()

    breaches_df, unusable_count = run_concurrently(
        spark, [write_breaches, write_unusable]
    )
    if unusable_count:
        log.warning(
            "%d exports lack a needed column; see %s/unusable",
            unusable_count,
            output_dir,
        )
    return _log_conversion(
        ConversionResult(breaches_df, breaches_df.count(), unusable_count), output_dir
    )


def convert_archive(
    archive_df: DataFrame,
    output_dir: str,
    source_url: str = portal.PORTAL_URL,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> ConversionResult:
    """Convert one large export, already split into fields, to CSV in ``<output_dir>/breaches``."""
    _require_empty_output(archive_df.sparkSession, output_dir)
    converted_df = materialize(
        portal.convert_archive(archive_df, source_url, date_formats), "converted"
    )
    write_csv(converted_df.select(*portal.CONVERTED_COLUMNS), f"{output_dir}/breaches")
    return _log_conversion(
        ConversionResult(converted_df, converted_df.count()), output_dir
    )


def _require_empty_output(spark: SparkSession, output_dir: str) -> None:
    if list_names(spark, output_dir):
        raise FileExistsError(f"The output folder is not empty: {output_dir}")


def _partition_by_export(df: DataFrame) -> DataFrame:
    # Opening small files dominates write time, so set the partition count to prevent AQE coalescing.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartition(
        num_partitions, "file_id", shiftright("record_no", _PART_BITS)
    )
    return partitioned_df.sortWithinPartitions("file_id", "record_no").select(
        *_EXPORT_COLUMNS
    )


def _log_conversion(result: ConversionResult, output_dir: str) -> ConversionResult:
    log.info("Wrote %d converted rows to %s/breaches", result.rows_written, output_dir)
    return result
