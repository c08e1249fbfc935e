"""Schemas for landed input, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from breachlens.filesystem import is_file, require_input
from breachlens.tables import Columns, to_ddl

# One row per complete CSV export from the disclosure portal.
PORTAL_FILES = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp",
    "csv_text": "string",
}

# A single very large portal export, parsed into columns.
PORTAL_ARCHIVE = {
    "row_no": "bigint",
    "name_of_covered_entity": "string",
    "state_code": "string",
    "individuals_affected": "string",
    "breach_submission_date": "string",
    "type_of_breach": "string",
    "location_of_breached_information": "string",
    "summary": "string",
}

# The columns of a unified breach CSV file, followed by the required subset.
BREACH_CSV_COLUMNS = (
    "event_id",
    "event_date",
    "organization",
    "industry",
    "breach_type",
    "records_affected",
    "location",
    "description",
    "source_url",
)
REQUIRED_BREACH_COLUMNS = ("event_id", "event_date", "records_affected")

# One row per unified breach CSV record, with its values as raw strings.
BREACH_LOADS = {
    "load_id": "bigint",
    "line_no": "bigint",
    "loaded_at": "timestamp",
    **dict.fromkeys(BREACH_CSV_COLUMNS, "string"),
}

# One row per JSON document fetched from the Known Exploited Vulnerabilities (KEV) catalog.
KEV_FEEDS = {
    "feed_id": "bigint",
    "fetched_at": "timestamp",
    "source_url": "string",
    "body": "string",
}

# One row per attempt to fetch a CVE from the NVD.
NVD_RESPONSES = {
    "response_id": "bigint",
    "cve_id": "string",
    "fetched_at": "timestamp",
    "attempt": "int",
    "status": "int",
    "body": "string",
}

FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a Parquet file or folder with the given schema."""
    require_input(spark, path)
    return spark.read.schema(to_ddl(columns)).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    columns: Columns,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet data from a landing folder or a single file."""
    return stream_files(spark, path, "parquet", columns, files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Columns,
    files_per_batch: int,
    **options: object,
) -> DataFrame:
    """Stream files with the given format and schema."""
    require_input(spark, path)
    if is_file(spark, path):
        # The file stream source only accepts folders and globs, so turn the file name into a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    # By default Spark would ignore a late file that is a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.load(path, file_format, to_ddl(columns), **options)
