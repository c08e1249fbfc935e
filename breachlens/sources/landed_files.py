"""Read raw downloaded files into the schemas declared in ``inputs``."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ltrim,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_millis,
    when,
    xxhash64,
)

from breachlens.filesystem import get_modification_time_ms, require_input
from breachlens.operators.broadcasts import broadcast_if_small
from breachlens.operators.ordering import with_group_position
from breachlens.scratch import materialize
from breachlens.sources.inputs import FILES_PER_BATCH, NVD_RESPONSES, stream_files
from breachlens.tables import to_ddl

_IDS_PER_MILLISECOND = 1_000_000
_WHOLE_TEXT_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}
_JSON_LINES_OPTIONS = {"timeZone": "UTC", "recursiveFileLookup": True}


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_id``, ``file_name`` and ``landed_at`` for all files under a path, even if empty.

    IDs are ordered by landing time, then by name. They are prefixed with the landing time, so files
    from later runs get higher IDs. Any number of files may share a timestamp.
    """
    files = _list_non_empty_files(spark, path).union(list_empty_files(spark, path))
    files = materialize(files, "landed-files")
    base_id = unix_millis("landed_at") * _IDS_PER_MILLISECOND
    timestamp_counts = files.groupBy(unix_millis("landed_at")).count()
    for millis, count in timestamp_counts.filter(
        col("count") > _IDS_PER_MILLISECOND
    ).collect():
        base_id += when(unix_millis("landed_at") > millis, count).otherwise(0)
    numbered = with_group_position(files, ["landed_at"], ["file_name"])
    return numbered.select((base_id + col("position")).alias("file_id"), *files.columns)


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``landed_at`` for zero-byte files, which Spark lists but skips."""
    non_empty_files = _list_non_empty_files(spark, path)
    all_files = spark.createDataFrame(
        pa.table({"file_name": pa.array(non_empty_files.inputFiles(), "string")})
    )
    empty_files = all_files.join(
        non_empty_files,
        _normalize_file_name(all_files) == _normalize_file_name(non_empty_files),
        "left_anti",
    ).toArrow()
    millis = [
        get_modification_time_ms(spark, unquote(name))
        for name in empty_files["file_name"].to_pylist()
    ]
    landed_at = pa.array(millis, pa.timestamp("ms", "UTC"))
    return spark.createDataFrame(empty_files.append_column("landed_at", landed_at))


def read_feeds(
    spark: SparkSession, path: str, source_url: str | None = None
) -> DataFrame:
    """Read each catalog JSON file as a ``KEV_FEEDS`` row. The URL defaults to the file path."""
    file_ids = broadcast_if_small(list_files(spark, path).drop("landed_at"))
    texts = _texts(spark.read.text(path, **_WHOLE_TEXT_OPTIONS))
    texts = texts.unionByName(list_empty_files(spark, path), allowMissingColumns=True)
    return _to_feed_rows(texts.join(file_ids, "file_name"), source_url)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read NVD responses from JSON Lines files with the ``NVD_RESPONSES`` schema.

    Lines missing ``response_id``, ``cve_id`` or ``fetched_at`` are dropped. The affected CVE is
    reported as a failed lookup, like any other CVE without a response.
    """
    require_input(spark, path)
    return _drop_incomplete_responses(
        spark.read.schema(to_ddl(NVD_RESPONSES))
        .options(**_JSON_LINES_OPTIONS)
        .json(path)
    )


def stream_exports(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream CSV exports of up to 2 GB each as ``PORTAL_FILES`` rows."""
    texts = _stream_texts(spark, path, files_per_batch)
    return texts.select(
        "file_id", "file_name", "landed_at", col("text").alias("csv_text")
    )


def stream_load_files(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream unified breach CSV files of up to 2 GB each, with the schema of ``stream_exports``.

    A path may include ``load_id=<number>`` and ``loaded_at=<epoch microseconds>`` to preserve the
    order of late or redelivered files. Otherwise both are derived from the landing time.
    """

    def extract_path_value(name: str) -> Column:
        number = regexp_extract("file_name", rf".*(?<![a-z]){name}=(-?\d+)", 1)
        return number.try_cast("bigint")

    tiebreaker = pmod("file_id", lit(_IDS_PER_MILLISECOND))
    fallback_id = unix_millis("landed_at") * _IDS_PER_MILLISECOND + tiebreaker
    return stream_exports(spark, path, files_per_batch).withColumns(
        {
            "file_id": coalesce(extract_path_value("load_id"), fallback_id),
            "landed_at": coalesce(
                timestamp_micros(extract_path_value("loaded_at")), "landed_at"
            ),
        }
    )


def stream_feeds(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream catalog JSON files. This is the streaming counterpart of ``read_feeds``."""
    return _to_feed_rows(_stream_texts(spark, path, files_per_batch), source_url=None)


def stream_responses(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream NVD responses. This is the streaming counterpart of ``read_responses``."""
    lines = stream_files(
        spark, path, "json", NVD_RESPONSES, files_per_batch, **_JSON_LINES_OPTIONS
    )
    return _drop_incomplete_responses(lines)


def _list_non_empty_files(spark: SparkSession, path: str) -> DataFrame:
    require_input(spark, path)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("_metadata.file_path", "modificationTime").toDF(
        "file_name", "landed_at"
    )


def _normalize_file_name(files: DataFrame) -> Column:
    """Normalize URIs without a host, which Spark formats with either one or three slashes."""
    return regexp_replace(files.file_name, r"^(\w+):///", "$1:/")


def _stream_texts(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream whole text files. IDs are file name hashes, as a stream cannot number its files."""
    files = stream_files(
        spark, path, "text", {"value": "string"}, files_per_batch, **_WHOLE_TEXT_OPTIONS
    )
    return _texts(files).withColumn("file_id", xxhash64("file_name"))


def _texts(whole_text_files: DataFrame) -> DataFrame:
    return whole_text_files.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        _strip_bom(col("value")).alias("text"),
    )


def _strip_bom(text: Column) -> Column:
    return ltrim(text, lit("\ufeff"))


def _to_feed_rows(texts: DataFrame, source_url: str | None) -> DataFrame:
    return texts.select(
        col("file_id").alias("feed_id"),
        col("landed_at").alias("fetched_at"),
        coalesce(lit(source_url), "file_name").alias("source_url"),
        col("text").alias("body"),
    )


def _drop_incomplete_responses(responses: DataFrame) -> DataFrame:
    return responses.dropna(subset=["response_id", "cve_id", "fetched_at"])
