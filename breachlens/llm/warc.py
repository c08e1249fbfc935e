"""Read and write web pages as Zstandard-compressed WARC archives."""

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    row_number,
    sha1,
    struct,
    substring_index,
    trim,
    unhex,
    xxhash64,
)

from breachlens.llm import warc_format
from breachlens.llm.binary_files import write_binary_files
from breachlens.llm.corpus import sanitize_text
from breachlens.llm.tasks import SLICE_BYTES, Columns, map_tasks, slice_batches
from breachlens.llm.warc_format import Record, WarcError
from breachlens.operators.skew import Salting, join_lookup_table
from breachlens.scratch import materialize

EXTENSION = ".warc.zst"
# A task holds one compressed archive in memory at a time, whether reading or writing.
ARCHIVE_BYTES = 32 * 2**20

_RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, fields map<string, string>, payload binary, "
    "error string"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.zst`` files under a path or glob, returning one row per record.

    Each row has its ``archive``, the ``offset`` and ``length`` of its frame, the header ``fields``
    keyed by lowercased name, and the ``payload``. Frame checksums, mandatory fields, lengths and
    digests are validated. A corrupt record fails the job or, if not ``strict``, produces a row with
    an ``error`` and null fields and payload. An empty file or directory produces no rows.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _decode_archive(
                    file_path, memoryview(content.as_buffer()), strict
                )

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{EXTENSION}", recursiveFileLookup=True
    )
    return map_tasks(files.select("path", "content"), decode, _RECORD_SCHEMA)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Pages with identical HTML are deduplicated: the highest id becomes the response record and the
    rest become revisit records. Each archive's dictionary is trained on its own first records.

    Null HTML is treated as empty, a null or blank URL becomes ``about:blank``, and whitespace and
    control characters in a URL become ``%20``. Null ids rank lowest. Duplicate rows produce only
    one response. Other columns are ignored, and empty input produces no records.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        archive = bytearray()
        for captures in slice_batches(batches, "payload"):
            records = [_to_record(capture, date) for capture in captures.to_pylist()]
            if not archive:
                leading_frame, compressor = warc_format.begin_archive(records)
                archive += leading_frame
            archive += b"".join(map(compressor.compress, records))
            if len(archive) >= archive_bytes:
                yield {"content": [archive]}
                archive = bytearray()
        if archive:
            yield {"content": [archive]}

    archives = map_tasks(_build_captures(pages), encode, "content binary")
    terminator = warc_format.EMPTY_FRAME.decode("ascii")
    write_binary_files(archives, output_dir, EXTENSION, terminator, chunks_per_file=1)


def index_pages(records: DataFrame) -> DataFrame:
    """Index the response and revisit records, resolving each revisit to its response.

    Each row has ``page_id``, the full payload's ``payload_bytes`` and unprefixed ``payload_digest``,
    ``record_type``, ``refers_to`` (the response's page id, for revisits) and ``url``. A revisit's
    ``payload_bytes`` and ``refers_to`` are null if its response is missing from the input.
    """
    fields = col("fields")
    is_revisit = col("record_type") == "revisit"
    entries = records.select(
        fields["warc-page-id"].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("response_id"),
    )
    entries = materialize(entries, "warc-entries")
    responses = entries.filter(col("record_type") == "response")
    response_lookup = responses.groupBy(col("record_id").alias("response_id")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = entries.filter(is_revisit).drop("payload_bytes")
    resolved = Salting.measure(revisits, ["response_id"]).join(
        revisits, response_lookup, "record_id", "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    """Build response rows with a ``payload``, and revisit rows with a unique ``serial`` instead.

    Each map task emits one page per distinct payload, so duplicates add little to the shuffle.
    """
    url = regexp_replace(trim(sanitize_text("url")), r"[\x00-\x20\x7f]", "%20")
    payload = sanitize_text("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        unhex(sha1(payload)).alias("digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    sort_key = struct("page_id", xxhash64("url").alias("url_hash"))
    dedup_window = Window.partitionBy("digest").orderBy(sort_key.desc())
    responses = captures.withColumn("place", row_number().over(dedup_window)).filter(
        "place = 1"
    )

    metadata = captures.drop("payload").withColumn(
        "serial", monotonically_increasing_id()
    )
    metadata = materialize(metadata, "warc-visits")
    duplicates = metadata.groupBy("digest").agg(
        max_by("serial", sort_key).alias("response"), count("*").alias("visits")
    )
    duplicates = materialize(
        duplicates.filter("visits > 1").drop("visits"), "warc-repeats"
    )
    revisits = join_lookup_table(metadata, duplicates, "digest", "serial").filter(
        "serial != response"
    )
    return responses.drop("place").unionByName(
        revisits.drop("response"), allowMissingColumns=True
    )


def _to_record(capture: dict, date: str) -> bytes:
    digest = "sha1:" + base64.b32encode(capture["digest"]).decode()
    is_revisit = capture["payload"] is None
    response_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{date}/{digest}")
    record_id = (
        uuid.uuid5(response_id, str(capture["serial"])) if is_revisit else response_id
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": capture["url"],
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{response_id.urn}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD.format(capture["payload_bytes"]).encode()
    return warc_format.format_record(fields, http_headers + (capture["payload"] or b""))


def _decode_archive(
    file_path: str, archive: memoryview, strict: bool
) -> Iterator[Columns]:
    """Yield records in batches to avoid holding the whole decompressed archive in memory."""
    columns = ("archive", "offset", "length", "fields", "payload", "error")
    rows, batch_bytes = [], 0
    for offset, length, result in warc_format.read_archive(archive):
        if isinstance(result, Record):
            rows.append(
                (file_path, offset, length, result.fields, result.payload, None)
            )
            batch_bytes += length + len(result.payload)
        elif strict:
            raise WarcError(f"{file_path}, byte {offset}: {result}")
        else:
            rows.append((file_path, offset, length, None, None, str(result)))
        if batch_bytes >= SLICE_BYTES:
            yield dict(zip(columns, zip(*rows)))
            rows, batch_bytes = [], 0
    if rows:
        yield dict(zip(columns, zip(*rows)))
