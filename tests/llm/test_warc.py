"""Tests for Zstandard WARC archives. All pages and archive corruption are synthetic."""

import base64
import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from breachlens.llm import queries, warc, warc_format
from breachlens.llm.warc_format import WarcError
from tests.llm.corpora import PAGE_SCHEMA, create_documents_df, text
from tests.support import read_rows

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>é 😀</p>"),
    (9, "http://b.example/", "<p>é 😀</p>"),
    (None, "http://c.example/", "<p>é 😀</p>"),
    (2, None, None),
    (3, " ", ""),
    (4, "http://d.example/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (5, "http://e.example/", text(5, 400_000)),
    (6, "http://f.example/", "twice"),
    (6, "http://f.example/", "twice"),
    *(
        (100 + page, f"http://g.example/{page}", "the same everywhere")
        for page in range(40)
    ),
]


def make_warc_record(body: bytes = b"hello", **overrides: object) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:uuid:1>",
        "WARC-Date": "2024-05-01T12:00:00Z",
        "WARC-Target-URI": "http://a.example/",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
        **{name.replace("_", "-"): value for name, value in overrides.items()},
    }
    return warc_format.format_record(fields, body)


def read_payloads_or_errors(archive: bytes) -> list[bytes | str]:
    results = (result for *_, result in warc_format.read_archive(memoryview(archive)))
    return [
        str(result) if isinstance(result, WarcError) else result.payload
        for result in results
    ]


def build_reference_index(pages) -> Counter:
    page_id_by_digest, index = {}, Counter()
    for page_id, _, html in sorted(pages, key=lambda page: -(page[0] or 0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", page_id_by_digest[digest])
            if digest in page_id_by_digest
            else ("response", None)
        )
        index[page_id, len(payload), digest, *type_and_ref] += 1
        page_id_by_digest.setdefault(digest, page_id)
    return index


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trip_deduplicates_payloads(spark, tmp_path, as_if_large, pages):
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        create_documents_df(spark, pages, PAGE_SCHEMA), archive_dir, NOON
    )
    records_df = warc.read_archives(spark, archive_dir)
    assert Counter(
        row[:5] for row in warc.index_pages(records_df).collect()
    ) == build_reference_index(pages)
    rows = records_df.collect()
    payloads = [bytes(row.payload).decode() for row in rows if row.payload]
    assert sorted(payloads) == sorted({html for *_, html in pages if html})
    assert len({row.fields["warc-record-id"] for row in rows}) == len(pages)


def test_archives_roll_over_and_decompress_with_plain_zstandard(spark, tmp_path):
    pages = [
        (page, f"http://a.example/{page}", text(page, 100_000)) for page in range(6)
    ]
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    warc.write_archives(
        create_documents_df(single_partition_session, pages, PAGE_SCHEMA),
        str(tmp_path / "a"),
        NOON,
        10_000,
    )
    archives = [file.read_bytes() for file in (tmp_path / "a").glob("*.warc.zst")]
    content = b""
    for archive in archives:
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        content += decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()
    assert len(archives) > 1 and content.count(b"WARC/1.1\r\n") == len(pages)


def test_reads_archives_with_compressed_uncompressed_or_no_dictionary():
    dict_frame, compressor = warc_format.begin_archive(
        [make_warc_record(text(1, 300).encode())]
    )
    raw_dict = zstandard.decompress(dict_frame[8:])
    frame = compressor.compress(make_warc_record())
    assert read_payloads_or_errors(
        dict_frame + frame + warc_format.EMPTY_FRAME + frame
    ) == [b"hello", b"hello"]
    assert read_payloads_or_errors(
        dict_frame[:4] + struct.pack("<I", len(raw_dict)) + raw_dict + frame
    ) == [b"hello"]
    assert read_payloads_or_errors(
        zstandard.compress(make_warc_record(b"a" * 500_000))
    ) == [b"a" * 500_000]
    assert "Dictionary mismatch" in read_payloads_or_errors(frame)[0]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (make_warc_record().replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (make_warc_record().replace(b"WARC-Type:", b"WARC Type"), "Not a header field"),
        (make_warc_record(WARC_Date="yesterday"), "warc-date"),
        (make_warc_record(WARC_Record_ID=None), "warc-record-id"),
        (make_warc_record(WARC_Target_URI=None), "warc-target-uri"),
        (make_warc_record(WARC_Type="revisit"), "warc-profile"),
        (make_warc_record(Content_Length=5), "content-length"),
        (make_warc_record().replace(b"Length: 5", b"Length: 4"), "stated 4 bytes"),
        (make_warc_record().replace(b"Length: 5", b"Length: 50"), "stated 50 bytes"),
        (make_warc_record() + make_warc_record(), "stated 5 bytes"),
        (make_warc_record().replace(b"hello", b"jello"), "warc-block-digest"),
        (
            make_warc_record(WARC_Payload_Digest="sha1:" + "A" * 32),
            "warc-payload-digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(content, complaint):
    error, payload = read_payloads_or_errors(
        zstandard.compress(content) + zstandard.compress(make_warc_record())
    )
    assert complaint in error and payload == b"hello"


def test_reports_corrupt_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(make_warc_record())
    frame_without_size = zstandard.ZstdCompressor(write_content_size=False).compress(
        make_warc_record()
    )
    assert "checksum" in read_payloads_or_errors(frame[:-1] + bytes([frame[-1] ^ 1]))[0]
    assert "content size" in read_payloads_or_errors(frame_without_size)[0]
    assert read_payloads_or_errors(frame + b"junk") == [
        b"hello",
        "No Zstandard frame begins here",
    ]
    for truncated_length in range(1, len(frame)):
        payload, error = read_payloads_or_errors(frame + frame[:truncated_length])
        assert payload == b"hello" and isinstance(error, str)


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    frame = zstandard.compress(make_warc_record())
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:30])
    (tmp_path / "empty.warc.zst").touch()
    with pytest.raises(PythonException, match=f"cut.warc.zst, byte {len(frame)}"):
        warc.read_archives(spark, str(tmp_path)).collect()
    records_df = warc.read_archives(spark, str(tmp_path), strict=False)
    error_row = (len(frame), 30, "The archive ends within a frame")
    assert records_df.select("offset", "length", "error").collect() == [
        (0, len(frame), None),
        error_row,
    ]


def test_query_indexes_every_page(spark, small):
    pages = [tuple(page.values()) for page in read_rows(small, "pages")]
    index = queries.archived_pages(spark, small).collect()
    assert Counter(row[:5] for row in index) == build_reference_index(pages)
