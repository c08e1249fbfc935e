"""Read and write WARC records (ISO 28500) in Zstandard archives with one frame per record.

An archive may start with a skippable frame containing the compression dictionary for all other
frames. The dictionary may itself be compressed. Other skippable frames are ignored.
"""

import base64
import hashlib
import math
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import zstandard

# Magic numbers for the dictionary frame and for skippable frames in general.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = struct.Struct("<II")
EMPTY_FRAME = _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC_RANGE[0], 0)
_RLE_BLOCK = 1
# Frames declaring a larger content size are treated as corrupt: no Spark value could hold them.
_MAX_FRAME_CONTENT = 2**31 - 1

DICTIONARY_BYTES = 2**16
_MIN_TRAINING_RECORDS = 16

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_FIELD_FORMATS = {
    "warc-record-id": r"<\w[\w+.-]*:\S+>",
    "warc-date": r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?",
    "content-length": r"[0-9]{1,18}",
}


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated record: fields keyed by lowercase name, and the block without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its fields, content length and digests."""
    header, _, body = content.partition(_BLANK_LINE)
    fields = _parse_fields(header.decode(errors="replace"))
    block = body[: int(fields["content-length"])]
    if body[len(block) :] != _BLANK_LINE:
        raise WarcError(
            f"The block doesn't end after the stated {fields['content-length']} bytes"
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def begin_archive(
    sample_records: Sequence[bytes],
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary and return the leading dictionary frame and a compressor that uses it."""
    samples = list(sample_records) * math.ceil(
        _MIN_TRAINING_RECORDS / len(sample_records)
    )
    prefixes = [record[: zstandard.BLOCKSIZE_MAX] for record in samples]
    dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, prefixes, k=256, d=8)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed
    return frame, zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_archive(archive: memoryview) -> Iterator[tuple[int, int, Record | WarcError]]:
    """Yield the offset, length and parsed record (or error) for each record frame.

    Reading resumes after a corrupt frame if its length is known. Otherwise the rest of the archive
    is reported as a single error.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while frame := archive[offset:]:
        try:
            magic, length = _scan_frame_headers(frame)
            frame = frame[:length]
            if magic == _DICTIONARY_MAGIC:
                decompressor = _create_decompressor(frame[_SKIPPABLE_HEADER.size :])
            elif magic not in _SKIPPABLE_MAGIC_RANGE:
                yield offset, length, parse_record(_decompress(decompressor, frame))
        except (WarcError, zstandard.ZstdError) as error:
            yield offset, len(frame), WarcError(str(error))
        offset += len(frame)


def _scan_frame_headers(buffer: memoryview) -> tuple[int, int]:
    """Return the magic number and length of the buffer's first frame by scanning its headers."""
    magic = int.from_bytes(buffer[:4], "little")
    if magic in _SKIPPABLE_MAGIC_RANGE:
        length = _SKIPPABLE_HEADER.size + int.from_bytes(buffer[4:8], "little")
    elif magic == zstandard.MAGIC_NUMBER:
        length = zstandard.frame_header_size(buffer)
        is_last = False
        while not is_last and length <= len(buffer):
            block_header = int.from_bytes(buffer[length : length + 3], "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            length += 3 + (1 if block_type == _RLE_BLOCK else size)
        length += 4 * zstandard.get_frame_parameters(buffer).has_checksum
    else:
        raise WarcError("No Zstandard frame begins here")
    if length > len(buffer):
        raise WarcError("The archive ends within a frame")
    return magic, length


def _create_decompressor(data: memoryview) -> zstandard.ZstdDecompressor:
    is_compressed = bytes(data[:4]) == zstandard.FRAME_HEADER
    content = (
        _decompress(zstandard.ZstdDecompressor(), data)
        if is_compressed
        else bytes(data)
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dictionary)


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: memoryview) -> bytes:
    if not 0 <= zstandard.frame_content_size(frame) <= _MAX_FRAME_CONTENT:
        raise WarcError("The frame doesn't state a possible content size")
    return decompressor.decompress(frame)


def _parse_fields(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in _VERSIONS:
        raise WarcError(f"Not a known WARC version: {version[:20]!r}")
    fields: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD.fullmatch(line)):
            raise WarcError(f"Not a header field: {line[:40]!r}")
        name = match[1].lower()
        value = match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    mandatory_fields = list(_MANDATORY_FIELDS)
    if fields.get("warc-type") not in ("warcinfo", "metadata"):
        mandatory_fields.append("warc-target-uri")
    if fields.get("warc-type") == "revisit":
        mandatory_fields.append("warc-profile")
    for name in mandatory_fields:
        if not re.fullmatch(_FIELD_FORMATS.get(name, ".+"), fields.get(name, "")):
            raise WarcError(f"The field {name} is missing or malformed")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected_digest = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if expected_digest.rstrip("=") not in (digest.hex(), base32_digest.rstrip("=")):
            raise WarcError(f"The field {name} doesn't match the content")
