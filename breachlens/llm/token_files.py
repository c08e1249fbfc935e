"""Read and write a corpus as a single stream of token ids in Simple-8b files.

Documents are sorted by ascending id across the part files. Each file is a sequence of segments
containing whole documents, with a sync marker after each segment. This lets Spark's text writer
commit the files on any file system and its text reader split them at any size. Segments are
little-endian and consist of:

- a header: magic bytes, part number, token offset within the file, CRC-32 of the body, and the
  item count of each section;
- the sections in ``_SECTIONS``, each padded to a 64-bit boundary.

The manifest is written last and records the token count of each part.
"""

import json
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, collect_set, isnotnull, xxhash64

from breachlens.filesystem import read_bytes, write_bytes
from breachlens.llm import simple8b
from breachlens.llm.arrays import to_binary_array, lengths_to_offsets
from breachlens.llm.binary_files import write_binary_files
from breachlens.llm.corpus import select_texts
from breachlens.llm.tasks import Columns, map_tasks, slice_batches
from breachlens.llm.vocabulary import ENCODING_SLICE_BYTES, Vocabulary

EXTENSION = ".s8b"
_MAGIC = b"SIMPLE8B"
_SYNC_MARKER = "\x1e#end-of-segment"
_MANIFEST = "_manifest.json"
_SECTIONS = {
    "doc_ids": "<i8",
    "lacks_id": "?",
    "lengths": "<u4",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "words": "<u8",
    "escapes": "<u4",
}
_HEADER = struct.Struct(f"<8s{3 + len(_SECTIONS)}Q")


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory.

    Texts are shuffled once to range-partition them by ``doc_id``; token ids are never shuffled.

    Null or empty texts encode to just ``end_id``. Rows with a null ``doc_id`` sort last. Rows with
    a duplicate ``doc_id`` are all written, ordered by text hash. Other columns are ignored, and
    empty input produces a directory that reads back as zero rows.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in slice_batches(batches, slice_bytes=ENCODING_SLICE_BYTES):
            ids, lengths = broadcast_vocab.value.encode(batch["text"], end_id)
            segment = _encode_segment(
                partition_id, token_offset, batch["doc_id"], ids, lengths
            )
            token_offset += len(ids)
            yield {"content": [segment], "part_total": [None]}
        yield {"content": [None], "part_total": [(partition_id, token_offset)]}

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded_df = map_tasks(
        sorted_df, encode_partition, "content binary, part_total array<bigint>"
    )
    observation = Observation()
    segments = encoded_df.observe(
        observation, collect_set("part_total").alias("totals")
    )
    write_binary_files(
        segments.filter(isnotnull("content")), folder, EXTENSION, _SYNC_MARKER
    )
    manifest = {"end_id": end_id, "ids_per_part": sorted(observation.get["totals"])}
    write_bytes(spark, f"{folder}/{_MANIFEST}", json.dumps(manifest).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. A corrupt segment fails
    the job.
    """
    ids_per_part = dict(
        json.loads(read_bytes(spark, f"{folder}/{_MANIFEST}"))["ids_per_part"]
    )
    part_offsets = dict(zip(ids_per_part, accumulate(ids_per_part.values(), initial=0)))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for segment in batch["value"]:
                partition_id, token_offset, doc_ids, ids, lengths = _decode_segment(
                    segment.as_py()
                )
                yield {
                    "doc_id": doc_ids,
                    "start": part_offsets[partition_id]
                    + token_offset
                    + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(ids, lengths),
                }

    segments = spark.read.text(folder, lineSep=_SYNC_MARKER).select(
        col("value").cast("binary")
    )
    return map_tasks(
        segments,
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _encode_segment(
    partition_id: int,
    before: int,
    doc_ids: pa.Array,
    ids: np.ndarray,
    lengths: np.ndarray,
) -> bytes:
    values = {
        "doc_ids": doc_ids.fill_null(0),
        "lacks_id": doc_ids.is_null(),
        "lengths": lengths,
        **simple8b.pack(ids)._asdict(),
    }
    sections = [np.asarray(values[name], dtype) for name, dtype in _SECTIONS.items()]
    body = b"".join(
        section.tobytes() + bytes(-section.nbytes % 8) for section in sections
    )
    return (
        _HEADER.pack(
            _MAGIC, partition_id, before, zlib.crc32(body), *map(len, sections)
        )
        + body
    )


def _decode_segment(
    segment: bytes,
) -> tuple[int, int, pa.Array, np.ndarray, np.ndarray]:
    if len(segment) < _HEADER.size or not segment.startswith(_MAGIC):
        raise ValueError("Not a segment of a token file")
    _, partition_id, token_offset, checksum, *counts = _HEADER.unpack_from(segment)
    if zlib.crc32(memoryview(segment)[_HEADER.size :]) != checksum:
        raise ValueError(
            f"The segment after {token_offset} ids of part {partition_id} is damaged"
        )
    sections, byte_offset = {}, _HEADER.size
    for (name, dtype), count in zip(_SECTIONS.items(), counts):
        sections[name] = np.frombuffer(segment, dtype, count, byte_offset)
        byte_offset += sections[name].nbytes + -sections[name].nbytes % 8
    doc_ids = pa.array(sections.pop("doc_ids"), mask=sections.pop("lacks_id"))
    lengths = sections.pop("lengths")
    return (
        partition_id,
        token_offset,
        doc_ids,
        simple8b.unpack(simple8b.PackedBlocks(**sections)),
        lengths,
    )
