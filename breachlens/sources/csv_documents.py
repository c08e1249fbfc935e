"""Read CSV documents with differing headers from a text column or from files."""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    shiftright,
    size,
    struct,
    to_csv,
    when,
)

from breachlens import filesystem
from breachlens.functions.csv_text import csv_cells, split_csv_records, first_csv_record
from breachlens.functions.evaluation import prevent_pushdown
from breachlens.operators.broadcasts import broadcast_if_small
from breachlens.operators.skew import Salting
from breachlens.scratch import materialize
from breachlens.sources.inputs import BREACH_CSV_COLUMNS, REQUIRED_BREACH_COLUMNS
from breachlens.sources.landed_files import list_files, stream_load_files

# Quotes are escaped by doubling them, and whitespace in cells is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reading task only splits a document into records, which are shuffled in blocks of 2 ** 12.
_BLOCK_BITS = 12
# Spark's CSV reader preallocates this many cells per file and fails on wider records.
_MAX_COLUMNS = 2**20
_MAX_FILES_IN_ERROR = 5
# Placeholder for null in partition folder names.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


class CsvDocuments(ABC):
    """A set of CSV documents.

    Attributes:
        files: One row per document with ``file_id``, ``file_name``, ``landed_at`` and ``header``,
            the cells of its first record.
    """

    files: DataFrame

    @abstractmethod
    def records(self, files: DataFrame, file_filter: Column) -> DataFrame:
        """Expand rows of ``self.files`` to one row per data record, keeping any added columns.

        Adds ``cells`` and ``record_no``, which increases within a document. A document for which
        ``file_filter`` is false remains a single row with both columns null.
        """


class CsvTexts(CsvDocuments):
    """CSV documents stored one per row in the ``csv_text`` column of a table or stream."""

    def __init__(self, texts: DataFrame):
        with_header = texts.withColumn(
            "header", prevent_pushdown(first_csv_record(col("csv_text")))
        )
        self.files = with_header.withColumn(
            "header", prevent_pushdown(csv_cells(col("header")))
        )

    def records(self, files: DataFrame, file_filter: Column) -> DataFrame:
        exploded = posexplode_outer(
            when(file_filter, split_csv_records(col("csv_text")))
        )
        return (
            files.select("*", exploded.alias("record_no", "cells"))
            .drop("csv_text")
            .filter(~col("record_no").eqNullSafe(0))
            .repartition("file_id", shiftright("record_no", _BLOCK_BITS))
            .withColumn("cells", csv_cells(col("cells")))
        )


class CsvFiles(CsvDocuments):
    """CSV files of any size under a path.

    Spark's reader would apply one file's header to all files, so it is only used to extract the
    records in a single pass. Cells are then parsed as in ``CsvTexts``. With ``multi_line`` off,
    cells must not contain line breaks, but large files can be split across tasks.
    """

    def __init__(self, spark: SparkSession, path: str, multi_line: bool = True):
        listed_files = list_files(spark, path)
        self._records = materialize(
            _read_records(spark, path, multi_line), "csv-records"
        )
        headers = listed_files.join(
            _extract_headers(self._records), "file_name", "left"
        )
        self.files = materialize(headers, "csv-headers")

    def records(self, files: DataFrame, file_filter: Column) -> DataFrame:
        salting = Salting.measure(self._records, ["file_name"])
        joined = salting.join(
            self._records, files.filter(file_filter), spread_by="record_no"
        )
        renumbered = joined.withColumn("record_no", col("record_no") - col("header_no"))
        return renumbered.filter("record_no > 0").unionByName(
            files.filter(~file_filter), True
        )


def parse_breach_loads(documents: CsvDocuments) -> DataFrame:
    """Validate the headers of non-empty documents, then parse them with ``parse_usable_loads``.

    Raises:
        ValueError: A document's header is missing a required column.
    """
    invalid_files = (
        get_unusable_loads(documents.files).filter(~col("is_empty")).drop("is_empty")
    )
    if examples := invalid_files.take(_MAX_FILES_IN_ERROR):
        details = "; ".join(
            f"{name} lacks {', '.join(columns)}" for name, columns in examples
        )
        raise ValueError(f"Required breach columns are missing: {details}")
    return parse_usable_loads(documents)


def parse_usable_loads(documents: CsvDocuments) -> DataFrame:
    """Parse unified breach CSV documents that have all required columns into ``BREACH_LOADS``.

    Columns are resolved by name per document. Missing optional ones are null; extras are ignored.
    """
    indexes = {
        name: (array_position("header", name) - 1).cast("int")
        for name in BREACH_CSV_COLUMNS
    }
    records = documents.records(
        documents.files.withColumns(indexes), size(_missing_required_columns()) == 0
    )
    return records.filter(isnotnull("record_no")).select(
        col("file_id").alias("load_id"),
        col("record_no").cast("bigint").alias("line_no"),
        col("landed_at").alias("loaded_at"),
        *(get("cells", col(name)).alias(name) for name in BREACH_CSV_COLUMNS),
    )


def stream_loads(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream CSV files from a landing folder and parse them with ``parse_usable_loads``."""
    return parse_usable_loads(CsvTexts(stream_load_files(spark, path, files_per_batch)))


def get_unusable_loads(files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``missing_columns`` and ``is_empty`` for files with invalid headers."""
    missing = _missing_required_columns()
    is_empty = isnull("header").alias("is_empty")
    return files.filter(size(missing) > 0).select(
        "file_name", missing.alias("missing_columns"), is_empty
    )


def write_csv(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write CSV files with a header to a new folder, partitioned by the given columns."""
    df.write.partitionBy(*partition_columns).options(**CSV_DIALECT).csv(path)


def write_csv_documents(df: DataFrame, path: str, document_column: str) -> None:
    """Write CSV like ``write_csv``, partitioned by a high-cardinality integer ``document_column``.

    Each document's rows must be contiguous within a Spark partition.

    On a mounted file system, Hadoop spawns a process to set permissions on each file and folder,
    and the driver then moves the folders sequentially. To avoid this, tasks on such file systems
    write directly to a staging folder, which is renamed once all files are complete.
    """
    spark = df.sparkSession
    path = filesystem.qualify_path(spark, path)
    if not path.startswith("file:"):
        write_csv(df, path, document_column)
        return
    columns = df.drop(document_column).columns
    lines = df.select(
        document_column, to_csv(struct(*columns), CSV_DIALECT).cast("binary")
    )
    with filesystem.passing_folder(
        spark, path.rpartition("/")[0], "_draft"
    ) as staging_path:
        _write_lines(
            lines,
            f"{staging_path.removeprefix('file:')}/{document_column}=",
            ",".join(columns),
        )
        filesystem.write_bytes(spark, f"{staging_path}/_SUCCESS", b"")
        filesystem.rename(spark, staging_path, path)


def _write_lines(lines: DataFrame, folder_prefix: str, header: str) -> None:
    """Write lines to one folder per document ID. A retried task overwrites its own files."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        for document_id, group in groupby(pairs, itemgetter(0)):
            folder = f"{folder_prefix}{_NULL_PARTITION_NAME if document_id is None else document_id}"
            os.makedirs(folder, exist_ok=True)
            with open(f"{folder}/.attempt-{task.taskAttemptId()}", "wb") as file:
                file.write(f"{header}\n".encode())
                file.writelines(line + b"\n" for _, line in group)
            os.replace(file.name, f"{folder}/part-{task.partitionId():05d}.csv")
        return iter(())

    lines.mapInArrow(write_partition, lines.schema).write.format("noop").mode(
        "append"
    ).save()


def _missing_required_columns() -> Column:
    return array_except(lit(list(REQUIRED_BREACH_COLUMNS)), coalesce("header", array()))


def _read_records(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read each record's ``cells`` and its position within its file."""
    # Without lineSep, the reader splits on a bare CR or on the file's first line ending style.
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    if multi_line:
        # With a single-cell schema, wider records appear verbatim in the corrupt record column.
        reader = reader.options(
            **CSV_DIALECT, multiLine=True, columnNameOfCorruptRecord="value"
        )
        lines = reader.csv(
            path, "cell string, value string", header=False, maxColumns=_MAX_COLUMNS
        )
        text = coalesce("value", concat("cell", lit("\n")))
    else:
        lines = reader.text(path)
        text = concat("value", lit("\n"))
    # A split has fewer records than bytes, so adding its byte offset preserves order across splits.
    index_in_task = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    records = lines.select(
        col("_metadata.file_path").alias("file_name"),
        (col("_metadata.file_block_start") + index_in_task).alias("record_no"),
        first_csv_record(text).alias("cells"),
    )
    return records.filter(isnotnull("cells")).withColumn(
        "cells", csv_cells(col("cells"))
    )


def _extract_headers(records: DataFrame) -> DataFrame:
    header_positions = records.groupBy("file_name").agg(
        F.min("record_no").alias("record_no")
    )
    headers = records.join(
        broadcast_if_small(header_positions), ["file_name", "record_no"]
    )
    return headers.toDF("file_name", "header_no", "header")
