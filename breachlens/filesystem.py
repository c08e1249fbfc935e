"""Hadoop FileSystem helpers for listings and small-file I/O on HDFS, object stores or local disk."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_VERSIONS_DIR = "_versions"


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob has no matches."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"Input path does not exist: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which is independent of the working directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def generate_unique_name(label: str) -> str:
    """Generate a unique file or directory name by appending a UUID to ``label``."""
    return f"{label}-{uuid.uuid4().hex}"


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a directory under ``parent``. Only the new directory is deleted on JVM exit."""
    temp_dir = f"{parent.rstrip('/')}/{generate_unique_name(label)}"
    fs, hadoop_path = _locate(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory without overwriting; raise ``FileExistsError`` on failure."""
    fs, source_path = _locate(spark, path)
    _, target_path = _locate(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"Another writer made {new_path} first")


@contextmanager
def passing_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    temp_dir = f"{parent}/{generate_unique_name(label)}"
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _locate(spark, temp_dir)
        fs.delete(hadoop_path, True)


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def read_latest_version(
    spark: SparkSession, folder: str
) -> tuple[int, dict[str, Any] | None]:
    """Return the latest published version number and record, or ``(0, None)`` if there is none.

    Version numbers are contiguous, so an exponential search avoids listing the directory.
    """
    version, step = 0, 1
    while step:
        fs, hadoop_path = _locate(spark, _version_path(folder, version + step))
        if fs.exists(hadoop_path):
            version, step = version + step, version + step
        else:
            step //= 2
    return version, (
        json.loads(read_bytes(spark, _version_path(folder, version)))
        if version
        else None
    )


def publish_version(
    spark: SparkSession, folder: str, number: int, record: dict[str, Any]
) -> None:
    """Publish a version record atomically by writing a temporary file and renaming it."""
    temp_path = f"{folder}/{_VERSIONS_DIR}/{generate_unique_name('draft')}"
    write_bytes(spark, temp_path, json.dumps(record, indent=1).encode())
    rename(spark, temp_path, _version_path(folder, number))


def _version_path(folder: str, number: int) -> str:
    return f"{folder}/{_VERSIONS_DIR}/{number:08d}.json"


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
