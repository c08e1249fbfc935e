"""Scratch storage for intermediate results that must survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from breachlens.filesystem import (
    generate_unique_name,
    make_temporary_folder,
    passing_folder,
)

# Maps each scratch root used so far to this run's folder under it.
_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path in this run's own folder under ``spark.checkpoint.dir``; it ends with the run."""
    return f"{_scope_folder.get() or run_folder(spark)}/{generate_unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. DataFrames that read them must not outlive it."""
    with passing_folder(spark, run_folder(spark), "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    Downstream steps benefit from column pruning, and Spark plans joins using the actual data size.
    """
    folder = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_folder(spark: SparkSession) -> str:
    """Return this run's temporary folder, for files that must outlive every ``scratch_scope``."""
    scratch_root = _resolve_scratch_root(spark)
    if scratch_root not in _run_folders:
        _run_folders[scratch_root] = make_temporary_folder(
            spark, scratch_root, "breachlens"
        )
    return _run_folders[scratch_root]


def _resolve_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the SQL warehouse if executors share it."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse_dir
