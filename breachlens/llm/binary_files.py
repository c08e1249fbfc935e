"""Write binary files using Spark's built-in text writer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from breachlens.filesystem import list_names, rename
from breachlens.session import run_concurrently


def write_binary_files(
    chunks: DataFrame,
    folder: str,
    extension: str,
    terminator: str,
    chunks_per_file: int = 0,
) -> None:
    """Write each row's binary ``content``, followed by the terminator, into a new folder.

    The text writer preserves raw bytes and commits a task's files only if the task succeeds, so
    the output tolerates executor loss on any file system Spark supports. Each task writes one
    file unless ``chunks_per_file`` is set.
    """
    spark = chunks.sparkSession
    writer = chunks.select(col("content").cast("string")).write
    writer.option("maxRecordsPerFile", chunks_per_file).text(folder, "none", terminator)
    paths = [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if name.endswith(".txt")
    ]
    rename_tasks = (
        partial(rename, spark, p, p.removesuffix(".txt") + extension) for p in paths
    )
    run_concurrently(spark, rename_tasks)
