"""Run pipeline stages with durable checkpoints so that interrupted runs can resume."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from breachlens.filesystem import (
    qualify_path,
    generate_unique_name,
    read_latest_version,
    publish_version,
)
from breachlens.llm.corpus import read_table
from breachlens.scratch import scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """The name, Parquet output directory and row count of a completed stage."""

    name: str
    folder: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Run the stages on the corpus documents, skipping stages that have already completed.

    Each stage writes to a new directory and is committed only after the write succeeds, so partial
    output is never read. Its scratch tables are released when it ends; output files are retained.

    Raises:
        ValueError: The existing output was created from a different corpus or by different stages.
    """
    corpus_dir = qualify_path(spark, corpus_dir)
    output_dir = qualify_path(spark, output_dir)
    checkpoint = read_latest_version(spark, output_dir)[1] or {
        "corpus": corpus_dir,
        "finished": [],
    }
    completed = [StageResult(*result) for result in checkpoint["finished"]]
    expected_names = [name for name, _ in stages[: len(completed)]]
    if (
        checkpoint["corpus"] != corpus_dir
        or [result.name for result in completed] != expected_names
    ):
        raise ValueError(
            f"{output_dir} was begun from another corpus or by other stages"
        )

    for name, stage in stages[len(completed) :]:
        if completed:
            documents = spark.read.parquet(completed[-1].folder)
        else:
            documents = read_table(spark, corpus_dir, "documents")
        stage_dir = f"{output_dir}/{generate_unique_name(name)}"
        with scratch_scope(spark):
            stage(spark, documents, corpus_dir).write.parquet(stage_dir)
        completed.append(
            StageResult(name, stage_dir, spark.read.parquet(stage_dir).count())
        )
        publish_version(
            spark,
            output_dir,
            len(completed),
            {"corpus": corpus_dir, "finished": completed},
        )
        log.info("%s", completed[-1])
    return completed
