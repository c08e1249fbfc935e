"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# These settings don't affect results. The last two speed up planning for jobs with many steps.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(app_name: str = "breachlens") -> SparkSession:
    """Get or create the CLI session. Master, memory and partitions come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps a small job from leaving the cluster idle while a large one waits. All actions
    finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
