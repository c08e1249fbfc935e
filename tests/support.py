"""Test helpers for building small inputs, comparing results and simulating job failures."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from breachlens import filesystem
from breachlens.sources.dataset import DATASET_COLUMNS
from breachlens.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(3,1)": pa.decimal128(3, 1),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples in column order or mappings. Missing columns are null."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows))


def write_dataset(folder: Path, **tables: Iterable) -> str:
    """Write a Parquet dataset with the given rows and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in DATASET_COLUMNS.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a dataset's tables and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASET_COLUMNS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame,
    expected: DataFrame | pa.Table | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by the relative tolerance."""
    actual_rows = to_sorted_tuples(actual)
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected_rows = (
        to_sorted_tuples(expected) if is_table else sorted(expected, key=_sort_key)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list filled on exit with the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext
    job_group = filesystem.generate_unique_name("counted")
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        counts.append(
            jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        )


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_on_publish(
    table: Table, in_stream_only: bool = False, just_after: bool = False
):
    """Return a context manager that fails a job just before (or after) it commits to the table."""
    original_rename = filesystem.rename

    def rename_with_failure(spark: SparkSession, path: str, new_path: str) -> None:
        is_streaming = (
            spark.sparkContext.getLocalProperty("sql.streaming.queryId") is not None
        )
        is_target_table = f"/{table.name.replace('.', '/')}/" in new_path
        should_fail = is_target_table and (is_streaming or not in_stream_only)
        if just_after or not should_fail:
            original_rename(spark, path, new_path)
        if should_fail:
            raise Stopped(table.name)

    return mock.patch.object(filesystem, "rename", rename_with_failure)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
