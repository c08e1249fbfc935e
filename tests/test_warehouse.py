"""Test warehouse tables: schemas, defaults, upserts and atomicity of rejected or failed writes."""

import re
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, isnotnull

from breachlens import filesystem
from breachlens.operators.constraints import ConstraintError
from breachlens.scratch import scratch_folder
from breachlens.sources import buckets
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import CORE_TABLES, STAGED_BREACHES, Table
from tests.support import assert_rows_equal, create_df, get_physical_plan

KEY_VALUE_TABLE = Table(
    "test.pairs", {"k": "string", "v": "int"}, key=("k",), required=("v",)
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, KEY_VALUE_TABLE.columns, rows)


def test_created_tables_are_empty_with_declared_schema(warehouse):
    warehouse.create(*CORE_TABLES)
    for table in CORE_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())
        assert warehouse.read(table).isEmpty()


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="test.pairs"):
        warehouse.read(KEY_VALUE_TABLE)


def test_write_applies_schema_defaults_and_timestamp(spark, warehouse):
    schema = {"event_date": "string", "event_id": "int", "extra": "int"}
    assert (
        warehouse.replace(
            STAGED_BREACHES, create_df(spark, schema, [("2024-01-05", 7, 1)])
        )
        == 1
    )
    stored_df = warehouse.read(STAGED_BREACHES).withColumn(
        "updated_at", isnotnull("updated_at")
    )
    assert_rows_equal(
        stored_df,
        [("7", date(2024, 1, 5), None, None, None, None, False, False, None, True)],
    )


@pytest.mark.parametrize(
    "write", [Warehouse.replace, Warehouse.upsert, Warehouse.append]
)
def test_constraint_violation_rejects_entire_write(warehouse, pairs, write):
    warehouse.replace(KEY_VALUE_TABLE, pairs(("a", 1)))
    with pytest.raises(ConstraintError) as exc_info:
        write(
            warehouse,
            KEY_VALUE_TABLE,
            pairs(("a", 2), ("b", 1), ("b", 2), (None, 1), ("c", None)),
        )
    assert exc_info.value.violations == {"null_k": 1, "null_v": 1, "duplicate_key": 1}
    assert_rows_equal(warehouse.read(KEY_VALUE_TABLE), [("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, warehouse, pairs):
    warehouse.replace(KEY_VALUE_TABLE, pairs(("a", 1)))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id k", "if(id = 99, raise_error('stop'), 1) v"
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.replace(KEY_VALUE_TABLE, failing_df)
    assert_rows_equal(warehouse.read(KEY_VALUE_TABLE), [("a", 1)])


def test_replace_can_read_from_target_table(warehouse, pairs):
    warehouse.replace(KEY_VALUE_TABLE, pairs(("a", 1)))
    snapshot_df = warehouse.read(KEY_VALUE_TABLE)
    warehouse.replace(KEY_VALUE_TABLE, snapshot_df.withColumn("v", col("v") + 1))
    assert_rows_equal(warehouse.read(KEY_VALUE_TABLE), [("a", 2)])
    assert_rows_equal(snapshot_df, [("a", 1)])


def test_read_after_upsert_is_plain_scan(warehouse, pairs, as_if_large):
    warehouse.replace(KEY_VALUE_TABLE, pairs(("a", 0), ("b", 0), ("c", 0)))
    warehouse.append(KEY_VALUE_TABLE, pairs(("a", 1), ("b", 1), ("d", 1)))
    assert warehouse.upsert(KEY_VALUE_TABLE, pairs(("a", 2), ("e", 2))) == 2
    assert_rows_equal(warehouse.read(KEY_VALUE_TABLE), zip("abcde", (2, 1, 0, 1, 2)))
    assert not re.search(
        "Join|Exchange|Union", get_physical_plan(warehouse.read(KEY_VALUE_TABLE))
    )
    active_dirs = {
        Path(file).parent.name for file in warehouse.read(KEY_VALUE_TABLE).inputFiles()
    }
    unused_dirs = {
        Path(folder).name for folder in warehouse.unused_folders(KEY_VALUE_TABLE)
    }
    assert (
        len(active_dirs) == 1
        and len(unused_dirs) == 2
        and not active_dirs & unused_dirs
    )


def test_upsert_does_not_shuffle_bucketed_table(spark, warehouse, pairs, as_if_large):
    warehouse.replace(KEY_VALUE_TABLE, pairs(*((f"k{n}", 0) for n in range(50))))
    assert warehouse.compact(KEY_VALUE_TABLE, bucket_count=4) == 50
    for entry in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {entry.name}")
    with mock.patch.object(buckets, "write", wraps=buckets.write) as write_spy:
        warehouse.upsert(KEY_VALUE_TABLE, pairs(("k1", 1), ("new", 1)))
    matched_df = warehouse.read(
        KEY_VALUE_TABLE, keys=pairs(("k1", 9), ("k2", 9), ("new", 9)).select("k")
    )
    for df in (write_spy.call_args.args[0], matched_df):
        assert (
            "Exchange"
            not in re.search("(?s)Join.*?Bucketed: true", get_physical_plan(df))[0]
        )
    assert_rows_equal(matched_df, [("k1", 1), ("k2", 0), ("new", 1)])


def test_append_is_idempotent_and_does_not_rewrite_files(warehouse, pairs):
    warehouse.replace(KEY_VALUE_TABLE, pairs(("a", 0), ("c", 0)))
    base_files = set(warehouse.read(KEY_VALUE_TABLE).inputFiles())
    for batch in ([("a", 1)], [("a", 1)], [], [("a", 2), ("b", 2)]):
        assert warehouse.append(KEY_VALUE_TABLE, pairs(*batch)) == len(batch)
    assert base_files < set(warehouse.read(KEY_VALUE_TABLE).inputFiles())
    assert_rows_equal(warehouse.read(KEY_VALUE_TABLE), [("a", 2), ("b", 2), ("c", 0)])
    assert warehouse.compact(KEY_VALUE_TABLE) == 3
    assert_rows_equal(warehouse.read(KEY_VALUE_TABLE), [("a", 2), ("b", 2), ("c", 0)])


def test_shallow_clone_shares_files_and_isolates_writes(
    spark, warehouse, pairs, tmp_path
):
    warehouse.replace(KEY_VALUE_TABLE, pairs(("a", 0), ("b", 0)))
    warehouse.append(KEY_VALUE_TABLE, pairs(("a", 1)))
    clone = Warehouse(spark, str(tmp_path / "copy"))
    clone.share(KEY_VALUE_TABLE, warehouse)
    assert not list((tmp_path / "copy").rglob("*.parquet"))
    warehouse.append(KEY_VALUE_TABLE, pairs(("b", 5)))
    clone.append(KEY_VALUE_TABLE, pairs(("a", 2)))
    assert_rows_equal(clone.read(KEY_VALUE_TABLE), [("a", 2), ("b", 0)])
    assert_rows_equal(warehouse.read(KEY_VALUE_TABLE), [("a", 1), ("b", 5)])


def test_upsert_does_not_modify_attached_files(spark, warehouse, pairs, tmp_path):
    source_path = str(tmp_path / "source")
    pairs(("a", 1), ("b", 1)).write.parquet(source_path)
    warehouse.attach(KEY_VALUE_TABLE, source_path)
    warehouse.upsert(KEY_VALUE_TABLE, pairs(("a", 2)))
    assert_rows_equal(
        Warehouse(spark, warehouse.root).read(KEY_VALUE_TABLE), [("a", 2), ("b", 1)]
    )
    assert_rows_equal(spark.read.parquet(source_path), [("a", 1), ("b", 1)])
    with pytest.raises(FileExistsError):
        warehouse.attach(KEY_VALUE_TABLE, source_path)


def test_publishing_existing_version_raises(spark, tmp_path):
    filesystem.publish_version(spark, str(tmp_path), 1, {"by": "first"})
    with pytest.raises(FileExistsError):
        filesystem.publish_version(spark, str(tmp_path), 1, {"by": "second"})
    assert filesystem.read_latest_version(spark, str(tmp_path)) == (1, {"by": "first"})


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_shared_dir_on_cluster():
    session = mock.Mock()
    session.conf = {"spark.sql.warehouse.dir": "file:/on/one/machine"}
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "x")
