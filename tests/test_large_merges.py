"""Tests that batches too large to broadcast merge correctly and shuffle few existing rows."""

import pytest

from breachlens.operators import key_filter
from breachlens.operators.differences import column_differences
from breachlens.operators.merging import (
    filter_by_batch_keys,
    apply_upserts,
    upsert_rows,
)
from breachlens.tables import Table
from tests.support import assert_rows_equal, create_df, shuffled_rows

EXISTING_ROW_COUNT = 20_000
TIMESTAMPED_TABLE = Table(
    "test.stamped", {"k": "string", "v": "int", "at": "timestamp"}, ("k",), stamp="at"
)


@pytest.fixture
def stocked(spark, warehouse, as_if_large):
    warehouse.replace(
        TIMESTAMPED_TABLE,
        spark.range(EXISTING_ROW_COUNT).selectExpr("string(id) k", "0 v"),
    )
    return warehouse


@pytest.fixture
def batch(spark):
    return spark.range(-100, 100).selectExpr(
        "string(id) k", "1 v", "timestamp_seconds(id) at"
    )


@pytest.mark.parametrize("max_blocks", [1, key_filter.MAX_BLOCKS])
def test_saturated_key_filter_does_not_affect_results(
    spark, as_if_large, monkeypatch, max_blocks
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    target_df = spark.range(4000).selectExpr(
        "nullif(id div 2, 3) a", "string(id % 2) b", "0 v"
    )
    batch_df = spark.range(4000).selectExpr(
        "nullif(int(id div 2 * 3), 3) a", "'1' b", "1 v"
    )
    join_keys = ["a", "b"]
    assert_rows_equal(
        filter_by_batch_keys(target_df, batch_df, join_keys, 4000),
        target_df.join(batch_df, join_keys, "semi"),
    )
    assert_rows_equal(
        apply_upserts(target_df, batch_df, join_keys, 4000),
        target_df.join(batch_df, join_keys, "anti").union(batch_df),
    )


def test_reading_streamed_table_avoids_full_shuffle(spark, stocked, batch):
    stocked.append(TIMESTAMPED_TABLE, batch)
    with shuffled_rows(spark) as shuffle_counts:
        all_rows = stocked.read(TIMESTAMPED_TABLE).drop("at").collect()
        matched_rows = (
            stocked.read(TIMESTAMPED_TABLE, keys=batch.select("k")).drop("at").collect()
        )
    assert sorted(all_rows) == sorted(
        (str(n), int(n < 100)) for n in range(-100, EXISTING_ROW_COUNT)
    )
    assert sorted(matched_rows) == sorted((str(n), 1) for n in range(-100, 100))
    assert 0 < sum(shuffle_counts) < EXISTING_ROW_COUNT / 4


def test_upsert_avoids_full_shuffle(spark, stocked, batch):
    with shuffled_rows(spark) as shuffle_counts:
        upserts_df = upsert_rows(
            stocked.read(TIMESTAMPED_TABLE),
            batch.selectExpr("*", "1 n"),
            TIMESTAMPED_TABLE,
            ["n"],
        )
        assert stocked.upsert(TIMESTAMPED_TABLE, upserts_df) == 200
    result_df = stocked.read(TIMESTAMPED_TABLE).selectExpr(
        "v", "unix_seconds(at) < 100 AS is_new"
    )
    expected = [(0, False, EXISTING_ROW_COUNT - 100), (1, False, 100), (1, True, 100)]
    assert_rows_equal(result_df.groupBy("v", "is_new").count(), expected)
    assert 0 < sum(shuffle_counts) < EXISTING_ROW_COUNT / 4


def test_string_changes_are_counted_per_column(spark, as_if_large):
    table = Table(
        "test.texts", {"k": "int", "a": "string", "b": "string", "n": "int"}, ("k",)
    )
    old = [
        (1, "x", None, 1),
        (2, "ab", "c", 2),
        (3, "", "y", 3),
        (4, "z", "z", 4),
        (5, "", "", 5),
    ]
    new = [(1, None, "x", 1), (2, "a", "bc", 9), (3, None, "y", 3), (4, "z", "z", None)]
    diff_df = column_differences(
        *(create_df(spark, table.columns, rows) for rows in (old, new)), table
    )
    expected = [
        ("a", 0, 1, 3, None, None),
        ("b", 0, 1, 2, None, None),
        ("n", 0, 1, 2, 15.0, 13.0),
    ]
    assert_rows_equal(diff_df.drop("table_name"), expected)
