"""Shared Spark session and dataset fixtures."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from breachlens.operators import broadcasts, skew
from breachlens.session import SETTINGS
from breachlens.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import get_physical_plan, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of tiny jobs, so enlarge the code cache and skip checksum files.
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a large, fractional UTC offset to verify that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Marquesas")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch, scalable_plans_only):
    """Force large-data code paths on small inputs: salt hot keys and disable broadcast joins."""
    monkeypatch.setattr(skew, "MIN_PART_ROWS", 2)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", 1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def scalable_plans_only(spark, monkeypatch):
    """Fail on write or toArrow if the plan has a Cartesian or nested loop join, or a row-wise Python UDF."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    to_arrow = df_class.toArrow

    def validate_plan(df):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
        )
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: write(validate_plan(df)))
    )
    monkeypatch.setattr(df_class, "toArrow", lambda df: to_arrow(validate_plan(df)))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
