"""Regression tests for physical plan optimizations that a small change could disable."""

import re

import pytest

from breachlens.queries.defaults import AS_OF
from breachlens.queries.index import QUERIES
from breachlens.queries.views import Views
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda name: get_physical_plan(QUERIES[name](spark, small))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name",
    [
        "flatten_nvd_responses",
        "cvss_rescoring",
        "enrichment_backlog",
        "check_constraints",
    ],
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["sector_ranking", "breach_spikes", "breach_size_percentiles"]
)
def test_scan_prunes_description_and_pushes_down_null_date_filter(plan, name):
    (scan,) = re.findall("FileScan.*", plan(name))
    assert "description" not in scan and "IsNotNull(event_date)" in scan


@pytest.mark.parametrize("name", ["largest_breaches", "vendor_exposure"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit.*Partial", plan(name))


@pytest.mark.parametrize("name", ["stratified_split", "point_in_time_training_set"])
def test_breaches_are_not_shuffled(plan, name):
    assert "Exchange" not in plan(name).replace("BroadcastExchange", "")


def test_pressure_join_is_broadcast_and_eliminated_when_unused(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        training_df = Views(spark, small).training_set(AS_OF)
        assert "BroadcastHashJoin" in get_physical_plan(training_df)
        assert "Join" not in get_physical_plan(
            training_df.select("event_id", "target_high_impact")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_report_without_medians_uses_single_scan(plan):
    assert re.findall("FileScan|Window|Join", plan("ransomware_trend")) == ["FileScan"]


def test_parsing_codegen_stays_below_jit_method_size_limit(spark, small, capsys):
    parsed_df = QUERIES["parse_breach_loads"](spark, small)
    parsed_df.collect()
    parsed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
