"""Tests for batch jobs: reporting, reject handling, idempotency and failure recovery."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from breachlens import tables
from breachlens.jobs import history, ingest, marts, rejects
from breachlens.jobs.refresh import LandedInput, full_refresh
from breachlens.plans import dashboards, enrichment
from breachlens.queries.defaults import REFRESHED_AS_OF
from breachlens.queries.sql import render_sql
from breachlens.queries.views import Views
from breachlens.sources.dataset import STORED_TABLES
from tests.support import (
    Stopped,
    assert_rows_equal,
    run_sql,
    fail_on_publish,
    to_sorted_tuples,
)


@pytest.fixture
def data(spark, awkward) -> Views:
    return Views(spark, awkward)


@pytest.fixture
def stocked(data):
    return data.working_copy(*STORED_TABLES)


def get_expected_result(data, query_name):
    return run_sql(data.folder, render_sql(query_name))


def count(data, query_name, condition="true") -> int:
    return run_sql(
        data.folder, f"SELECT 1 FROM ({render_sql(query_name)}) WHERE {condition}"
    ).num_rows


def landed(data) -> LandedInput:
    return LandedInput.of(data)


def test_breach_ingest_reports_counts_and_quarantines_rejects(data, stocked):
    report = ingest.ingest_breaches(stocked, data.read("breach_loads"))
    assert report.submitted == count(data, "typed_loads")
    assert report.set_aside == count(data, "parse_breach_loads", "rejected") > 0
    assert ingest.ingest_breaches(stocked, data.read("breach_loads")) == report
    assert stocked.read(rejects.REJECTED_LOAD_ROWS).count() == report.set_aside
    assert_rows_equal(
        stocked.read(tables.RAW_BREACHES), get_expected_result(data, "ingest_breaches")
    )


def test_incremental_loads_match_full_load(data, stocked):
    for load_filter in (
        "load_id < 1",
        "load_id BETWEEN 1 AND 3",
        "load_id = 4",
        "load_id > 4",
    ):
        ingest.ingest_breaches(stocked, data.read("breach_loads").filter(load_filter))
    assert_rows_equal(
        stocked.read(tables.RAW_BREACHES), get_expected_result(data, "ingest_breaches")
    )


def test_history_updates_incrementally_and_ignores_replayed_loads(data, stocked):
    for load_filter in ("load_id < 2", "load_id < 8", "load_id < 8", "load_id >= 8"):
        history.record_revisions(stocked, data.read("breach_loads").filter(load_filter))
        ingest.ingest_breaches(stocked, data.read("breach_loads").filter(load_filter))
    assert_rows_equal(
        stocked.read(history.BREACH_HISTORY),
        get_expected_result(data, "breach_revision_history"),
    )


def test_history_includes_late_arriving_loads(data, stocked):
    for load_filter in (
        "pmod(load_id, 3) = 2",
        "pmod(line_no, 2) = 0",
        "pmod(load_id, 3) < 2",
    ):
        history.record_revisions(stocked, data.read("breach_loads").filter(load_filter))
        ingest.ingest_breaches(stocked, data.read("breach_loads").filter(load_filter))
    assert_rows_equal(
        stocked.read(history.BREACH_HISTORY),
        get_expected_result(data, "breach_revision_history"),
    )


def test_empty_input_does_not_rewrite_files(data, stocked):
    files_before = {
        table: stocked.read(table).inputFiles() for table in STORED_TABLES.values()
    }
    ingest.ingest_breaches(stocked, data.read("breach_loads").limit(0))
    ingest.ingest_catalog(stocked, data.read("kev_feeds").withColumn("body", lit("{}")))
    ingest.enrich_cves(stocked, data.read("nvd_responses").filter("status = 503"))
    assert {
        table: stocked.read(table).inputFiles() for table in files_before
    } == files_before


def test_catalog_ingest_reports_counts_and_quarantines_rejects(data, stocked):
    report = ingest.ingest_catalog(stocked, data.read("kev_feeds"))
    assert report.submitted == count(data, "feed_entries")
    assert report.set_aside == count(data, "feed_entries", "NOT accepted") > 0
    assert (
        report.unusable_files
        == count(data, "kev_feed_summary", "outcome = 'unreadable'")
        > 0
    )
    assert ingest.ingest_catalog(stocked, data.read("kev_feeds")) == report
    assert stocked.read(rejects.REJECTED_ENTRIES).count() == report.set_aside
    assert stocked.read(rejects.UNREADABLE_FEEDS).count() == report.unusable_files
    assert_rows_equal(
        stocked.read(tables.RAW_CATALOG), get_expected_result(data, "ingest_kev")
    )


def test_load_exports_skips_invalid_files_and_is_idempotent(data, stocked):
    expected = get_expected_result(data, "load_portal_exports").drop_columns(
        ["file_id", "was_stored"]
    )
    in_exports = col("event_id").isin(expected["event_id"].to_pylist())
    for _ in range(2):
        report, _ = ingest.load_exports(stocked, landed(data).exports)
        assert report.submitted == count(data, "convert_disclosures")
        assert (
            report.unusable_files
            == count(data, "bind_portal_headers", "NOT usable")
            > 0
        )
        raw_df = stocked.read(tables.RAW_BREACHES)
        assert_rows_equal(raw_df.filter(in_exports), expected)
        assert_rows_equal(
            raw_df.filter(~in_exports), data.read("breach_events").filter(~in_exports)
        )


def test_enrichment_records_failed_lookups_with_status(data, stocked):
    ingest.enrich_cves(stocked, data.read("nvd_responses"))
    report = ingest.enrich_cves(stocked, data.read("nvd_responses"))
    outcomes = to_sorted_tuples(get_expected_result(data, "enrichment_outcomes"))
    failures = [
        (status, id_count)
        for outcome, status, id_count in outcomes
        if outcome == "failed"
    ]
    assert report.submitted == count(data, "stage_kev")
    assert_rows_equal(
        stocked.read(rejects.FAILED_LOOKUPS).groupBy("status_text").count(), failures
    )
    assert_rows_equal(
        stocked.read(tables.ENRICHED_CVES), get_expected_result(data, "enrich_cves")
    )


def test_enrichment_with_limit_updates_only_worklist_cves(data, stocked):
    worklist = to_sorted_tuples(
        enrichment.build_worklist(data.read("kev_entries"), limit=None)
    )
    assert worklist == to_sorted_tuples(
        get_expected_result(data, "enrichment_worklist")
    )
    assert (
        to_sorted_tuples(enrichment.build_worklist(data.read("kev_entries"), limit=6))
        == worklist[:6]
    )
    requested_ids = {cve_id for _, cve_id in worklist[:6]}
    assert ingest.enrich_cves(stocked, data.read("nvd_responses"), limit=6).upserted > 0
    assert_rows_equal(
        stocked.read(tables.ENRICHED_CVES),
        [
            row
            for row in to_sorted_tuples(get_expected_result(data, "enrich_cves"))
            if row[0] in requested_ids
        ]
        + [
            row
            for row in to_sorted_tuples(data.read("cve_enriched"))
            if row[0] not in requested_ids
        ],
    )


@pytest.mark.parametrize("stopped_at", [tables.INDUSTRY_MART, tables.RAW_BREACHES])
def test_interrupted_mart_update_recovers_on_retry(data, stocked, stopped_at):
    marts.build_industry_mart(stocked)
    with pytest.raises(Stopped), fail_on_publish(stopped_at):
        marts.update_industry_mart(stocked, data.read("breach_loads"))
    marts.update_industry_mart(stocked, data.read("breach_loads"))
    assert marts.update_industry_mart(stocked, data.read("breach_loads")).isEmpty()
    assert_rows_equal(
        stocked.read(tables.INDUSTRY_MART),
        get_expected_result(data, "stream_industry_metrics"),
    )
    assert_rows_equal(
        stocked.read(tables.RAW_BREACHES), get_expected_result(data, "ingest_breaches")
    )


def test_incremental_mart_update_reuses_stored_counts(data, stocked):
    marts.update_industry_mart(stocked, data.read("breach_loads").filter("load_id < 4"))
    assert stocked.basis(tables.SIZE_COUNTS) == stocked.state(tables.RAW_BREACHES)
    marts.update_industry_mart(
        stocked, data.read("breach_loads").filter("load_id >= 4")
    )
    assert_rows_equal(
        stocked.read(tables.INDUSTRY_MART),
        get_expected_result(data, "stream_industry_metrics"),
    )


def test_full_refresh_recovers_from_publish_failure_at_each_table(data, stocked):
    stocked.create(*tables.CORE_TABLES)
    for table in tables.CORE_TABLES:
        with pytest.raises(Stopped), fail_on_publish(table):
            full_refresh(stocked, landed(data), REFRESHED_AS_OF)
    summary_df = full_refresh(stocked, landed(data), REFRESHED_AS_OF)
    row_counts = dict(to_sorted_tuples(summary_df.select("table_name", "row_count")))
    assert len(row_counts) == 8 and row_counts["mart.kev_pressure"] == 37
    assert row_counts["staging.breach_events"] == row_counts["mart.model_training_set"]
    assert_rows_equal(
        stocked.read(tables.RAW_CATALOG), get_expected_result(data, "ingest_kev")
    )
    assert_rows_equal(
        stocked.read(tables.TRAINING_MART), get_expected_result(data, "full_refresh")
    )


def test_full_refresh_with_empty_input_creates_all_tables(warehouse):
    summary_df = full_refresh(warehouse, LandedInput(), date(2030, 1, 31))
    assert summary_df.count() == 8
    assert_rows_equal(
        summary_df.filter("row_count > 0"),
        [("mart.kev_pressure", 37, date(2027, 1, 1), date(2030, 1, 1))],
    )


def test_industry_trends_filters_by_selection_and_sorts_by_month(data, stocked):
    marts.build_industry_mart(stocked)
    mart_df = stocked.read(tables.INDUSTRY_MART)
    industries = [row.industry for row in dashboards.list_industries(mart_df).collect()]
    assert industries == sorted(set(industries))
    cases = (None, industries[:5]), ([], industries), (["ALL", "absent"], ["ALL"])
    for selection, expected in cases:
        rows = dashboards.industry_trends(mart_df, selection).collect()
        assert sorted({row.industry for row in rows}) == expected
        assert [row.period_start for row in rows] == sorted(
            row.period_start for row in rows
        )


def test_full_refresh_rewrites_raw_breaches_once_for_exports_and_loads(data, stocked):
    full_refresh(stocked, landed(data), REFRESHED_AS_OF)
    assert not [
        path for path in stocked.unused_folders(tables.RAW_BREACHES) if "/rows-" in path
    ]
    sequential_warehouse = data.working_copy("breach_events")
    ingest.load_exports(sequential_warehouse, landed(data).exports)
    ingest.ingest_breaches(sequential_warehouse, data.read("breach_loads"))
    assert_rows_equal(
        stocked.read(tables.RAW_BREACHES),
        sequential_warehouse.read(tables.RAW_BREACHES),
    )
