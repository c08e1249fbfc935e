"""Test that streams converge to the batch result regardless of order, batching and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from breachlens.jobs import rejects, training
from breachlens.model.examples import Holdout
from breachlens.queries.defaults import AS_OF, REFRESHED_AS_OF
from breachlens.queries.sql import render_sql
from breachlens.queries.views import Views
from breachlens.sources.dataset import DATASET_COLUMNS, STORED_TABLES
from breachlens.sources.inputs import stream_table
from breachlens.streaming import breaches, csv_loads, exports, tables, vulnerabilities
from breachlens.tables import INDUSTRY_MART, RAW_BREACHES, RAW_CATALOG
from tests.support import assert_rows_equal, create_df, run_sql, fail_on_publish

FILES = 4


class FileArrivalSimulator:
    """Simulate incremental file arrival by randomly splitting a dataset's input into files."""

    def __init__(self, views: Views, folder: Path):
        self.data, self.folder = views, folder
        self.warehouse = views.working_copy(*STORED_TABLES)

    def land(self, name: str, *numbers: int) -> None:
        table = pq.read_table(f"{self.data.folder}/{name}.parquet")
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        (self.folder / name).mkdir(exist_ok=True)
        for number in numbers:
            part = table.take(shuffled_indices[number::FILES])
            path = self.folder / name / f"{number}.parquet"
            pq.write_table(part, path)
            # Backdate each file's mtime to a year before that of the previous file.
            os.utime(path, (0, 1_700_000_000 - number * 365 * 86_400))

    def run(self, start, source_names: list[str], *args) -> None:
        streams = [
            stream_table(
                self.data.spark, str(self.folder / name), DATASET_COLUMNS[name], 1
            )
            for name in source_names
        ]
        start(self.warehouse, *streams, *args).awaitTermination()

    def run_with_a_stop(
        self, start, source_names: list[str], failing_table, *args
    ) -> None:
        """Process one micro-batch, inject a failure into the next, then restart and finish."""
        for name in source_names:
            self.land(name, 0)
        self.run(start, source_names, *args)
        for name in source_names:
            self.land(name, *range(1, FILES))
        with pytest.raises(StreamingQueryException, match="Stopped"):
            with fail_on_publish(failing_table, in_stream_only=True):
                self.run(start, source_names, *args)
        self.run(start, source_names, *args)

    def assert_table(self, table, query_name: str) -> None:
        assert_rows_equal(
            self.warehouse.read(table),
            run_sql(self.data.folder, render_sql(query_name)),
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Reduce shuffle partitions, since each opens its own state store in every micro-batch."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def landing(spark, awkward, tmp_path) -> FileArrivalSimulator:
    return FileArrivalSimulator(Views(spark, awkward), tmp_path)


@pytest.mark.parametrize(
    "stopped_at", [tables.CONVERTED_DISCLOSURES, tables.EXPORT_LEDGER]
)
def test_portal_exports_match_batch_after_restart(landing, stopped_at):
    landing.run_with_a_stop(exports.convert_exports, ["portal_files"], stopped_at)
    landing.assert_table(tables.EXPORT_LEDGER, "stream_portal_exports")
    landing.assert_table(tables.CONVERTED_DISCLOSURES, "convert_disclosures")
    assert_rows_equal(
        landing.warehouse.read(rejects.UNUSABLE_EXPORTS).select("file_id"),
        landing.warehouse.read(tables.EXPORT_LEDGER)
        .filter("NOT usable")
        .select("file_id"),
    )


@pytest.mark.parametrize("stopped_at", [RAW_BREACHES, rejects.REJECTED_LOAD_ROWS])
def test_breach_upserts_match_batch_after_restart(landing, stopped_at):
    landing.run_with_a_stop(breaches.upsert_breaches, ["breach_loads"], stopped_at)
    landing.assert_table(RAW_BREACHES, "ingest_breaches")
    missing_id_df = (
        landing.data.read("breach_loads").filter("nvl(event_id, '') = ''").distinct()
    )
    assert_rows_equal(landing.warehouse.read(rejects.REJECTED_LOAD_ROWS), missing_id_df)


@pytest.mark.parametrize("stopped_at", [RAW_BREACHES, INDUSTRY_MART])
def test_industry_mart_matches_batch_after_restart(landing, stopped_at):
    landing.run_with_a_stop(
        breaches.maintain_industry_mart, ["breach_loads"], stopped_at
    )
    landing.assert_table(INDUSTRY_MART, "stream_industry_metrics")


def test_mega_breach_alerts_match_batch_after_restart(landing):
    alerts = tables.MEGA_BREACH_ALERTS
    landing.run_with_a_stop(breaches.alert_on_mega_breaches, ["breach_loads"], alerts)
    landing.assert_table(alerts, "stream_mega_breach_alerts")


@pytest.mark.parametrize("stopped_at", [RAW_CATALOG, tables.LIVE_PRESSURE])
def test_kev_pressure_matches_batch_after_restart(landing, stopped_at):
    start = vulnerabilities.maintain_pressure
    landing.run_with_a_stop(start, ["kev_feeds"], stopped_at, REFRESHED_AS_OF)
    landing.assert_table(tables.LIVE_PRESSURE, "stream_kev_pressure")
    landing.assert_table(RAW_CATALOG, "ingest_kev")


def test_enrichment_state_matches_batch_after_restart(landing):
    landing.run_with_a_stop(
        vulnerabilities.track_enrichment, ["nvd_responses"], tables.FETCH_STATE
    )
    landing.assert_table(tables.FETCH_STATE, "stream_cve_enrichment")


def test_fetch_health_matches_batch_after_restart(landing):
    health = tables.FETCH_HEALTH
    landing.run_with_a_stop(
        vulnerabilities.watch_fetch_health, ["nvd_responses"], health
    )
    landing.assert_table(health, "stream_fetch_health")


def test_enrichment_delay_matches_batch_after_restart(landing):
    start = vulnerabilities.measure_enrichment_delay
    delays = tables.ENRICHMENT_DELAYS
    landing.run_with_a_stop(start, ["kev_feeds", "nvd_responses"], delays)
    landing.assert_table(delays, "stream_enrichment_delay")


def test_alerts_are_unaffected_by_interleaved_upserts(landing):
    for numbers in ((0, 1), (2,)):
        landing.land("breach_loads", *numbers)
        landing.run(breaches.upsert_breaches, ["breach_loads"])
        landing.run(breaches.alert_on_mega_breaches, ["breach_loads"])
        landing.warehouse.compact(RAW_BREACHES)
    landing.land("breach_loads", 3)
    landing.run(breaches.alert_on_mega_breaches, ["breach_loads"])
    landing.run(breaches.upsert_breaches, ["breach_loads"])
    landing.assert_table(tables.MEGA_BREACH_ALERTS, "stream_mega_breach_alerts")


def test_micro_batches_clean_up_scratch_dirs_and_write_only_incoming_keys(
    spark, landing, monkeypatch
):
    monkeypatch.setitem(globals(), "FILES", 20)
    root = Path(landing.warehouse.root)
    paths_before = set(root.parent.iterdir())
    landing.land("breach_loads", *range(FILES))
    landing.run(breaches.maintain_industry_mart, ["breach_loads"])
    assert set(root.parent.iterdir()) == paths_before
    written_df = spark.read.parquet(*map(str, (root / "raw").rglob("*.parquet")))
    assert written_df.join(
        landing.data.read("breach_loads"), "event_id", "left_anti"
    ).isEmpty()
    landing.assert_table(INDUSTRY_MART, "stream_industry_metrics")


@pytest.mark.parametrize("stopped_at", [RAW_BREACHES, tables.LOAD_LEDGER])
def test_csv_loads_are_upserted_and_recorded_in_ledger(
    spark, warehouse, tmp_path, stopped_at
):
    def write_files(files: dict[str, str]) -> None:
        for name, content in files.items():
            (folder / name).write_bytes(content.encode())

    def run_stream() -> None:
        csv_loads.load_csv_files(warehouse, str(folder), 3).awaitTermination()

    # The CSV files contain synthetic test data.
    folder = tmp_path / "landing"
    header = "event_id,event_date,records_affected,description\n"
    with pytest.raises(FileNotFoundError):
        run_stream()
    folder.mkdir()
    warehouse.replace(
        RAW_BREACHES, create_df(spark, {"event_id": "string"}, [("old",), ("kept",)])
    )
    load_2_csv = header + 'old,1/5/2024,5\na,soon,"1,200"\n,,\nb,,7,"x, ""y""\r\nz\r"\n'
    write_files({"load_id=2.csv": load_2_csv})
    run_stream()
    late_csv = (
        "x," * 30 + "records_affected,event_id,event_date\n" + "," * 30 + "1,b,\n"
    )
    write_files(
        {
            "load_id=1.csv": late_csv,
            "load_id=3.csv": header + "a,,9\n",
            "again load_id=2.csv": load_2_csv,
        }
    )
    write_files({"empty.csv": "", "short.csv": "event_id\nq\n"})
    with pytest.raises(StreamingQueryException, match="Stopped"):
        with fail_on_publish(stopped_at, in_stream_only=True):
            run_stream()
    run_stream()
    expected_ledger = [
        (1, 1, 0, 0, 0, 0, 0),
        (2, 4, 1, 1, 1, 2, 1),
        (3, 1, 0, 0, 0, 1, 1),
    ]
    assert_rows_equal(warehouse.read(tables.LOAD_LEDGER), expected_ledger)
    raw_df = warehouse.read(RAW_BREACHES).select(
        "event_id", "records_affected", "description"
    )
    quoted_row = ("b", 7, 'x, "y"\r\nz\r')
    assert_rows_equal(
        raw_df, [("old", 5, None), ("kept", None, None), ("a", 9, None), quoted_row]
    )
    unusable_df = warehouse.read(rejects.UNUSABLE_LOADS)
    assert_rows_equal(
        unusable_df.selectExpr("size(missing_columns)", "is_empty"),
        [(3, True), (2, False)],
    )
    assert warehouse.read(rejects.REJECTED_LOAD_ROWS).count() == 1


def test_enrichment_delay_includes_cves_already_ingested_from_same_feeds(landing):
    for name in ("kev_feeds", "nvd_responses"):
        landing.land(name, *range(FILES))
    landing.run(vulnerabilities.maintain_pressure, ["kev_feeds"], REFRESHED_AS_OF)
    landing.run(
        vulnerabilities.measure_enrichment_delay, ["kev_feeds", "nvd_responses"]
    )
    landing.assert_table(tables.ENRICHMENT_DELAYS, "stream_enrichment_delay")


def test_scores_are_appended_exactly_once_on_batch_replay(landing, tmp_path):
    views = landing.data
    model_path = str(tmp_path / "model")
    training.train(Holdout(views.training_set(AS_OF)), model_path)
    args = model_path, views.pressure(AS_OF)
    landing.land("breach_loads", 0)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        with fail_on_publish(
            tables.BREACH_SCORES, in_stream_only=True, just_after=True
        ):
            landing.run(breaches.score_reports, ["breach_loads"], *args)
    landing.land("breach_loads", *range(1, FILES))
    landing.run(breaches.score_reports, ["breach_loads"], *args)

    reference_warehouse = views.working_copy()
    breaches.score_reports(
        reference_warehouse, views.stream("breach_loads"), *args
    ).awaitTermination()
    assert_rows_equal(
        landing.warehouse.read(tables.BREACH_SCORES),
        reference_warehouse.read(tables.BREACH_SCORES),
    )


def test_scoring_requires_saved_model(landing, tmp_path):
    loads_df = landing.data.stream("breach_loads")
    pressure_df = landing.data.pressure(AS_OF)
    with pytest.raises(FileNotFoundError, match="No saved model"):
        breaches.score_reports(landing.warehouse, loads_df, str(tmp_path), pressure_df)


def test_processing_time_stream_stays_active_and_preserves_session_conf(spark, landing):
    original_conf = spark.conf.getAll
    landing.land("nvd_responses", 0)
    schema = DATASET_COLUMNS["nvd_responses"]
    responses_df = stream_table(spark, str(landing.folder / "nvd_responses"), schema)
    query = vulnerabilities.watch_fetch_health(
        landing.warehouse, responses_df, "1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert (
            "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
