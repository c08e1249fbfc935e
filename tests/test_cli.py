"""End-to-end CLI tests, from file ingestion to reports. All file content is synthetic."""

import json

import pytest

from breachlens import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda _name: spark)

    def invoke(*args: object, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return invoke


@pytest.fixture
def files(tmp_path):
    export, feed, responses = (
        tmp_path / name for name in ("export.csv", "feed.json", "night.jsonl")
    )
    export.write_text(
        "Name of Covered Entity,State,Individuals Affected,Breach Submission Date,Type of Breach\n"
        "  Acme   Health ,CA,1000000,01/05/2024,Ransomware\n"
        'ACME Health,NY,"1,200",01/05/2024,Theft\n'
        "Cedar,TX,500,pending,Loss\n"
    )
    feed.write_text(
        '{"vulnerabilities": [{"cveID": "CVE-A", "dateAdded": "2024-01-31"}]}'
    )
    metrics = {"cvssMetricV31": [{"cvssData": {"baseScore": 9.8}}]}
    body = {
        "vulnerabilities": [
            {"cve": {"published": "2024-01-02T08:00:00", "metrics": metrics}}
        ]
    }
    envelope = {
        "response_id": 1,
        "cve_id": "CVE-A",
        "fetched_at": "2024-02-01T00:00:00Z",
    }
    responses.write_text(json.dumps(envelope | {"status": 200, "body": body}))
    return export, feed, responses


def test_streams_raw_downloaded_files(run, files, tmp_path):
    warehouse_args, (export, feed, responses) = (
        "--warehouse",
        tmp_path / "warehouse",
    ), files
    run("stream", *warehouse_args, "portal-exports", "--exports", export)
    run(
        "stream",
        *warehouse_args,
        "kev-pressure",
        "--feeds",
        feed,
        "--as-of",
        "2024-03-15",
    )
    run("stream", *warehouse_args, "cve-enrichment", "--responses", responses)
    load_csv = "event_id,records_affected,event_date\nbig,2000000,05.01.2024\n"
    (tmp_path / "load.csv").write_text(load_csv)
    load_args = ("--loads", tmp_path / "load.csv", "--date-formats", "dd.MM.yyyy")
    run("stream", *warehouse_args, "mega-breach-alerts", *load_args)
    assert "|2024-01-05|" in run("show", *warehouse_args, "live.mega_breach_alerts")
    assert "|true|3|2|1|2|" in run(
        "show", *warehouse_args, "live.export_ledger"
    ).replace(" ", "")
    assert "|2024-01-01|1|0|1|" in run(
        "show", *warehouse_args, "live.kev_pressure"
    ).replace(" ", "")
    assert "|CVE-A|1|ok|" in run(
        "show", *warehouse_args, "live.cve_enrichment"
    ).replace(" ", "")


def test_end_to_end_from_files_to_reports(run, files, tmp_path):
    warehouse_args, (export, feed, responses) = (
        "--warehouse",
        tmp_path / "warehouse",
    ), files
    assert "Wrote 2 rows" in run("convert", export, tmp_path / "out")
    assert "upserted=2" in run(
        "ingest-breaches", *warehouse_args, tmp_path / "out" / "breaches"
    )
    assert "upserted=2" in run("load-exports", *warehouse_args, export)
    assert "upserted=1" in run("ingest-kev", *warehouse_args, feed)
    assert "upserted=1" in run("enrich", *warehouse_args, responses, "--limit", 5)
    assert "mart.model_training_set" in run(
        "build-marts", *warehouse_args, "--as-of", "2024-03-15"
    )
    assert "acme-health-20240105-dup2" in run(
        "show", *warehouse_args, "raw.breach_events"
    )
    assert "|1|healthcare|2|1|0.5|" in run(
        "report", *warehouse_args, "ransomware-leaders"
    ).replace(" ", "")
    assert "|2024-01-01|1|9.8|" in run(
        "report", *warehouse_args, "pressure-trend"
    ).replace(" ", "")
    assert "healthcare" not in run(
        "report", *warehouse_args, "industry-trends", "--industries", "retail"
    )
    assert "rows-" in run("compact", *warehouse_args, "raw.breach_events")


def test_end_to_end_from_tables_to_model(run, spark, small, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    as_of_args = ("--as-of", "2024-06-15")
    loads, feeds = (f"{small}/{name}.parquet" for name in ("breach_loads", "kev_feeds"))
    run(
        "attach", *warehouse_args, "raw.breach_events", f"{small}/breach_events.parquet"
    )
    assert "versions" in run("revision-history", *warehouse_args, loads)
    assert "Restated" in run("ingest-breaches", *warehouse_args, loads, "--update-mart")
    assert "raw.kev_cves" in run(
        "refresh", *warehouse_args, *as_of_args, "--feeds", feeds
    )
    assert "healthcare" in run("query", "sector_ranking", warehouse_args[1])
    assert "CVE-" in run("query", "stage_kev", warehouse_args[1])
    assert "No saved model" in run("report", *warehouse_args, "top-risks", status=1)
    stdout = run("train", *warehouse_args)
    assert "auc" in stdout and "weighted" in stdout
    assert "p_challenger" in run("challenge", *warehouse_args, tmp_path / "forest")
    run("report", *warehouse_args, "top-risks", "--output", tmp_path / "risks")
    assert spark.read.parquet(str(tmp_path / "risks")).count() == 25
    assert "expected_mega_count" in run(
        "report", *warehouse_args, *as_of_args, "briefing"
    )
    assert "brier_score" in run("monitor", *warehouse_args, *as_of_args, loads)
    run("stream", *warehouse_args, *as_of_args, "score-breaches", "--loads", loads)
    assert "only showing" in run(
        "show", *warehouse_args, "live.breach_scores", "--show", 1
    )


def test_refresh_handles_empty_landing_directories(run, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    source_args = [
        f"--{source}={landing_dir}"
        for source in ("exports", "loads", "feeds", "responses")
    ]
    stdout = run("refresh", "--warehouse", tmp_path / "warehouse", *source_args)
    assert "|raw.breach_events|0|" in stdout.replace(" ", "")


def test_previews_settings_without_writing_to_warehouse(run, files, tmp_path):
    args = (
        "--warehouse",
        tmp_path / "warehouse",
        "--feeds",
        files[1],
        "--as-of",
        "2024-03-15",
    )
    stdout = run("preview", tmp_path / "aside", *args, "--window-direction", "trailing")
    assert "|mart.kev_pressure|kev_added_30d|0|0|2|0.0|2.0|" in stdout.replace(" ", "")
    assert not (tmp_path / "warehouse").exists()


def test_query_runs_on_dataset_directory(run, small):
    assert "2020-06-01" in run(
        "query", "kev_window_counts", small, "--as-of", "2023-06-30"
    )


def test_user_errors_exit_with_message(run, small, tmp_path):
    warehouse_args = ("--warehouse", tmp_path)
    assert "does not exist" in run(
        "ingest-breaches", *warehouse_args, tmp_path / "absent.csv", status=1
    )
    assert "does not exist" in run("report", *warehouse_args, "industries", status=1)
    (tmp_path / "odd.csv").write_text("Covered Entity,Day,Affected\n")
    stderr = run(
        "convert", tmp_path / "odd.csv", tmp_path / "out", "--strict", status=1
    )
    assert "date,breach_type" in stderr and "'Day'" in stderr
    duplicate_keys_path = f"{small}/nvd_responses.parquet"
    assert "duplicate_key" in run(
        "attach", *warehouse_args, "staging.cve_enriched", duplicate_keys_path, status=1
    )
    assert "needs --feeds" in run(
        "stream", *warehouse_args, "enrichment-delay", status=1
    )
    assert "no as-of" in run(
        "query", "sector_ranking", small, "--as-of", "2024-01-01", status=1
    )
