"""Test transformations against hand-computed results on a small synthetic dataset."""

import json
from datetime import date
from decimal import Decimal

import pytest

from breachlens.plans import (
    dashboards,
    enrichment,
    industry,
    portal,
    pressure,
    staging,
    trends,
)
from breachlens.sources.csv_documents import CsvTexts
from breachlens.sources.inputs import NVD_RESPONSES, PORTAL_FILES
from breachlens.tables import RAW_BREACHES, RAW_CATALOG
from tests.support import assert_rows_equal, at, create_df

AS_OF = date(2024, 3, 15)

EXPORT_CSV = """\
Name of Covered Entity,State,Individuals Affected,Breach Submission Date,Type of Breach,Location
  Acme   Health ,CA,1000000,01/05/2024,Ransomware,Server
ACME Health,NY,"1,200",01/05/2024,Theft,Laptop
"Bay ""West"", Inc.",,12.9,02/29/2024,,Email
Cedar,TX,500,pending,Loss,Paper
,WA,,03/01/2024,Loss,Paper
"""


def create_staged_breaches(spark, rows):
    columns = ("event_id", "event_date", "industry", "breach_type", "records_affected")
    raw_df = create_df(
        spark, RAW_BREACHES.columns, [dict(zip(columns, row)) for row in rows]
    )
    return staging.stage_breaches(raw_df)


@pytest.fixture
def staged(spark):
    return create_staged_breaches(
        spark,
        [
            ("e1", date(2024, 1, 5), "health", "Ransomware", 1_000_000),
            ("e2", date(2024, 1, 31), "health", "Theft", 999_997),
            ("e3", date(2024, 1, 10), None, None, None),
            ("e4", date(2024, 2, 1), "finance", "non-RANSOM fraud", 0),
            ("e5", date(2024, 2, 29), "health", "Loss", 999_999),
            ("e6", None, "health", "Ransomware", 5),
            ("e7", date(2020, 6, 15), "retail", "Hacking", 2_000_000),
        ],
    )


@pytest.fixture
def catalog(spark):
    kev_entries = [
        ("A", "2023-10-15"),
        ("A", "2024-01-01"),
        ("B", "2024-01-31"),
        ("C", "2024-02-29"),
    ]
    kev_entries += [("D", "2024-03-01"), ("E", "2024-03-31"), ("F", "2020-06-10")]
    rows = [
        {"cve_id": cve_id, "date_added": date.fromisoformat(day)}
        for cve_id, day in kev_entries
    ]
    return create_df(spark, RAW_CATALOG.columns, rows)


@pytest.fixture
def enriched(spark):
    def cvss_v3(score, severity=None, attack_vector=None):
        cvss_data = {
            "baseScore": score,
            "baseSeverity": severity,
            "attackVector": attack_vector,
        }
        return [{"cvssData": cvss_data}]

    def cvss_v2(score, metric_severity=None, nested_severity=None):
        cvss_data = {
            "baseScore": score,
            "baseSeverity": nested_severity,
            "accessVector": "NETWORK",
        }
        return [{"baseSeverity": metric_severity, "cvssData": cvss_data}]

    responses = [
        (
            "A",
            "2024-01-02T08:00:00",
            cvss_v3(9.8, "CRITICAL", "NETWORK") + cvss_v3(6.0),
            cvss_v3(7.0),
            cvss_v2(5.0),
        ),
        ("B", "2024-01-31T23:59:59.123", [], cvss_v3(7.4, "HIGH", "LOCAL"), None),
        (
            "C",
            "2023-12-10T08:00:00",
            cvss_v3(None),
            cvss_v3(8.0),
            cvss_v2(5.0, "MEDIUM"),
        ),
        ("D", "2024-02-03T08:00:00", cvss_v3(None, "HIGH", "LOCAL"), None, None),
        ("E", "2024-03-04T08:00:00", cvss_v3(0.0, "NONE", "LOCAL"), None, cvss_v2(4.0)),
        ("F", None, None, None, cvss_v2(4.3, "", "MEDIUM")),
    ]
    rows = []
    for response_id, (cve_id, published, *metric_arrays) in enumerate(responses):
        metrics = dict(
            zip(("cvssMetricV31", "cvssMetricV30", "cvssMetricV2"), metric_arrays)
        )
        body = {
            "vulnerabilities": [{"cve": {"published": published, "metrics": metrics}}]
        }
        rows.append((response_id, cve_id, at("2024-04-01"), 1, 200, json.dumps(body)))
    return enrichment.flatten_responses(create_df(spark, NVD_RESPONSES, rows))


def test_converts_portal_export_to_breach_events(spark):
    exports = CsvTexts(
        create_df(
            spark, PORTAL_FILES, [(1, "export.csv", at("2024-04-01"), EXPORT_CSV)]
        )
    )
    events_df = portal.convert_disclosures(portal.parse_exports(exports).disclosures)
    assert_rows_equal(
        events_df.select("event_id", "breach_type", "records_affected", "location"),
        [
            ("acme-health-20240105-dup1", "Ransomware", 1_000_000, "CA"),
            ("acme-health-20240105-dup2", "Theft", 0, "NY"),
            ('bay-"west",-inc.-20240229', None, 12, None),
            ("nan-20240301", "Loss", 0, "WA"),
        ],
    )


def test_selects_all_cvss_fields_from_same_version(enriched):
    columns = [
        "cve_id",
        "cvss_base_score",
        "cvss_severity",
        "attack_vector",
        "cvss_version",
    ]
    assert_rows_equal(
        enriched.select(*columns),
        [
            ("A", Decimal("9.8"), "CRITICAL", "NETWORK", "3.1"),
            ("B", Decimal("7.4"), "HIGH", "LOCAL", "3.0"),
            ("C", Decimal("5.0"), "MEDIUM", "NETWORK", "2.0"),
            ("D", None, "HIGH", "LOCAL", "3.1"),
            ("E", Decimal("0.0"), "NONE", "LOCAL", "3.1"),
            ("F", Decimal("4.3"), "MEDIUM", "NETWORK", "2.0"),
        ],
    )


def test_industry_metrics_and_ransomware_ranking(staged):
    mart_df = industry.industry_time_metrics(staged)
    assert_rows_equal(
        mart_df,
        [
            (date(2020, 6, 1), "retail", 1, 0, 0.0, 2_000_000, 1.0),
            (date(2024, 1, 1), "health", 2, 1, 0.5, 999_999, 0.5),
            (date(2024, 1, 1), "unknown", 1, 0, 0.0, None, 0.0),
            (date(2024, 2, 1), "finance", 1, 1, 1.0, 0, 0.0),
            (date(2024, 2, 1), "health", 1, 0, 0.0, 999_999, 0.0),
        ],
    )
    ranked_df = dashboards.ransomware_leaders(mart_df).select("share_rank", "industry")
    assert_rows_equal(ranked_df, [(1, "finance"), (2, "health")])


def test_monthly_pressure(catalog, enriched):
    monthly_df = pressure.monthly_pressure(catalog, enriched, AS_OF)
    assert monthly_df.count() == 37
    assert_rows_equal(
        monthly_df.filter("kev_added_90d > 0"),
        [
            (date(2023, 11, 1), 0, 0, 1, None),
            (date(2023, 12, 1), 0, 0, 2, 5.0),
            (date(2024, 1, 1), 2, 1, 4, 8.6),
            (date(2024, 2, 1), 1, 2, 3, None),
            (date(2024, 3, 1), 2, 1, 2, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("windows", "january", "february"),
    [
        (pressure.MART_WINDOWS, (1, 4), (2, 3)),
        (pressure.TRAILING_MART_WINDOWS, (0, 0), (1, 2)),
    ],
)
def test_training_set(staged, catalog, enriched, windows, january, february):
    monthly_df = pressure.monthly_pressure(catalog, enriched, AS_OF, windows)
    columns = ["event_id", "kev_added_30d", "kev_added_90d", "avg_cvss_recent"]
    assert_rows_equal(
        pressure.training_set(staged, monthly_df).select(
            *columns, "target_high_impact"
        ),
        [
            ("e1", *january, 8.6, True),
            ("e2", *january, 8.6, False),
            ("e3", *january, 8.6, False),
            ("e4", *february, None, False),
            ("e5", *february, None, False),
            ("e7", 0, 0, None, True),
        ],
    )


def test_count_equal_to_threshold_is_not_a_spike(spark):
    # The mean is 5 and the standard deviation 2, so the threshold is exactly 11.
    baseline_counts = [8, 2, 8, 2, 7, 3, 5, 5, 5, 5, 5, 5]
    rows = []
    for industry_name, latest_count in (("on", 11), ("above", 12)):
        for month, count in enumerate(baseline_counts, start=1):
            rows += [(None, date(2023, month, 1), industry_name)] * count
        rows += [(None, date(2024, 1, 1), industry_name)] * latest_count
    spikes_df = trends.detect_spikes(create_staged_breaches(spark, rows)).filter(
        "period_start = '2024-01-01'"
    )
    assert_rows_equal(spikes_df, [(date(2024, 1, 1), "above", 12, 5.0, 2.0)])
