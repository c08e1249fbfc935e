"""Test analysis queries against hand-computed results for ties, nulls and window boundaries."""

import json
from datetime import date

import pytest

from breachlens.queries.index import QUERIES
from tests.support import at, to_sorted_tuples, write_dataset

TIMESTAMP = at("2024-03-31")
HEADER = "Covered Entity,Date,Breach Type,Affected\n"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: to_sorted_tuples(
        QUERIES[name](spark, write_dataset(tmp_path, **tables))
    )


def rows(columns: str, *values: tuple, **common_fields: object) -> list[dict]:
    return [dict(zip(columns.split(), row)) | common_fields for row in values]


def test_portal_reconciliation(run):
    events = rows(
        "event_id event_date organization records_affected",
        ("z-before", date(2024, 1, 8), "Alder Care", 5),
        ("y-before", date(2024, 1, 8), " ALDER\xa0care", None),
        ("a-after", date(2024, 1, 12), "Alder Care", 5),
        ("nameless", date(2024, 1, 10), " ", 5),
        ingested_at=TIMESTAMP,
    )
    archive = rows(
        "row_no name_of_covered_entity breach_submission_date",
        (1, "alder  care", "01/10/2024"),
        (2, "Alder Care", "02/11/2024"),
        (3, "Alder Care", "02/12/2024"),
        (4, "Alder Care", "12/09/2023"),
        (5, " ", "01/10/2024"),
        (6, "Alder Care", "pending"),
        individuals_affected="5",
    )
    assert run(
        "portal_reconciliation", breach_events=events, portal_archive=archive
    ) == [
        (1, date(2024, 1, 10), "y-before", 2, False),
        (2, date(2024, 2, 11), "a-after", 30, True),
        (3, date(2024, 2, 12), None, None, None),
        (4, date(2023, 12, 9), "y-before", -30, False),
        (5, date(2024, 1, 10), None, None, None),
    ]


def test_portal_id_conflicts(run):
    exports = [
        (
            file_id,
            "export.csv",
            TIMESTAMP,
            HEADER + "".join(f"{name},1/5/2024\n" for name in entity_names),
        )
        for file_id, entity_names in enumerate(["aabbcc", "aaa", "ad", "a"])
    ]
    event_ids = "b-20240105", "d-20240105-dup7", "e", "e-dup"
    existing_events = rows("event_id", *zip(event_ids), ingested_at=TIMESTAMP)
    assert run(
        "portal_id_conflicts", portal_files=exports, breach_events=existing_events
    ) == [
        ("a-20240105", 3, False, 2, 2),
        ("b-20240105", 2, True, 0, 1),
        ("d-20240105", 1, False, 1, 0),
    ]


def test_breach_load_summary(run):
    existing_events = rows(
        "event_id records_affected",
        ("same", 5),
        ("sizeless", None),
        ingested_at=TIMESTAMP,
    )
    loads = rows(
        "load_id line_no event_id records_affected industry",
        (1, 1, "same", "9", None),
        (1, 2, "same", "5.9", ""),
        (1, 2, "same", "5.9", ""),
        (1, 3, "", "1", None),
        (1, 4, "new", "1", "retail"),
        (1, 5, "sizeless", None, None),
        (2, 1, "new", "1", "Retail"),
        (2, 2, "sizeless", "0", None),
        (3, 1, None, "1", None),
        loaded_at=TIMESTAMP,
    )
    summary = run(
        "breach_load_summary", breach_events=existing_events, breach_loads=loads
    )
    assert summary == [
        (1, 5, 1, 1, 1, 1, 1),
        (2, 2, 0, 0, 0, 1, 1),
        (3, 1, 1, 0, 0, 0, 0),
    ]


def test_kev_catalog_changes(run):
    def create_feed_row(feed_id: int, fetched_at: str, *entries: tuple) -> tuple:
        fields = "cveID dueDate knownRansomwareCampaignUse notes"
        body = {"vulnerabilities": rows(fields, *entries, dateAdded="2024-01-01")}
        return feed_id, at(fetched_at), "https://feed.example", json.dumps(body)

    date_added = date(2024, 1, 1)
    due_date = date(2024, 2, 1)
    existing_entries = rows(
        "cve_id date_added due_date", ("A", date_added, due_date), ingested_at=TIMESTAMP
    )
    feeds = [
        create_feed_row(
            9,
            "2024-04-01",
            ("A", "2030-01-01"),
            ("A", "2/1/2024", None, "note"),
            ("B", "soon"),
        ),
        create_feed_row(1, "2024-04-02", ("A", None), ("B", None, "Known")),
        create_feed_row(2, "2024-04-02", ("A", "never"), ("B", None, "known")),
    ]
    assert run(
        "kev_catalog_changes", kev_entries=existing_entries, kev_feeds=feeds
    ) == [
        (1, "A", date_added, "changed", due_date, None, None, None),
        (1, "B", date_added, "changed", None, None, None, "Known"),
        (2, "B", date_added, "changed", None, None, "Known", "known"),
        (9, "B", date_added, "added", None, None, None, None),
    ]


def test_kev_daily_pressure(run):
    kev_entries = rows(
        "cve_id date_added due_date",
        ("early", date(2021, 1, 31), date(2021, 3, 1)),
        ("twice", date(2021, 3, 1), date(2030, 1, 1)),
        ("twice", date(2024, 3, 15), date(2024, 3, 15)),
        ("overdue", date(2024, 3, 15), date(2024, 3, 14)),
        ("undue", date(2024, 3, 15), None),
        ("future", date(2024, 3, 16), date(2030, 1, 1)),
        ingested_at=TIMESTAMP,
    )
    daily_counts = {
        day: counts
        for day, *counts in run("kev_daily_pressure", kev_entries=kev_entries)
    }
    assert len(daily_counts) == 1111
    assert (daily_counts[date(2021, 3, 1)], daily_counts[date(2021, 3, 2)]) == (
        [0, 1, 1, 1],
        [0, 0, 1, 0],
    )
    assert (daily_counts[date(2021, 4, 30)], daily_counts[date(2021, 5, 1)]) == (
        [0, 0, 1, 0],
        [0, 0, 0, 0],
    )
    assert (daily_counts[date(2024, 3, 14)], daily_counts[date(2024, 3, 15)]) == (
        [0, 0, 0, 0],
        [3, 3, 3, 1],
    )


def test_pressure_impact_correlation(run):
    # December has one KEV entry and January has two. The January-March ransomware shares are 0, 1/2, 1.
    dates_added = [date(2023, 12, 5), date(2024, 1, 5), date(2024, 1, 31)]
    kev_entries = rows(
        "cve_id date_added", *zip("ABC", dates_added), ingested_at=TIMESTAMP
    )
    months = (1, 2, 2, 3)
    breach_types = (None, "Ransomware", "Theft", "ransom note")
    dates = (date(2024, month, 20) for month in months)
    events = rows(
        "event_id event_date breach_type",
        *zip("abcd", dates, breach_types),
        ingested_at=TIMESTAMP,
    )
    result = run(
        "pressure_impact_correlation", kev_entries=kev_entries, breach_events=events
    )
    correlations = {row[:3]: row[3:] for row in result}
    assert len(correlations) == 36
    assert correlations["kev_added_count", "ransomware_share", 2] == pytest.approx(
        (3, 1)
    )
    assert correlations["kev_added_count", "ransomware_share", 1] == pytest.approx(
        (3, -0.5)
    )
    assert correlations["kev_added_30d", "ransomware_share", 2] == pytest.approx(
        (3, 3**0.5 / 2)
    )
    assert correlations["kev_added_count", "mega_breach_rate", 0] == (3, None)
    assert correlations["avg_cvss_recent", "breach_count", 0] == (0, None)
    assert correlations["kev_added_count", "breach_count", 3][0] == 34
