"""Tests for queries with no plain SQL equivalent.

Clusters are checked against brute-force results, and estimates against exact values.
"""

import bisect
import itertools
import re
from collections import Counter, defaultdict
from operator import itemgetter

import pytest

from breachlens.operators.series import months_before
from breachlens.queries import breaches, vulnerabilities
from breachlens.queries.defaults import AS_OF
from breachlens.queries.sql import render_sql
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    read_rows,
    run_sql,
    to_sorted_tuples,
    write_dataset,
)


@pytest.fixture(params=["small", "awkward", "empty"])
def few_rows(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large", "awkward", "empty"])
def many_rows(request) -> str:
    return request.getfixturevalue(request.param)


def dated_breaches(dataset_dir: str) -> list[dict]:
    return [
        row
        | {
            "key": brute_force.slugify(row["organization"]),
            "industry": "unknown" if row["industry"] is None else row["industry"],
            "month": row["event_date"].replace(day=1),
        }
        for row in read_rows(dataset_dir, "breach_events")
        if row["event_date"]
    ]


def test_incident_clusters(spark, few_rows):
    reports = {row["event_id"]: row for row in dated_breaches(few_rows)}

    def is_linked(a: dict, b: dict) -> bool:
        same_source_url = a["source_url"] and a["source_url"] == b["source_url"]
        attributes_match = (
            a["key"] == b["key"]
            and a["records_affected"] == (b["records_affected"] or 0) > 0
            and abs((a["event_date"] - b["event_date"]).days) <= 7
        )
        return same_source_url or attributes_match

    pairs = itertools.combinations((row for row in reports.values() if row["key"]), 2)
    edges = [(a["event_id"], b["event_id"]) for a, b in pairs if is_linked(a, b)]
    expected = [
        (
            member,
            min(group),
            len(group),
            min(reports[other]["event_date"] for other in group),
        )
        for group in brute_force.find_connected_components(reports, edges)
        for member in group
    ]
    assert_rows_equal(breaches.incident_clusters(spark, few_rows), expected)


def test_incident_metrics_use_earliest_report_per_incident(spark, few_rows, tmp_path):
    incident_by_event = {
        row[0]: row[1]
        for row in to_sorted_tuples(breaches.incident_clusters(spark, few_rows))
    }
    earliest_reports = {}
    for row in sorted(
        dated_breaches(few_rows), key=itemgetter("event_date", "event_id")
    ):
        earliest_reports.setdefault(incident_by_event[row["event_id"]], row)
    dataset_dir = write_dataset(tmp_path, breach_events=earliest_reports.values())
    expected = run_sql(dataset_dir, render_sql("industry_time_metrics"))
    assert_rows_equal(breaches.incident_industry_metrics(spark, few_rows), expected)


def test_organization_aliases(spark, few_rows):
    names = [row["organization"] for row in read_rows(few_rows, "breach_events")]
    names += [
        row["name_of_covered_entity"] for row in read_rows(few_rows, "portal_archive")
    ]
    lowercase_names = (name.lower() for name in names if name)
    keys = (
        "".join(c for c in name if c.isalpha() or c.isdecimal())
        for name in lowercase_names
    )
    mentions = Counter(key for key in keys if key)
    pairs = itertools.combinations((key for key in mentions if len(key) >= 8), 2)
    edges = [pair for pair in pairs if brute_force.is_one_edit_apart(*pair)]
    expected = [
        (
            member,
            mentions[member],
            min(group, key=lambda key: (-mentions[key], key)),
            len(group),
        )
        for group in brute_force.find_connected_components(mentions, edges)
        for member in group
    ]
    assert_rows_equal(breaches.organization_aliases(spark, few_rows), expected)


def test_related_cve_groups(spark, few_rows):
    kev_entries = sorted(
        read_rows(few_rows, "kev_entries"), key=lambda row: row["date_added"]
    )
    latest_by_cve = {row["cve_id"]: row for row in kev_entries}
    edges = [
        (cve_id, referenced_id)
        for cve_id, row in latest_by_cve.items()
        for referenced_id in re.findall("CVE-[0-9]{4}-[0-9]+", row["notes"] or "")
        if referenced_id in latest_by_cve
    ]
    ransomware_cves = {
        cve_id
        for cve_id, row in latest_by_cve.items()
        if (row["known_ransomware_campaign_use"] or "").lower() in ("yes", "true", "1")
    }
    expected = [
        (member, min(group), len(group), bool(group & ransomware_cves))
        for group in brute_force.find_connected_components(latest_by_cve, edges)
        for member in group
    ]
    assert_rows_equal(vulnerabilities.related_cve_groups(spark, few_rows), expected)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, many_rows):
    sizes = defaultdict(list)
    for row in dated_breaches(many_rows):
        sizes[row["month"], row["industry"]].append(row["records_affected"])
    result = to_sorted_tuples(breaches.approx_industry_medians(spark, many_rows))
    assert [row[:2] for row in result] == sorted(sizes)
    for month, industry, count, *estimates in result:
        non_null_sizes = sorted(
            size for size in sizes[month, industry] if size is not None
        )
        assert count == len(non_null_sizes)
        assert estimates == (sorted(estimates) if non_null_sizes else [None] * 3)
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), estimates if non_null_sizes else []
        ):
            min_rank = bisect.bisect_left(non_null_sizes, estimate) + 1
            max_rank = bisect.bisect_right(non_null_sizes, estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_distinct_organizations_are_within_five_percent(spark, many_rows):
    windows = defaultdict(list)
    for row in dated_breaches(many_rows):
        for month_offset in range(12 if row["key"] else 0):
            month = months_before(row["month"], -month_offset)
            if months_before(AS_OF, 36) <= month <= AS_OF:
                windows[month, row["industry"]].append(row["key"])
    result = to_sorted_tuples(breaches.approx_distinct_organizations(spark, many_rows))
    assert [row[:3] for row in result] == sorted(
        (*window, len(keys)) for window, keys in windows.items()
    )
    for month, industry, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(windows[month, industry])), rel=0.05, abs=2
        )


def test_approx_frequent_organizations_includes_heavy_hitters_and_excludes_rare(
    spark, many_rows
):
    industry_orgs = [
        (row["industry"], row["key"]) for row in dated_breaches(many_rows) if row["key"]
    ]
    counts = Counter(industry_orgs)
    totals = Counter(industry for industry, _ in industry_orgs)
    result = to_sorted_tuples(breaches.approx_frequent_organizations(spark, many_rows))
    heavy_hitters = {
        pair for pair, count in counts.items() if count >= 0.01 * totals[pair[0]]
    }
    assert heavy_hitters <= {row[:2] for row in result}
    for industry, key, estimate, total in result:
        assert total == totals[industry]
        assert counts[industry, key] >= 0.005 * total
        assert estimate == pytest.approx(counts[industry, key], abs=0.005 * total)
