"""Tests for forecasts on a constant-rate series and on held-out months."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from breachlens.operators.series import months_before
from breachlens.plans.forecast import forecast_counts
from breachlens.plans.late_reports import nowcast_counts
from breachlens.plans.staging import clean_breaches
from breachlens.queries import breaches
from breachlens.tables import RAW_BREACHES
from tests.support import at, create_df, read_rows


def create_constant_rate_breaches(spark):
    """Create 32 breaches per month (a quarter of them ransomware), ingested over three months."""
    arrivals = [(0, 10), (0, 10), (0, 20), (0, 20), (1, 10), (1, 20), (2, 10), (2, 10)]
    rows = [
        {
            "event_date": months_before(date(2024, 3, 1), months_ago),
            "industry": "retail",
            "breach_type": breach_type,
            "ingested_at": at(
                str(
                    months_before(date(2024, 3, 1), months_ago - lag_months).replace(
                        day=day
                    )
                )
            ),
        }
        for months_ago in range(70)
        for lag_months, day in arrivals
        for breach_type in ("Ransomware", "Theft", "Loss", None)
    ]
    return clean_breaches(create_df(spark, RAW_BREACHES.columns, rows))


@pytest.mark.parametrize(
    ("as_of", "known"), [(date(2024, 3, 31), 0.5), (date(2024, 3, 15), 0.25)]
)
def test_reporting_lag_is_not_mistaken_for_decline(spark, as_of, known):
    breaches_df = create_constant_rate_breaches(spark)
    latest = nowcast_counts(breaches_df, as_of).orderBy(desc("period_start")).first()
    assert (latest.known_share, latest.breach_expected) == pytest.approx((known, 32))
    forecasts = forecast_counts(breaches_df, as_of).collect()
    assert sorted(row.period_start for row in forecasts) == [
        date(2024, m, 1) for m in range(4, 10)
    ]
    for row in forecasts:
        assert (row.breach_forecast, row.ransomware_forecast) == pytest.approx((32, 8))


def test_months_before_first_report_are_not_mistaken_for_growth(spark):
    short_history_df = create_constant_rate_breaches(spark).filter(
        "event_date >= '2023-06-01'"
    )
    for row in forecast_counts(short_history_df, date(2024, 3, 31)).collect():
        assert row.breach_forecast == pytest.approx(32)


def test_outlier_dates_are_counted_without_biasing_forecast(spark):
    outlier = {
        "event_date": date(1970, 1, 1),
        "industry": "retail",
        "ingested_at": at("2022-05-05"),
    }
    outliers_df = clean_breaches(create_df(spark, RAW_BREACHES.columns, [outlier] * 10))
    breaches_df = create_constant_rate_breaches(spark).union(outliers_df)
    as_of = date(2024, 3, 31)
    ingested_count = breaches_df.filter(col("ingested_at") < at("2024-04-01")).count()
    assert (
        nowcast_counts(breaches_df, as_of).agg(F.sum("breach_reported")).first()[0]
        == ingested_count
    )
    for row in forecast_counts(breaches_df, as_of).collect():
        assert row.breach_forecast == pytest.approx(32, rel=0.01)


def test_forecast_beats_trailing_year_mean_on_held_out_months(spark, large):
    as_of = date(2023, 3, 31)
    rows = [row for row in read_rows(large, "breach_events") if row["event_date"]]
    actual_counts = Counter(
        (row["event_date"].replace(day=1), row["industry"] or "unknown") for row in rows
    )
    forecasts = breaches.forecast_breach_counts(spark, large, as_of).collect()
    forecast_error = baseline_error = covered_count = 0
    for row in forecasts:
        actual = actual_counts[row.period_start, row.industry]
        baseline = (
            sum(
                actual_counts[months_before(as_of, months_ago), row.industry]
                for months_ago in range(12)
            )
            / 12
        )
        forecast_error += abs(row.breach_forecast - actual)
        baseline_error += abs(baseline - actual)
        covered_count += row.breach_low <= actual <= row.breach_high
    assert forecast_error < baseline_error
    assert 0.8 <= covered_count / len(forecasts) < 1


def test_nowcast_approximates_final_count(spark, large):
    month = date(2023, 3, 1)
    event_dates = (row["event_date"] for row in read_rows(large, "breach_events"))
    final_count = sum(1 for day in event_dates if day and day.replace(day=1) == month)
    nowcast_df = breaches.nowcast_breach_counts(spark, large, date(2023, 3, 31))
    latest_df = nowcast_df.filter(col("period_start") == month)
    reported_count, estimated_count = latest_df.agg(
        F.sum("breach_reported"), F.sum("breach_expected")
    ).first()
    assert reported_count < 0.6 * final_count
    assert estimated_count == pytest.approx(final_count, rel=0.1)


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_prediction_intervals_are_ordered_and_ransomware_never_exceeds_total(
    spark, request, dataset
):
    for row in breaches.forecast_breach_counts(
        spark, request.getfixturevalue(dataset)
    ).collect():
        assert 0 <= row.breach_low <= row.breach_forecast <= row.breach_high
        assert 0 <= row.ransomware_low <= row.ransomware_forecast <= row.ransomware_high
        assert row.ransomware_forecast <= row.breach_forecast
        assert row.ransomware_high <= row.breach_high
