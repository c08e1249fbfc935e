"""Test reports served from materialized marts, saved model workflows and settings overrides."""

from datetime import date

import pandas as pd
import pytest

from breachlens.jobs import marts, promotion, training
from breachlens.jobs.refresh import LandedInput
from breachlens.model import linear
from breachlens.model.examples import Holdout
from breachlens.model.linear import LinearModel
from breachlens.model.registry import default_model_path
from breachlens.queries.defaults import AS_OF, REFRESHED_AS_OF
from breachlens.queries.index import QUERIES
from breachlens.queries.sql import render_sql
from breachlens.queries.views import Views
from breachlens.settings import Settings
from breachlens.sources.dataset import STORED_TABLES
from tests.exact_model import ReferenceLogisticRegression, auc, compute_log_losses
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    run_sql,
    fail_on_publish,
    to_sorted_tuples,
    write_dataset,
)

DASHBOARD_QUERIES = [
    "industry_trends",
    "ransomware_leaders",
    "ransomware_trend",
    "kev_pressure_trend",
]
SCORING_QUERIES = [
    "score_breaches",
    "top_risk_events",
    "stream_score_breaches",
    "monitor_saved_model",
]


def table(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


@pytest.fixture(scope="module")
def examples(small) -> pd.DataFrame:
    return table(small, render_sql("split_examples"))


@pytest.fixture(scope="module")
def exact(examples) -> ReferenceLogisticRegression:
    return ReferenceLogisticRegression(examples[examples.split_name == "train"])


@pytest.fixture(scope="module")
def served(spark, small) -> str:
    warehouse = Views(spark, small).working_copy(*STORED_TABLES)
    marts.build_marts(warehouse, AS_OF)
    holdout = Holdout(marts.compute_training_set(warehouse, AS_OF))
    training.train(holdout, default_model_path(warehouse.root))
    return warehouse.root


@pytest.fixture
def no_fitting(served, monkeypatch):
    monkeypatch.delattr(linear, "solve")


@pytest.mark.parametrize(
    "name", [*DASHBOARD_QUERIES, "top_risk_events", "executive_briefing"]
)
def test_warehouse_queries_read_only_marts(
    spark, small, served, no_fitting, monkeypatch, name
):
    monkeypatch.setattr(Views, "read", None)
    result = QUERIES[name](spark, served)
    assert result.inputFiles() and all("/mart/" in file for file in result.inputFiles())
    if name in DASHBOARD_QUERIES:
        assert_rows_equal(result, run_sql(small, render_sql(name)))


def test_trend_is_recomputed_for_different_as_of_month(spark, served):
    trend_df = QUERIES["kev_pressure_trend"](spark, served, date(2023, 6, 30))
    assert to_sorted_tuples(trend_df)[-1][0] == date(2023, 6, 1)


@pytest.mark.parametrize("name", SCORING_QUERIES)
def test_explicit_model_path_skips_training_and_must_exist(
    spark, small, served, no_fitting, name
):
    assert not QUERIES[name](
        spark, small, model_path=default_model_path(served)
    ).isEmpty()
    with pytest.raises(FileNotFoundError, match="No saved model"):
        QUERIES[name](spark, small, model_path=f"{served}/absent")


def test_executive_briefing_matches_reference(spark, small, examples, exact):
    def split_trailing_years(pdf: pd.DataFrame, date_col: str) -> list[pd.DataFrame]:
        date_ranges = (
            (date(year - 1, 4, 1), date(year, 3, 31)) for year in (2024, 2023)
        )
        return [pdf[pdf[date_col].between(*date_range)] for date_range in date_ranges]

    pressure_pdf = table(small, render_sql("kev_pressure"))
    kev_additions = [
        year.kev_added_count.sum()
        for year in split_trailing_years(pressure_pdf, "period_start")
    ]
    expected = []
    for industry, industry_pdf in examples.assign(
        p=exact.predict(examples), one=1
    ).groupby("industry"):
        years = split_trailing_years(industry_pdf, "event_date")
        counts = [
            year[name].sum()
            for name in ("one", "ransomware_flag", "label")
            for year in years
        ]
        if any(counts):
            expected.append((industry, *counts, years[0].p.sum(), *kev_additions))
    assert_rows_equal(
        QUERIES["executive_briefing"](spark, small), expected, tolerance=1e-5
    )


def test_weekly_monitoring_metrics_match_reference(spark, small, served, exact):
    reports = table(
        small,
        f"""FROM ({render_sql("typed_loads")}) ANTI JOIN breach_events USING (event_id)
        WHERE NOT rejected ORDER BY load_id, line_no""",
    ).fillna({"industry": "unknown", "breach_type": "unknown"})
    model_path = default_model_path(served)
    scores = QUERIES["stream_score_breaches"](
        spark, small, model_path=model_path
    ).toPandas()
    scored_reports = reports.merge(scores[["load_id", "line_no", "p_high_impact"]])
    is_mega = reports.groupby("event_id").records_affected.last() >= 10**6
    first_reports = scored_reports.drop_duplicates("event_id").join(
        is_mega.rename("label"), "event_id"
    )
    is_known_industry = first_reports.industry.isin(exact.values["industry"])
    first_reports["unseen"] = ~(
        is_known_industry & first_reports.breach_type.isin(exact.values["breach_type"])
    )
    week_starts = (
        first_reports.loaded_at
        - pd.to_timedelta(first_reports.loaded_at.dt.weekday, "D")
    ).dt.date
    expected = []
    for week_start, week in first_reports.groupby(week_starts):
        p = week.p_high_impact
        initial_mega_count = (week.records_affected >= 10**6).sum()
        counts = len(week), week.unseen.sum(), initial_mega_count, week.label.sum()
        brier_score = ((p - week.label) ** 2).mean()
        expected.append(
            (week_start, *counts, p.mean(), brier_score, auc(week.label, p))
        )
    assert_rows_equal(
        QUERIES["monitor_saved_model"](spark, small, model_path=model_path), expected
    )


def test_model_comparison_excludes_training_rows_of_both_models(
    spark, small, examples, exact
):
    refreshed_df = spark.createDataFrame(run_sql(small, render_sql("full_refresh")))
    pdf = Holdout(refreshed_df).examples.toPandas()
    old_train = examples[examples.split_name == "train"]
    new_train = pdf[pdf.split_name == "train"]
    holdout = pdf[(pdf.split_name == "test") & ~pdf.event_id.isin(old_train.event_id)]
    expected = []
    for name, model, train in (
        ("saved", exact, old_train),
        ("retrained", ReferenceLogisticRegression(new_train), new_train),
    ):
        labels_and_scores = holdout.label, model.predict(holdout)
        counts = len(train), len(model.weights) - 1, len(holdout), holdout.label.sum()
        expected.append(
            (
                name,
                *counts,
                compute_log_losses(*labels_and_scores).mean(),
                auc(*labels_and_scores),
            )
        )
    best_row = max(expected, key=lambda row: row[-1])
    comparison_df = QUERIES["retrain_and_promote"](spark, small)
    assert_rows_equal(
        comparison_df, [(*row, row is best_row) for row in expected], tolerance=1e-4
    )


def test_better_model_is_promoted_once_after_comparison_is_published(
    spark, small, served, tmp_path
):
    views = Views(spark, small)
    path = str(tmp_path / "model")
    warehouse = views.working_copy(*STORED_TABLES)
    landed_input = LandedInput.of(views)
    model = LinearModel.load(spark, default_model_path(served))
    inverted_model = LinearModel(
        model.encoding, [-w for w in model.weights], 0.0, model.train_rows
    )
    inverted_model.save(spark, path)

    def run_promotion() -> str:
        comparison_df = promotion.retrain_and_promote(
            warehouse, landed_input, path, REFRESHED_AS_OF
        )
        return comparison_df.where("in_service").first().model_name

    with pytest.raises(Stopped), fail_on_publish(promotion.MODEL_COMPARISON):
        run_promotion()
    assert LinearModel.load(spark, path) == inverted_model
    assert run_promotion() == "retrained"
    assert LinearModel.load(spark, path) == LinearModel.load(spark, f"{path}/retrained")
    assert run_promotion() == "saved"
    assert len(list(tmp_path.glob("model/_versions/*.json"))) == 2


@pytest.fixture
def dotted(tmp_path) -> str:
    """Write a KEV entry flagged ``Known``, an existing breach and a load with a dd.MM.yyyy date."""
    metadata = {"ingested_at": at("2024-03-01")}
    kev_entry = {
        "cve_id": "CVE-A",
        "vendor_project": "Acme",
        "date_added": date(2024, 1, 20),
    }
    breach = {"event_id": "a", "event_date": date(2024, 1, 5), "records_affected": 10}
    load = {"load_id": 1, "loaded_at": at("2024-04-01"), "event_date": "05.01.2024"}
    return write_dataset(
        tmp_path,
        kev_entries=[kev_entry | metadata | {"known_ransomware_campaign_use": "Known"}],
        breach_events=[breach | metadata],
        breach_loads=[load | {"line_no": 1, "event_id": "b", "records_affected": "30"}],
    )


def test_custom_ransomware_words_apply_to_staging_and_reports(spark, dotted):
    for settings, count in ((Settings(), 0), (Settings(ransomware_words=["Known"]), 1)):
        staged_df = QUERIES["stage_kev"](spark, dotted, settings)
        assert staged_df.where("known_ransomware_campaign_use").count() == count
        assert (
            QUERIES["vendor_exposure"](spark, dotted, settings).first().ransomware_count
            == count
        )


def test_settings_preview_reports_column_level_diffs(spark, dotted):
    diffs = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(QUERIES["preview_settings_change"](spark, dotted))
    }
    assert len(diffs) == 32
    assert diffs["staging.kev_cves", "known_ransomware_campaign_use"] == (0, 0, 1, 0, 1)
    assert diffs["staging.kev_cves", "due_date"] == (0, 0, 0, None, None)
    assert diffs["staging.breach_events", "records_affected"] == (1, 0, 0, 10, 40)
    assert diffs["mart.industry_time_metrics", "median_records"] == (0, 0, 1, 10, 20)
    assert diffs["mart.kev_pressure", "kev_added_30d"] == (0, 0, 2, 1, 1)
    assert diffs["mart.kev_pressure", "avg_cvss_recent"] == (0, 0, 0, 0, 0)
    assert diffs["mart.model_training_set", "kev_added_90d"] == (1, 0, 1, 1, 0)


def test_settings_preview_reports_no_changes_for_defaults(spark, dotted):
    preview_df = QUERIES["preview_settings_change"](spark, dotted, settings=Settings())
    assert {row[2:5] for row in to_sorted_tuples(preview_df)} == {(0, 0, 0)}
