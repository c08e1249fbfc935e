"""Tests for model queries against an exact reference solver fit on unaggregated SQL rows."""

from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from breachlens.queries import model, streams
from breachlens.queries.sql import render_sql
from tests.exact_model import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ReferenceLogisticRegression,
    auc,
    compute_log_losses,
)
from tests.support import assert_rows_equal, run_sql, to_sorted_tuples


@pytest.fixture(scope="module", params=["small", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def examples(folder) -> pd.DataFrame:
    pdf = (
        run_sql(folder, render_sql("split_examples"))
        .to_pandas()
        .sort_values("event_id")
    )
    return pdf.assign(
        p=ReferenceLogisticRegression(pdf[pdf.split_name == "train"]).predict(pdf)
    )


@pytest.fixture
def train(examples) -> pd.DataFrame:
    return examples[examples.split_name == "train"]


@pytest.fixture
def held_out(examples) -> pd.DataFrame:
    return examples[examples.split_name == "test"]


def assert_close(actual, expected) -> None:
    assert_rows_equal(actual, map(tuple, expected), tolerance=1e-3)


def test_training_summary(spark, folder, train, held_out):
    counts = (
        len(train),
        len(held_out),
        held_out.label.sum(),
        len(ReferenceLogisticRegression(train).weights) - 1,
    )
    accuracy = ((held_out.p >= 0.5) == held_out.label).mean()
    expected = (*counts, auc(held_out.label, held_out.p), accuracy)
    assert_close(model.train_high_impact(spark, folder), [expected])


def test_scores(spark, folder, examples):
    pdf = examples.assign(predicted=(examples.p >= 0.5).astype(int))
    expected = pdf[
        ["event_id", "split_name", "label", "p", "predicted"]
    ].values.tolist()
    assert_close(model.score_breaches(spark, folder), expected)


def test_coefficients(spark, folder, train):
    reference = ReferenceLogisticRegression(train)
    bool_to_str = {False: "false", True: "true"}
    terms = [
        (name, bool_to_str.get(value, value), sum(train[name] == value))
        for name, values in reference.values.items()
        for value in values
    ]
    terms += [(name, "", len(train)) for name in (*NUMERIC_FEATURES, "intercept")]
    actual = {
        row[:3]: row[3]
        for row in to_sorted_tuples(model.model_coefficients(spark, folder))
    }
    assert actual == approx(dict(zip(terms, reference.weights)), abs=1e-3)


def test_top_risk_events(spark, folder, examples):
    recent = examples.sort_values(
        ["event_date", "event_id"], ascending=[False, True]
    ).head(2000)
    top = recent.sort_values(["p", "event_id"], ascending=[False, True]).head(25)
    columns = [
        "event_id",
        "event_date",
        *CATEGORICAL_FEATURES,
        "target_high_impact",
        "p",
    ]
    expected = [
        (rank, *row) for rank, row in enumerate(top[columns].values.tolist(), start=1)
    ]
    assert_close(model.top_risk_events(spark, folder), expected)


def test_classification_report(spark, folder, held_out):
    predicted = held_out.p >= 0.5
    report = {
        row[0]: row[1:]
        for row in to_sorted_tuples(model.holdout_class_report(spark, folder))
    }
    for label in (0, 1):
        y_true = held_out.label == label
        y_pred = predicted == label
        tp = (y_true & y_pred).sum()
        precision = tp / max(y_pred.sum(), 1)
        recall = tp / y_true.sum()
        f1 = 2 * tp / (y_pred.sum() + y_true.sum())
        accuracy = (y_true == y_pred).mean()
        assert report[str(label)] == approx(
            (precision, recall, f1, y_true.sum(), accuracy)
        )


def test_threshold_curve(spark, folder, held_out):
    positives, negatives = (held_out.p[held_out.label == label] for label in (1, 0))
    expected = []
    for percent in range(101):
        tp, fp = ((scores >= percent / 100).sum() for scores in (positives, negatives))
        precision = tp / max(tp + fp, 1)
        rates = tp / len(positives), fp / len(negatives), precision
        expected.append((percent, len(positives), len(negatives), tp, fp, *rates))
    assert_close(model.holdout_threshold_curve(spark, folder), expected)


def test_quality_by_industry(spark, folder, held_out):
    expected = [
        (
            industry,
            len(group),
            group.label.sum(),
            group.p.mean(),
            ((group.p - group.label) ** 2).mean(),
        )
        + (auc(group.label, group.p),)
        for industry, group in held_out.groupby("industry")
    ]
    assert_close(model.model_quality_by_industry(spark, folder), expected)


def test_calibration(spark, folder, held_out):
    ranked = held_out.sort_values(["p", "event_id"])
    expected = [
        (decile, len(group), group.label.sum(), group.label.mean(), group.p.mean())
        for decile, group in ranked.groupby(
            np.arange(len(ranked)) * 10 // len(ranked) + 1
        )
    ]
    assert_close(model.model_calibration(spark, folder), expected)


def test_balanced_model(spark, folder, train, held_out):
    sample_weights = (
        len(train) / 2 / train.label.map(train.label.value_counts()).to_numpy()
    )
    scores = ReferenceLogisticRegression(train, weight=sample_weights).predict(held_out)
    expected = zip(
        held_out.event_id, held_out.label, scores, (scores >= 0.5).astype(int)
    )
    assert_close(model.balanced_high_impact(spark, folder), expected)


def test_ablation(spark, folder, train, held_out):
    variants = {
        "all": (CATEGORICAL_FEATURES, NUMERIC_FEATURES),
        "without_industry": (CATEGORICAL_FEATURES[1:], NUMERIC_FEATURES),
        "without_type": (CATEGORICAL_FEATURES[:1], NUMERIC_FEATURES),
        "without_pressure": (CATEGORICAL_FEATURES, ()),
        "pressure_only": ((), NUMERIC_FEATURES),
    }
    expected = []
    for name, features in variants.items():
        reference = ReferenceLogisticRegression(train, *features)
        labels_and_scores = held_out.label, reference.predict(held_out)
        expected.append(
            (
                name,
                len(reference.weights) - 1,
                compute_log_losses(*labels_and_scores).mean(),
                auc(*labels_and_scores),
            )
        )
    assert_close(model.feature_group_ablation(spark, folder), expected)


def test_cross_validation(spark, folder, train):
    digests = train.event_id.map(
        lambda event_id: md5(f"42:{event_id}".encode()).hexdigest()
    )
    shuffled = train.assign(digest=digests).sort_values("digest")
    folds = shuffled.groupby("label").cumcount() % 3

    def compute_mean_loss(exponent: int) -> float:
        fold_losses = []
        for fold, validation in shuffled.groupby(folds):
            reference = ReferenceLogisticRegression(
                shuffled[folds != fold], penalty=0.1**exponent
            )
            fold_losses.append(
                compute_log_losses(validation.label, reference.predict(validation))
            )
        return np.concatenate(fold_losses).mean()

    losses = {exponent: compute_mean_loss(exponent) for exponent in (-2, -1, 0, 1)}
    best_exponent = min(losses, key=losses.get)
    expected = [
        (exponent, len(train), loss, exponent == best_exponent)
        for exponent, loss in losses.items()
    ]
    assert_close(model.tune_regularization(spark, folder), expected)


def test_backtest(spark, folder):
    pdf = run_sql(folder, render_sql("point_in_time_training_set")).to_pandas()
    pdf["label"] = pdf.target_high_impact.astype(int)
    years = pdf.event_date.map(lambda event_date: event_date.year)
    numeric_features = ("kev_prior_30d", "kev_prior_90d", "avg_cvss_prior_30d")
    expected = []
    for year in (2022, 2023, 2024):
        train_pdf = pdf[years < year]
        test_pdf = pdf[years == year]
        scores = ReferenceLogisticRegression(
            train_pdf, numbers=numeric_features
        ).predict(test_pdf)
        counts = len(train_pdf), len(test_pdf), test_pdf.label.sum()
        expected.append((year, *counts, scores.mean(), auc(test_pdf.label, scores)))
    assert_close(model.backtest_high_impact(spark, folder), expected)


def test_streaming_scores(spark, folder, train):
    loads_sql = f"({render_sql('parse_breach_loads')})"
    pressure_sql = render_sql(
        "monthly_pressure", "kev_entries", "cve_enriched", "'2024-03-01'"
    )
    sql = f"FROM ({render_sql('dated_breaches', loads_sql)}) LEFT JOIN ({pressure_sql}) USING (period_start)"
    pdf = run_sql(folder, f"{sql} WHERE NOT rejected").to_pandas()
    pdf["p"] = ReferenceLogisticRegression(train).predict(
        pdf.fillna({"kev_added_30d": 0, "kev_added_90d": 0})
    )
    expected = pdf[
        ["load_id", "line_no", "event_id", "event_date", "p"]
    ].values.tolist()
    assert_close(streams.stream_score_breaches(spark, folder), expected)


def test_challenger_is_deterministic_with_auc_comparable_to_baseline(spark, medium):
    result = to_sorted_tuples(model.nonlinear_challenger(spark, medium))
    _, labels, baseline_scores, challenger_scores = zip(*result)
    assert 0 <= min(challenger_scores) and max(challenger_scores) <= 1
    assert auc(labels, challenger_scores) > auc(labels, baseline_scores) - 0.03
    assert_close(model.nonlinear_challenger(spark, medium), result)
