"""Tests for encoding, fitting, persistence and metrics on small, hand-checkable datasets."""

import itertools
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from breachlens.jobs import training
from breachlens.model import experiments, metrics, solver
from breachlens.model.challenger import Challenger
from breachlens.model.examples import Holdout
from breachlens.model.features import Encoding, Features, compute_fill_values
from breachlens.model.linear import LinearModel, fit
from breachlens.queries.views import Views
from breachlens.tables import TRAINING_MART
from tests.exact_model import ReferenceLogisticRegression
from tests.support import assert_rows_equal, create_df, to_sorted_tuples

FEATURES = Features(("kind",), ("size", "gap"))
TRAINING_SCHEMA = {
    "kind": "string",
    "size": "int",
    "gap": "double",
    "label": "int",
    "row_count": "bigint",
}
PREDICTION_SCHEMA = {
    "p_high_impact": "double",
    "label": "int",
    "predicted": "int",
    "row_count": "bigint",
}


@pytest.fixture
def cells(spark):
    values = [("b", 1, 0), ("a", 2, 1), ("c", 3, 0), (None, 10, 1), (None, None, 0)]
    return create_df(
        spark,
        TRAINING_SCHEMA,
        [(kind, size, None, label, 1) for kind, size, label in values],
    )


def training_set(spark, labels):
    event_date = date(2024, 1, 1)
    rows = [
        (f"e{n}", event_date, "retail", "Theft", False, 0, 0, None, y)
        for n, y in enumerate(labels)
    ]
    return create_df(spark, TRAINING_MART.columns, rows)


def test_fill_values(cells):
    expected = [("kind", "a", None, 2), ("size", None, 2.5, 1), ("gap", None, 0.0, 5)]
    assert_rows_equal(compute_fill_values(cells, FEATURES), expected)


def test_one_hot_encoding_ignores_unseen_categories(spark, cells):
    df = create_df(
        spark, TRAINING_SCHEMA, [("b", 7, 0.5), ("z", None, None), (None, 1, None)]
    )
    vectors = (
        Encoding.learn(cells, FEATURES)
        .assemble(df)
        .select("kind", "features")
        .collect()
    )
    assert {kind: list(vector.toArray()) for kind, vector in vectors} == {
        "b": [0, 1, 0, 7, 0.5],
        "z": [0, 0, 0, 2.5, 0],
        None: [1, 0, 0, 1, 0],
    }


def test_scores_equal_sigmoid_of_log_odds(spark, cells):
    model = fit(cells, Encoding.learn(cells, FEATURES))
    df = create_df(
        spark, TRAINING_SCHEMA, [("b", 7, 0.5), ("z", None, None), (None, 1, None)]
    )
    for row in model.score(model.encoding.assemble(df)).collect():
        log_odds = row.features.dot(model.weights) + model.intercept
        assert row.p_high_impact == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_probability_of_one_half_predicts_high_impact(cells):
    zero_model = LinearModel(Encoding.learn(cells, FEATURES), [0.0] * 5, 0.0, 5)
    assert_rows_equal(
        zero_model.score(cells).select("p_high_impact", "predicted").distinct(),
        [(0.5, 1)],
    )


def test_weights_match_reference_at_trillion_row_scale(spark):
    rng = np.random.default_rng(8)

    def draw_row_count(industry: int, breach_type: int, label: int) -> int:
        return int(
            10**11
            / (industry + 1) ** 2
            * rng.uniform(1, 2 + breach_type)
            / (1 + 9 * label)
        )

    rows = [
        (f"i{i}", f"t{t}", t < 2, x, label, draw_row_count(i, t, label))
        for i, t, x, label in itertools.product(range(5), range(6), range(3), (0, 1))
    ]
    schema = {"i": "string", "t": "string", "f": "boolean", "x": "int"}
    schema |= {"label": "int", "row_count": "bigint"}
    train_df = create_df(spark, schema, rows)
    train_pdf = pd.DataFrame(rows, columns=list(schema))
    model = fit(train_df, Encoding.learn(train_df, Features(("i", "t", "f"), ("x",))))
    # Scaling row counts down by 1e6 gives the same optimum and lets Newton's method converge.
    reference = ReferenceLogisticRegression(
        train_pdf, "itf", "x", weight=train_pdf.row_count.to_numpy() / 1e6
    )
    assert [*model.weights, model.intercept] == pytest.approx(
        reference.weights, abs=1e-3
    )


@pytest.mark.parametrize(("industries", "penalty"), [(5, 1.0), (5, 0.01), (600, 1.0)])
def test_rare_category_weight_is_accurate_at_trillion_row_scale(
    spark, industries, penalty
):
    rng = np.random.default_rng(3)
    group_size = 3 * 10**12 // (4 * industries)
    industry_effects = rng.normal(-2, 0.5, industries)
    type_effects = np.array([-0.5, 0.5])
    rows = [("rare", "t0", False, 0, 1, 22), ("rare", "t0", False, 0, 0, 18)]
    for i, t, x in itertools.product(range(industries), range(2), (0, 10**9)):
        positives = round(
            group_size
            / (1 + np.exp(-industry_effects[i] - type_effects[t] - x / 10**10))
        )
        label_counts = enumerate((group_size - positives, positives))
        rows += [
            (f"i{i}", f"t{t}", t > 0, x, label, count) for label, count in label_counts
        ]
    schema = {"i": "string", "t": "string", "f": "boolean", "x": "int"}
    train_df = create_df(spark, schema | {"label": "int", "row_count": "bigint"}, rows)
    model = fit(
        train_df, Encoding.learn(train_df, Features(("i", "t", "f"), ("x",))), penalty
    )
    # The large groups determine the differences between their effects. Regularization shrinks
    # the rare category's effect toward the mean of all industry effects.
    grid = np.linspace(-4, 2, 600_001)
    probabilities = 1 / (1 + np.exp(-grid - type_effects[0]))
    shrinkage = penalty * industries / (industries + 1)
    expected = probabilities[
        np.abs(
            40 * probabilities - 22 + shrinkage * (grid - industry_effects.mean())
        ).argmin()
    ]
    assert model.score(train_df).first().p_high_impact == pytest.approx(
        expected, abs=1e-5
    )
    assert sum(model.weights[: industries + 1]) == pytest.approx(0, abs=1e-3)


def test_fit_raises_when_solver_does_not_converge(cells, monkeypatch):
    monkeypatch.setattr(solver, "MAX_STEPS", 1)
    with pytest.raises(ValueError, match="did not converge"):
        fit(cells, Encoding.learn(cells, FEATURES))


def test_encoding_supports_high_cardinality_features(spark):
    train_df = spark.range(100_001).selectExpr("string(id) AS kind", "1 AS row_count")
    assert Encoding.learn(train_df, Features(("kind",), ())).size == 100_001


def test_load_returns_latest_saved_model_unchanged(spark, cells, tmp_path):
    encoding = Encoding.learn(cells.replace("b", 'it\'s "é" \\ ${x}'), FEATURES)
    for intercept in (0.1, 1 / 3):
        model = LinearModel(encoding, [0.1, -0.2, 1e-300, 4.0, 5.0], intercept, 5)
        model.save(spark, str(tmp_path))
        assert LinearModel.load(spark, str(tmp_path)) == model
    with pytest.raises(ValueError, match="not a random forest"):
        Challenger.load(spark, str(tmp_path))


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Train one first"):
        LinearModel.load(spark, str(tmp_path / "nothing"))


@pytest.mark.parametrize(
    ("labels", "message"),
    [
        ([], "is empty"),
        ([False] * 9, "at least 2"),
        ([True] + [False] * 9, "at least 2"),
    ],
)
def test_training_raises_on_insufficient_rows(spark, tmp_path, labels, message):
    with pytest.raises(ValueError, match=message):
        training.train(Holdout(training_set(spark, labels)), str(tmp_path))


def test_training_works_with_two_rows_per_class_and_constant_features(spark, tmp_path):
    holdout = Holdout(training_set(spark, [True, True, False, False]))
    summary_df, _ = training.evaluate(training.train(holdout, str(tmp_path)), holdout)
    assert_rows_equal(summary_df, [(3, 1, 0, 6, None, 0.0)])


def test_tuning_requires_both_classes_in_each_fold(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 3"):
        training.tune(
            Holdout(training_set(spark, [True] * 3 + [False] * 9)), str(tmp_path)
        )


def test_tuning_saves_model_with_best_penalty(spark, awkward, tmp_path):
    holdout = Holdout(Views(spark, awkward).training_set(date(2024, 3, 15)))
    best_exponent = (
        training.tune(holdout, str(tmp_path)).where("chosen").first().c_exponent
    )
    refitted_model = fit(
        holdout.train_cells, holdout.encoding, penalty=10.0**-best_exponent
    )
    saved_model = LinearModel.load(spark, str(tmp_path))
    assert saved_model.weights == pytest.approx(refitted_model.weights, abs=1e-5)


def test_backtest_returns_null_metrics_for_years_without_both_classes(spark, awkward):
    df = Views(spark, awkward).point_in_time_training_set()
    filtered_df = df.where("NOT target_high_impact OR year(event_date) = 2023")
    result_df = experiments.backtest(filtered_df, date(2025, 1, 1))
    assert [row[2] > 0 for row in to_sorted_tuples(result_df)] == [True, True, False]
    assert_rows_equal(result_df.select("mean_probability", "auc"), [(None, None)] * 3)


def test_metrics_match_hand_computed_values(spark):
    pairs = [(0.9, 1), (0.6, 0), (0.5, 1), (0.5, 0), (0.4, 1), (0.2, 0), (0.1, 0)]
    scored_df = create_df(
        spark, PREDICTION_SCHEMA, [(p, label, int(p >= 0.5), 1) for p, label in pairs]
    )
    assert_rows_equal(metrics.compute_metrics(scored_df), [(7, 3, 8.5 / 12)])
    assert_rows_equal(
        metrics.classification_report(scored_df),
        [
            ("0", 2 / 3, 1 / 2, 4 / 7, 4, 4 / 7),
            ("1", 1 / 2, 2 / 3, 4 / 7, 3, 4 / 7),
            ("macro", 7 / 12, 7 / 12, 4 / 7, 7, 4 / 7),
            ("weighted", 25 / 42, 4 / 7, 4 / 7, 7, 4 / 7),
        ],
    )


def test_score_equal_to_threshold_is_predicted_positive(spark):
    scored_df = create_df(
        spark, PREDICTION_SCHEMA, [(percent / 100, 1, 0, 1) for percent in range(101)]
    )
    curve_df = metrics.threshold_curve(scored_df).select(
        "threshold_pct", "true_positives"
    )
    assert_rows_equal(curve_df, [(percent, 101 - percent) for percent in range(101)])


def test_challenger_learns_interaction_and_scores_identically_after_reload(
    spark, tmp_path
):
    rates = {("a", 0): 10, ("a", 1): 80, ("b", 0): 90, ("b", 1): 30}
    rows = [(*key, None, 1, rate) for key, rate in rates.items()]
    rows += [(*key, None, 0, 100 - rate) for key, rate in rates.items()]
    train_df = create_df(spark, TRAINING_SCHEMA, rows)
    baseline = fit(train_df, Encoding.learn(train_df, FEATURES).without("gap"))
    challenger = Challenger.fit(train_df, baseline)
    challenger.save(spark, str(tmp_path))
    scored_df = Challenger.load(spark, str(tmp_path)).score(train_df)
    assert_rows_equal(scored_df, challenger.score(train_df))
    baseline_auc, challenger_auc = (
        metrics.compute_metrics(scored_df.withColumn("p_high_impact", col(score_col)))
        .first()
        .auc
        for score_col in ("p_baseline", "p_challenger")
    )
    assert challenger_auc > baseline_auc + 0.2
