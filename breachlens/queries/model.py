"""Queries for training, scoring and evaluation of the high-impact model."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlens.jobs import promotion, training
from breachlens.jobs.refresh import LandedInput
from breachlens.model import experiments, features, metrics, ranking
from breachlens.model.examples import Holdout, with_label
from breachlens.model.linear import LinearModel
from breachlens.model.monitoring import compute_weekly_quality
from breachlens.model.registry import default_model_path
from breachlens.operators import splitting
from breachlens.plans.loads import get_accepted_rows
from breachlens.queries.defaults import AS_OF, REFRESHED_AS_OF
from breachlens.queries.views import Views
from breachlens.scratch import scratch_folder
from breachlens.sources.dataset import STORED_TABLES

log = logging.getLogger(__name__)


def stratified_split(
    spark: SparkSession,
    folder: str,
    test_share: float = splitting.TEST_FRACTION,
    seed: int = splitting.SEED,
) -> DataFrame:
    """Assign each staged breach to the training or test set, preserving class proportions."""
    examples = with_label(Views(spark, folder).staged_breaches(), "mega_breach")
    split = splitting.stratified_split(examples, "event_id", test_share, seed)
    return split.select("event_id", "label", "split_name")


def imputation_values(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each feature's imputation value from the training set."""
    return features.compute_fill_values(
        _build_holdout(spark, folder, as_of).train_cells
    )


def encode_features(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each breach's feature vector, using the encoding fitted on the training set."""
    holdout = _build_holdout(spark, folder, as_of)
    return features.describe_feature_vectors(holdout.examples, holdout.encoding)


def train_high_impact(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Train and save the model, and return its AUC and accuracy on the test set."""
    summary, classification_report = training.evaluate(
        *_train_model(spark, folder, as_of)
    )
    if log.isEnabledFor(logging.INFO):
        log.info("Class report: %s", classification_report.collect())
    return summary


def model_coefficients(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the model's log-odds coefficient for each category and pressure signal."""
    model, _ = _train_model(spark, folder, as_of)
    return model.coefficients(spark)


def score_breaches(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score every breach with the saved model, training one only if none is specified or saved."""
    views = Views(spark, folder)
    model = LinearModel.load(spark, views.model_path(model_path, as_of))
    scored = model.score(Holdout(views.training_set(as_of)).examples)
    return scored.select(
        "event_id", "split_name", "label", "p_high_impact", "predicted"
    )


def recent_events(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """List the risk report candidates: the 2,000 most recent breaches, with their features."""
    return ranking.get_recent_events(Views(spark, folder).training_set(as_of))


def top_risk_events(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score the 2,000 most recent breaches with the saved model and return the top 25 by risk."""
    views = Views(spark, folder)
    model = LinearModel.load(spark, views.model_path(model_path, as_of))
    return ranking.top_risk_events(model, views.training_set(as_of))


def monitor_saved_model(
    spark: SparkSession, folder: str, as_of: date = AS_OF, model_path: str | None = None
) -> DataFrame:
    """Compute the saved model's weekly performance on incoming breach loads."""
    views = Views(spark, folder)
    model = LinearModel.load(spark, views.model_path(model_path, as_of))
    reports = get_accepted_rows(views.read("breach_loads"))
    return compute_weekly_quality(
        model, reports, views.read("breach_events"), views.pressure(as_of)
    )


def retrain_and_promote(
    spark: SparkSession,
    folder: str,
    as_of: date = REFRESHED_AS_OF,
    model_path: str | None = None,
) -> DataFrame:
    """Refresh and retrain on copies of the tables and model, and return the promotion decision."""
    views = Views(spark, folder)
    warehouse = views.working_copy(*STORED_TABLES)
    model_copy_path = default_model_path(warehouse.root)
    LinearModel.load(spark, views.model_path(model_path, None)).save(
        spark, model_copy_path
    )
    return promotion.retrain_and_promote(
        warehouse, LandedInput.of(views), model_copy_path, as_of
    )


def holdout_class_report(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Report precision, recall and F1 per class on the test set."""
    model, holdout = _train_model(spark, folder, as_of)
    return metrics.classification_report(model.score(holdout.test_cells))


def holdout_threshold_curve(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the ROC and precision curves on the test set for choosing an alert threshold."""
    model, holdout = _train_model(spark, folder, as_of)
    return metrics.threshold_curve(model.score(holdout.test_cells))


def model_quality_by_industry(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Evaluate the model's ranking quality and calibration per industry on the test set."""
    model, holdout = _train_model(spark, folder, as_of)
    return metrics.compute_metrics_by_industry(model.score(holdout.test_cells))


def model_calibration(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare predicted and observed rates in each risk decile of the test set."""
    model, holdout = _train_model(spark, folder, as_of)
    return metrics.compute_calibration(model.score(holdout.test_examples))


def balanced_high_impact(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Train with balanced class weights to improve recall, and score the test set."""
    holdout = _build_holdout(spark, folder, as_of)
    model = training.train(
        holdout, scratch_folder(spark, "balanced-model"), balanced=True
    )
    scored = model.score(holdout.test_examples)
    return scored.select("event_id", "label", "p_high_impact", "predicted")


def nonlinear_challenger(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Score the test set with both the linear model and a random forest."""
    model, holdout = _train_model(spark, folder, as_of)
    challenger, _ = training.train_challenger(
        holdout, model, scratch_folder(spark, "challenger")
    )
    scored = challenger.score(holdout.test_examples)
    return scored.select("event_id", "label", "p_baseline", "p_challenger")


def tune_regularization(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Select the regularization strength by cross-validation, then refit and save the model."""
    return training.tune(
        _build_holdout(spark, folder, as_of), scratch_folder(spark, "tuned-model")
    )


def feature_group_ablation(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure the contribution of the industry, breach type and pressure features by ablation."""
    return experiments.run_ablation(_build_holdout(spark, folder, as_of))


def backtest_high_impact(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a yearly walk-forward backtest, using point-in-time features to avoid leakage."""
    return experiments.backtest(
        Views(spark, folder).point_in_time_training_set(), as_of
    )


def _build_holdout(spark: SparkSession, folder: str, as_of: date) -> Holdout:
    return Holdout(Views(spark, folder).training_set(as_of))


def _train_model(
    spark: SparkSession, folder: str, as_of: date
) -> tuple[LinearModel, Holdout]:
    holdout = _build_holdout(spark, folder, as_of)
    return training.train(holdout, scratch_folder(spark, "model")), holdout
