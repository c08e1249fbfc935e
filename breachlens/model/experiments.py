"""Model experiments: backtesting, cross-validation of the L2 penalty, and feature ablation.

Each experiment aggregates breaches into cells once, then fits its models on them concurrently.
"""

import functools
import itertools
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from breachlens.model.examples import (
    Holdout,
    count_cells,
    with_label,
    require_both_classes,
    count_classes,
)
from breachlens.model.features import MONTHLY_FEATURES, POINT_IN_TIME_FEATURES, Encoding
from breachlens.model.linear import Trainer, fit, logistic
from breachlens.model.metrics import log_loss, compute_metrics
from breachlens.operators.splitting import assign_stratified_folds
from breachlens.session import run_concurrently

BACKTEST_YEARS = 3
FOLDS = 3
# Base-10 exponents of C, the inverse regularization strength.
C_EXPONENTS = (-2, -1, 0, 1)
# Features dropped in each ablation variant.
ABLATIONS = {
    "all": (),
    "without_industry": ("industry",),
    "without_type": ("breach_type", "ransomware_flag"),
    "without_pressure": MONTHLY_FEATURES.numeric,
    "pressure_only": MONTHLY_FEATURES.categorical,
}


class ValidationResult(NamedTuple):
    """The cross-validation result for one regularization strength."""

    c_exponent: int
    validated_rows: int
    mean_log_loss: float


def backtest(
    point_in_time_df: DataFrame, as_of: date, years: int = BACKTEST_YEARS
) -> DataFrame:
    """For each recent year, train on all earlier breaches and evaluate on that year.

    ``mean_probability`` and ``auc`` are null unless the train and test sets each have both classes.
    """
    year = col("test_year")
    test_years = range(as_of.year - years + 1, as_of.year + 1)
    examples = with_label(point_in_time_df).withColumn(
        "test_year", F.year("event_date")
    )
    cells = count_cells(examples, POINT_IN_TIME_FEATURES, "test_year")

    def evaluate_year(test_year: int) -> DataFrame:
        train = cells.filter(year < test_year)
        test = cells.filter(year == test_year)
        train_counts = count_classes(train)
        can_fit = train_counts.smaller_class > 0
        probability = lit(None).cast("double")
        if can_fit:
            probability = fit(
                train, Encoding.learn(train, POINT_IN_TIME_FEATURES)
            ).probability()
        scored = test.withColumn("p_high_impact", probability)
        is_defined = lit(can_fit) & isnotnull("auc")
        return compute_metrics(scored, mean_probability=col("p_high_impact")).select(
            lit(test_year).alias("test_year"),
            lit(train_counts.rows).cast("bigint").alias("train_rows"),
            "test_rows",
            col("positives").alias("test_positives"),
            *(
                when(is_defined, col(name)).alias(name)
                for name in ("mean_probability", "auc")
            ),
        )

    actions = (functools.partial(evaluate_year, test_year) for test_year in test_years)
    return functools.reduce(
        DataFrame.union, run_concurrently(cells.sparkSession, actions)
    )


def assign_folds(holdout: Holdout, num_folds: int = FOLDS) -> DataFrame:
    """Assign each training row a stratified ``fold`` and aggregate the rows into cells.

    Raises:
        ValueError: A class has fewer training rows than there are folds.
    """
    examples = assign_stratified_folds(
        holdout.train_examples, "event_id", num_folds, holdout.seed
    )
    cells = count_cells(examples, MONTHLY_FEATURES, "fold")
    require_both_classes(cells, num_folds, "Cross-validation")
    return cells


def cross_validate(
    cells: DataFrame, c_exponents: Sequence[int] = C_EXPONENTS, num_folds: int = FOLDS
) -> list[ValidationResult]:
    """Compute the out-of-fold log loss for each penalty, using cells from ``assign_folds``.

    Each fold is scored with categories, fill values and weights fitted on the other folds only.
    """
    spark = cells.sparkSession
    weight = col("row_count")

    def build_trainer(validation_fold: int) -> Trainer:
        train_cells = cells.filter(col("fold") != validation_fold)
        return Trainer(train_cells, Encoding.learn(train_cells))

    trainers = run_concurrently(
        spark, (functools.partial(build_trainer, k) for k in range(num_folds))
    )

    def evaluate_fold(exponent: int, fold: int) -> tuple[int, float]:
        model = trainers[fold].fit(penalty_for(exponent))
        val_cells = cells.filter(col("fold") == fold)
        return val_cells.agg(
            F.sum(weight), F.sum(log_loss(model.log_odds()) * weight)
        ).first()

    trials = list(itertools.product(c_exponents, range(num_folds)))
    actions = (functools.partial(evaluate_fold, *trial) for trial in trials)
    trial_results = dict(zip(trials, run_concurrently(spark, actions)))
    results = []
    for exponent in c_exponents:
        row_counts, losses = zip(
            *(trial_results[exponent, fold] for fold in range(num_folds))
        )
        results.append(
            ValidationResult(exponent, sum(row_counts), sum(losses) / sum(row_counts))
        )
    return results


def penalty_for(c_exponent: int) -> float:
    """Convert a C exponent from ``cross_validate`` to the L2 penalty used by ``fit``."""
    return 10.0**-c_exponent


def run_ablation(
    holdout: Holdout, variants: Mapping[str, Sequence[str]] = ABLATIONS
) -> DataFrame:
    """Compute the test log loss and AUC of models that each drop one feature group."""
    require_both_classes(holdout.cells, 2, "Training")
    actions = [
        functools.partial(
            fit, holdout.train_cells, holdout.encoding.without(*dropped_features)
        )
        for dropped_features in variants.values()
    ]
    models = run_concurrently(holdout.cells.sparkSession, actions)
    variant_structs = (
        struct(
            lit(name).alias("variant_name"),
            lit(model.encoding.size).alias("feature_count"),
            model.log_odds().alias("log_odds"),
        )
        for name, model in zip(variants, models)
    )
    scored = holdout.test_cells.select(
        "label", "row_count", inline(array(*variant_structs))
    )
    log_odds = col("log_odds")
    group_cols = ["variant_name", "feature_count"]
    metrics = compute_metrics(
        scored.withColumn("p_high_impact", logistic(log_odds)),
        group_cols,
        log_loss=log_loss(log_odds),
    )
    return metrics.select(*group_cols, "log_loss", "auc")
