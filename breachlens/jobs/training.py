"""Train, evaluate and save the high-impact breach models."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from breachlens.model import experiments, metrics
from breachlens.model.challenger import Challenger
from breachlens.model.examples import Holdout, require_both_classes
from breachlens.model.features import Encoding
from breachlens.model.linear import LinearModel, fit

log = logging.getLogger(__name__)


def train(
    holdout: Holdout, model_path: str, penalty: float = 1.0, balanced: bool = False
) -> LinearModel:
    """Fit the model on the training set, save it, and return the reloaded model.

    Raises:
        ValueError: The dataset is empty, or either class has fewer than two examples.
    """
    spark = holdout.examples.sparkSession
    require_both_classes(holdout.cells, 2, "Training")
    fit(holdout.train_cells, holdout.encoding, penalty, balanced).save(
        spark, model_path
    )
    log.info("Saved the model to %s", model_path)
    return LinearModel.load(spark, model_path)


def evaluate(model: LinearModel, holdout: Holdout) -> tuple[DataFrame, DataFrame]:
    """Return a one-row summary with test AUC and accuracy, and the classification report."""
    scored = model.score(holdout.test_cells)
    summary = metrics.compute_metrics(
        scored, accuracy=col("predicted") == col("label")
    ).select(
        lit(model.train_rows).cast("bigint").alias("train_rows"),
        "test_rows",
        col("positives").alias("test_positives"),
        lit(len(model.weights)).alias("feature_count"),
        "auc",
        "accuracy",
    )
    return summary, metrics.classification_report(scored)


def tune(holdout: Holdout, model_path: str) -> DataFrame:
    """Select the penalty by cross-validation, refit and save the model, and return the losses."""
    cells = experiments.assign_folds(holdout)
    cv_results = experiments.cross_validate(cells)
    best = min(cv_results, key=lambda result: (result.mean_log_loss, result.c_exponent))
    best_model = fit(
        cells, Encoding.learn(cells), experiments.penalty_for(best.c_exponent)
    )
    best_model.save(cells.sparkSession, model_path)
    log.info("Saved the model to %s after choosing %s", model_path, best)
    rows = [result._asdict() | {"chosen": result is best} for result in cv_results]
    losses = cells.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    return losses.withColumn("c_exponent", col("c_exponent").cast("int"))


def train_challenger(
    holdout: Holdout, baseline: LinearModel, model_path: str
) -> tuple[Challenger, dict[str, float | None]]:
    """Fit, save and return the forest, with test AUCs for ``p_baseline`` and ``p_challenger``."""
    challenger = Challenger.fit(holdout.train_cells, baseline, holdout.seed)
    challenger.save(holdout.examples.sparkSession, model_path)
    scored = challenger.score(holdout.test_cells).unpivot(
        ["label", "row_count"], ["p_baseline", "p_challenger"], "model", "p_high_impact"
    )
    aucs = dict(
        metrics.compute_metrics(scored, ["model"]).select("model", "auc").collect()
    )
    log.info("Saved the challenger to %s; holdout AUC: %s", model_path, aucs)
    return challenger, aucs
