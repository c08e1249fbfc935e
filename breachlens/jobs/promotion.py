"""Retrain the model after a refresh and promote it only if it outperforms the current one."""

import hashlib
import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from breachlens.jobs import marts, training
from breachlens.jobs.refresh import LandedInput, full_refresh
from breachlens.model import metrics
from breachlens.model.examples import Holdout, count_cells
from breachlens.model.features import MONTHLY_FEATURES
from breachlens.model.linear import LinearModel
from breachlens.scratch import materialize
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import TRAINING_MART, Table

log = logging.getLogger(__name__)

MODEL_COMPARISON = Table(
    "mart.model_comparison",
    {
        "model_name": "string",
        "train_rows": "bigint",
        "feature_count": "int",
        "compared_rows": "bigint",
        "compared_positives": "bigint",
        "log_loss": "double",
        "auc": "double",
        "in_service": "boolean",
    },
    key=("model_name",),
)


def retrain_and_promote(
    warehouse: Warehouse, landed: LandedInput, model_path: str, as_of: date
) -> DataFrame:
    """Refresh, retrain, and compare both models on the test rows that neither was trained on.

    The retrained model is saved under ``<model_path>/retrained``. If its AUC is higher, it is also
    promoted to the latest version at ``model_path``, which scoring loads; earlier versions are
    retained. Promotion is the last step, so an interrupted run leaves the current model active.

    Raises:
        FileNotFoundError: No model exists at ``model_path``.
    """
    saved = LinearModel.load(warehouse.spark, model_path)
    # Record the training ids before the refresh changes the split, so a rerun can reuse them.
    if not warehouse.exists(_training_ids_table(saved)):
        old_holdout = Holdout(marts.compute_training_set(warehouse, as_of))
        if (
            warehouse.replace(_training_ids_table(saved), old_holdout.train_examples)
            != saved.train_rows
        ):
            log.warning(
                "The saved model was trained on other rows than the stored tables give"
            )
    full_refresh(warehouse, landed, as_of)
    holdout = Holdout(warehouse.read(TRAINING_MART))
    retrained = training.train(holdout, f"{model_path}/retrained")

    unseen = holdout.test_examples.join(
        warehouse.read(_training_ids_table(saved)), "event_id", "anti"
    )
    cells = count_cells(unseen, MONTHLY_FEATURES)
    comparison = _evaluate_model("saved", saved, cells).union(
        _evaluate_model("retrained", retrained, cells)
    )
    comparison = materialize(comparison, "model-comparison")
    aucs = dict(comparison.select("model_name", "auc").collect())
    should_promote = aucs["saved"] is not None and aucs["retrained"] > aucs["saved"]
    in_service = col("model_name") == ("retrained" if should_promote else "saved")
    warehouse.replace(MODEL_COMPARISON, comparison.withColumn("in_service", in_service))
    if should_promote:
        warehouse.replace(_training_ids_table(retrained), holdout.train_examples)
        retrained.save(warehouse.spark, model_path)
    return warehouse.read(MODEL_COMPARISON)


def _training_ids_table(model: LinearModel) -> Table:
    """Return the table definition for the event ids that a model was trained on."""
    digest = hashlib.sha256(repr(model).encode()).hexdigest()[:16]
    return Table(f"training_ids.{digest}", {"event_id": "string"}, key=("event_id",))


def _evaluate_model(name: str, model: LinearModel, cells: DataFrame) -> DataFrame:
    metrics_df = metrics.compute_metrics(
        model.score(cells), log_loss=metrics.log_loss(model.log_odds())
    )
    return metrics_df.select(
        lit(name).alias("model_name"),
        lit(model.train_rows).alias("train_rows"),
        lit(len(model.weights)).alias("feature_count"),
        col("test_rows").alias("compared_rows"),
        col("positives").alias("compared_positives"),
        "log_loss",
        "auc",
    )
