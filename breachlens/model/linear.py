"""Logistic regression, trained on aggregated cells and scored with native Spark expressions."""

import dataclasses
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, when

from breachlens.functions.numbers import null_to_zero
from breachlens.model.examples import count_classes
from breachlens.model.features import Encoding
from breachlens.model.registry import load_model_metadata, save_model_metadata
from breachlens.model.solver import solve
from breachlens.scratch import materialize

# Probabilities at or above this threshold are classified as high impact.
THRESHOLD = 0.5

_MODEL_TYPE = "logistic regression"


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic regression model, including its imputation and feature encoding.

    Attributes:
        encoding: Converts a breach into a feature vector.
        weights: The coefficient of each vector slot, in log odds per unit.
        intercept: The log odds of an all-zero vector.
        train_rows: The number of training rows.
    """

    encoding: Encoding
    weights: list[float]
    intercept: float
    train_rows: int

    def contribution(self, feature: str) -> Column:
        """Return a feature's contribution to the log odds, or 0 for an unseen category."""
        terms = zip(self.encoding.terms, self.weights)
        weights = {
            category: weight for (name, category), weight in terms if name == feature
        }
        if feature in self.encoding.categories:
            return null_to_zero(self.encoding.translated(feature, weights))
        return self.encoding.filled(feature) * weights[""]

    def log_odds(self) -> Column:
        """Sum the intercept and feature contributions without building the feature vector."""
        return sum(
            map(self.contribution, self.encoding.features.names), lit(self.intercept)
        )

    def probability(self) -> Column:
        """Return the predicted probability of a high-impact breach."""
        return logistic(self.log_odds())

    def score(self, df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``p_high_impact`` and the 0/1 column ``predicted`` to breaches or cells."""
        scored = df.withColumn("p_high_impact", self.probability())
        return scored.withColumn(
            "predicted", (col("p_high_impact") >= threshold).cast("int")
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each term's coefficient and the number of training rows supporting it."""
        terms = zip(
            [*self.encoding.terms, ("intercept", "")], [*self.weights, self.intercept]
        )
        category_counts = self.encoding.categories
        rows = [
            {
                "feature": feature,
                "category": category,
                "train_rows": category_counts.get(feature, {}).get(
                    category, self.train_rows
                ),
                "coefficient": weight,
            }
            for (feature, category), weight in terms
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version under ``path``."""
        save_model_metadata(spark, path, _MODEL_TYPE, dataclasses.asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the latest version under ``path``, or raise ``FileNotFoundError``."""
        return cls.from_dict(load_model_metadata(spark, path, _MODEL_TYPE))

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> "LinearModel":
        """Deserialize a model from the output of ``dataclasses.asdict``."""
        return cls(**{**fields, "encoding": Encoding(**fields["encoding"])})


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


class Trainer:
    """Encodes cells into a design matrix once for reuse across fits.

    The cells must contain both classes. With ``balanced``, both classes get the same total weight.
    """

    def __init__(self, cells: DataFrame, encoding: Encoding, balanced: bool = False):
        counts = count_classes(cells)
        weight = col("row_count").cast("double")
        odds = counts.positives / counts.negatives
        if balanced:
            class_size = when(col("label") == 1, counts.positives).otherwise(
                counts.negatives
            )
            weight = weight * (counts.rows / 2) / class_size
            odds = 1.0
        terms = [*encoding.sparse_terms(), (lit(encoding.size), lit(1.0))]
        design_matrix = cells.select(
            "label",
            weight.alias("weight"),
            *(slot.alias(f"slot_{n}") for n, (slot, _) in enumerate(terms)),
            *(value.alias(f"value_{n}") for n, (_, value) in enumerate(terms)),
        )
        self._design = materialize(design_matrix, "design").coalesce(
            counts.solver_tasks
        )
        self._terms = len(terms)
        self._start = np.append(np.zeros(encoding.size), np.log(odds))
        self._encoding = encoding
        self._rows = counts.rows

    def fit(self, penalty: float = 1.0) -> LinearModel:
        """Minimize total log loss plus ``penalty`` times half the squared L2 norm of the weights.

        The intercept is not penalized.
        """
        *weights, intercept = solve(
            self._design, self._terms, self._start, penalty
        ).tolist()
        return LinearModel(self._encoding, weights, intercept, self._rows)


def fit(
    cells: DataFrame, encoding: Encoding, penalty: float = 1.0, balanced: bool = False
) -> LinearModel:
    """Fit a single model using a new ``Trainer``."""
    return Trainer(cells, encoding, balanced).fit(penalty)
