"""Reference implementation of the high-impact model, fitted on individual rows with Newton's method."""

import numpy as np
import pandas as pd

CATEGORICAL_FEATURES = ("industry", "breach_type", "ransomware_flag")
NUMERIC_FEATURES = ("kev_added_30d", "kev_added_90d", "avg_cvss_recent")


class ReferenceLogisticRegression:
    def __init__(
        self,
        train_df: pd.DataFrame,
        categories=CATEGORICAL_FEATURES,
        numbers=NUMERIC_FEATURES,
        penalty=1.0,
        weight=1.0,
    ):
        self.values = {name: sorted(set(train_df[name])) for name in categories}
        self.medians = {name: train_df[name].dropna().median() for name in numbers}
        x = self.design(train_df)
        y = train_df["label"].to_numpy()
        ridge = np.diag([penalty] * (x.shape[1] - 1) + [0.0])
        self.weights = np.zeros(x.shape[1])
        for _ in range(50):
            p = self.predict(train_df)
            hessian = (x.T * (weight * p * (1 - p))) @ x + ridge
            gradient = x.T @ (weight * (p - y)) + ridge @ self.weights
            self.weights -= np.linalg.solve(hessian, gradient)

    def design(self, df: pd.DataFrame) -> np.ndarray:
        columns = [
            df[name] == value
            for name, values in self.values.items()
            for value in values
        ]
        columns += [
            df[name].fillna(median).fillna(0) for name, median in self.medians.items()
        ]
        return np.column_stack([*columns, np.ones(len(df))]).astype(float)

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.design(df) * self.weights).sum(axis=1)))


def auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def compute_log_losses(labels, scores) -> np.ndarray:
    return -np.log(np.where(np.asarray(labels) == 1, scores, 1 - scores))
