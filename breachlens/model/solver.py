"""L2-regularized logistic regression by Newton's method, with sums aggregated in Spark.

The objective is the weighted sum of log losses plus ``penalty`` times half the sum of squared
weights, with an unpenalized intercept. With trillions of rows, a rare category changes that sum by
less than its rounding error, and only the penalty determines how collinear indicators share their
effect. MLlib's solvers handle neither case. This solver therefore sums the gradient's integer and
fractional parts separately, and tests convergence on the gradient instead of the loss. The same
algorithm is used at every data size.
"""

import json
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, rint

MAX_STEPS = 200
# Convergence threshold on the step size, in standard errors. The next step would be its square.
_STEP_TOLERANCE = 1e-3
_LOSS_TOLERANCE = 1e-12
_NO_FEATURE_INDEX = -1


class _ObjectiveTerms(NamedTuple):
    """The loss, gradient and sparse Hessian (in COO format) at a given weight vector."""

    loss: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvatures: np.ndarray


def solve(
    design: DataFrame, num_terms: int, start: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimize the objective, with the intercept last.

    Args:
        design: Design matrix with ``label``, ``weight``, and a ``slot_<n>`` (feature index) and
            ``value_<n>`` column for each term.
        num_terms: The number of terms per row, including the intercept.
        start: The initial weights.
        penalty: The L2 regularization strength. Must be positive.

    Raises:
        ValueError: The fit does not converge.
    """
    weights = start
    objective = _sums(design, num_terms, start, penalty)
    step = _compute_newton_step(objective)
    for _ in range(MAX_STEPS):
        if abs(step @ objective.gradient) < _STEP_TOLERANCE**2:
            return weights - _compute_newton_step(objective)
        candidate = _sums(design, num_terms, weights - step, penalty)
        if candidate.loss <= objective.loss * (1 + _LOSS_TOLERANCE) + _STEP_TOLERANCE:
            weights = weights - step
            objective = candidate
            step = _compute_newton_step(candidate)
        else:
            step = step / 2
    raise ValueError(f"The fit did not converge within {MAX_STEPS} steps")


def _sums(
    design: DataFrame, num_terms: int, weights: np.ndarray, penalty: float
) -> _ObjectiveTerms:
    """Compute the loss, gradient and Hessian in one pass over the design matrix.

    The collected aggregate has one row per pair of co-occurring features.
    """
    log_odds = " + ".join(f"weights[slot_{n}] * value_{n}" for n in range(num_terms))
    entries = [(_NO_FEATURE_INDEX, _NO_FEATURE_INDEX, "loss")]
    entries += [
        (f"slot_{n}", _NO_FEATURE_INDEX, f"slope * value_{n}") for n in range(num_terms)
    ]
    entries += [
        (f"slot_{m}", f"slot_{n}", f"curvature * value_{m} * value_{n}")
        for m, n in combinations_with_replacement(range(num_terms), 2)
    ]
    stack_args = ", ".join(str(part) for entry in entries for part in entry)
    # Doubles sum integers exactly up to 2**53, and the fractional remainders are small.
    total = F.sum(rint("amount")) + F.sum(col("amount") - rint("amount"))
    weights_array = from_json(lit(json.dumps(weights.tolist())), "array<double>")
    table = (
        design.withColumn("weights", weights_array)
        .selectExpr("*", f"{log_odds} AS z")
        .selectExpr(
            "*",
            "weight * (greatest(z, 0) - label * z + log1p(exp(-abs(z)))) AS loss",
            "weight * (1 - 2 * label) / (1 + exp((2 * label - 1) * z)) AS slope",
            "weight / (2 + exp(z) + exp(-z)) AS curvature",
        )
        .selectExpr(f"stack({len(entries)}, {stack_args}) AS (i, j, amount)")
        .groupBy("i", "j")
        .agg(total)
        .toArrow()
        .sort_by([("i", "ascending"), ("j", "ascending")])
    )
    i, j, totals = (column.to_numpy() for column in table.columns)
    indices = np.arange(len(weights))
    ridge = np.append(np.full(len(weights) - 1, penalty), 0.0)
    is_hessian = j != _NO_FEATURE_INDEX
    is_gradient = ~is_hessian & (i != _NO_FEATURE_INDEX)
    is_off_diagonal = is_hessian & (i != j)
    return _ObjectiveTerms(
        totals[i == _NO_FEATURE_INDEX].sum() + ridge @ weights**2 / 2,
        np.bincount(i[is_gradient], totals[is_gradient], len(weights))
        + ridge * weights,
        np.concatenate([i[is_hessian], j[is_off_diagonal], indices]),
        np.concatenate([j[is_hessian], i[is_off_diagonal], indices]),
        np.concatenate([totals[is_hessian], totals[is_off_diagonal], ridge]),
    )


def _compute_newton_step(objective: _ObjectiveTerms) -> np.ndarray:
    """Solve for the Newton step by preconditioned conjugate gradients, avoiding a dense Hessian."""
    size = len(objective.gradient)
    is_diagonal = objective.rows == objective.columns
    diagonal = np.bincount(
        objective.rows[is_diagonal], objective.curvatures[is_diagonal], size
    )
    step = np.zeros(size)
    residual = objective.gradient
    direction = residual / diagonal
    initial_error = error = residual @ direction
    for _ in range(20 * size + 100):
        hessian_product = np.bincount(
            objective.rows, objective.curvatures * direction[objective.columns], size
        )
        if error <= 1e-20 * initial_error or direction @ hessian_product <= 0:
            break
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return step
