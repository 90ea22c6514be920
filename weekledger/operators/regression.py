"""Least absolute deviations (median) regression, which MLlib does not provide."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

# Lower bound on absolute residuals, in target units, to keep the weights finite.
MIN_RESIDUAL = 1.0
# L2 penalty towards the initial coefficients, so underdetermined fits still have a unique solution.
RIDGE_PENALTY = 1e-4


def fit_median_regression(
    training_df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    num_iterations: int = 4,
) -> dict[str, str]:
    """Fit each target as a weighted sum of ``features`` and return the SQL expressions by target.

    Uses iteratively reweighted least squares (IRLS), starting from the mean of the features and
    weighting each row by the inverse of its previous absolute residual. Each iteration runs one
    aggregation for all targets and collects only the sums for the normal equations to the driver.
    """
    initial_coefs = np.full(len(features), 1 / len(features))
    formulas = dict.fromkeys(targets, weighted_sum_sql(initial_coefs, features))
    for _ in range(num_iterations):
        weights = (
            f"1 / greatest(abs({t} - {formulas[t]}), {MIN_RESIDUAL}) AS weight_{t}"
            for t in targets
        )
        products = {
            t: [
                f"sum(weight_{t} * {a} * {b})" for a in features for b in (*features, t)
            ]
            for t in targets
        }
        sums_df = training_df.selectExpr("*", *weights).selectExpr(
            *(f"array({', '.join(products[t])})" for t in targets)
        )
        for target, values in zip(targets, sums_df.first()):
            equations = np.array([value or 0.0 for value in values]).reshape(
                len(features), -1
            )
            gram = equations[:, :-1]
            moments = equations[:, -1]
            penalty = RIDGE_PENALTY * (1 + gram.trace())
            coefficients = np.linalg.solve(
                gram + penalty * np.eye(len(features)),
                moments + penalty * initial_coefs,
            )
            formulas[target] = weighted_sum_sql(coefficients, features)
    return formulas


def weighted_sum_sql(coefficients: Sequence[float], terms: Sequence[str]) -> str:
    """Build the SQL for a weighted sum. Rounding masks floating-point noise from the fit's summation order."""
    return f"({' + '.join(f'{coefficient:.6f}D * ({term})' for coefficient, term in zip(coefficients, terms))})"
