"""Ridge regression on sparse rows, using the same solver for any number of features.

Spark's solver is exact only up to 4,096 features. Above that, it silently falls back to 100 passes over the data.
This module aggregates the products of co-occurring features in one pass and solves the normal equations from them.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, lit

from duewatch.errors import FitError, InputError
from duewatch.functions.expressions import alias_columns

MAX_PRODUCTS = 20_000_000
_RELATIVE_RESIDUAL_TOLERANCE = 1e-13


@dataclass(frozen=True)
class NormalEquations:
    """A sparse symmetric matrix and its right-hand side. The last unknown is the intercept."""

    rows: np.ndarray
    columns: np.ndarray
    above_diagonal: np.ndarray
    diagonal: np.ndarray
    right_side: np.ndarray

    @classmethod
    def of(
        cls, examples_df: DataFrame, num_features: int, max_products: int = MAX_PRODUCTS
    ) -> "NormalEquations":
        """Build the equations from ``entries`` (ascending indices below ``num_features``), ``weight`` and ``target``.

        The sums are collected to the driver, so exceeding ``max_products`` raises an error instead of truncating.
        """
        intercept_and_target_sql = f"array(struct({num_features} AS slot, 1D AS value), struct({num_features + 1} AS slot, target AS value))"
        sums_df = (
            examples_df.selectExpr(
                "weight", f"concat(entries, {intercept_and_target_sql}) AS terms"
            )
            .selectExpr("*", "explode(terms) AS a")
            .selectExpr("weight", "a", "explode(terms) AS b")
            .where(f"a.slot <= least(b.slot, {num_features})")
            .groupBy(*alias_columns(row="a.slot", column="b.slot"))
            .agg(*alias_columns(product="sum(weight * a.value * b.value)"))
        )
        rows, columns, values = (
            array.to_numpy()
            for array in sums_df.limit(max_products + 1).toArrow().columns
        )
        if len(rows) > max_products:
            raise InputError(
                f"The inputs form over {max_products:,} products. Raise max_products to fit them all."
            )
        diagonal = np.bincount(rows, values * (columns == rows), num_features + 1)
        right_side = np.bincount(
            rows, values * (columns > num_features), num_features + 1
        )
        upper_mask = (rows < columns) & (columns <= num_features)
        return cls(
            rows[upper_mask],
            columns[upper_mask],
            values[upper_mask],
            diagonal,
            right_side,
        )

    def _times(self, vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(
            self.rows, self.above_diagonal * vector[self.columns], len(vector)
        )
        lower = np.bincount(
            self.columns, self.above_diagonal * vector[self.rows], len(vector)
        )
        return upper + lower + self.diagonal * vector

    def scatter(self) -> np.ndarray:
        """Return each feature's weighted sum of squared deviations from its mean."""
        *feature_sums, total_weight = self._times(
            np.arange(len(self.diagonal)) == len(self.diagonal) - 1
        )
        return self.diagonal[:-1] - np.array(feature_sums) ** 2 / total_weight

    def solve(self, penalties: np.ndarray | float) -> np.ndarray:
        """Solve the L2-regularized weighted least squares problem by preconditioned conjugate gradients."""
        ridge = np.append(np.broadcast_to(penalties, len(self.diagonal) - 1), 0)
        solution = np.zeros(len(ridge))
        residual = self.right_side.copy()
        direction = np.zeros(len(ridge))
        previous_norm_sq = np.inf
        convergence_threshold = _RELATIVE_RESIDUAL_TOLERANCE**2 * (
            residual @ (residual / (self.diagonal + ridge))
        )
        for _ in range(10 * len(ridge) + 1_000):
            preconditioned_residual = residual / (self.diagonal + ridge)
            if (norm_sq := residual @ preconditioned_residual) <= convergence_threshold:
                return solution
            direction = preconditioned_residual + norm_sq / previous_norm_sq * direction
            previous_norm_sq = norm_sq
            matvec = self._times(direction) + ridge * direction
            step_size = norm_sq / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
        raise FitError(
            "The equations of the linear model could not be solved; its inputs may hold extreme values."
        )


def linear_prediction(coefficients: np.ndarray) -> Column:
    """Return the dot product of each row's ``entries`` and the coefficients, plus the intercept (the last coefficient)."""
    coef_array = from_json(lit(json.dumps(coefficients.tolist())), "array<double>")
    return aggregate(
        "entries",
        lit(coefficients[-1].item()),
        lambda acc, x: acc + coef_array[x.slot] * x.value,
    )
