"""Class-balanced logistic regression: less accurate than the tree ensembles, but with interpretable coefficients.

Spark's ``LogisticRegression`` scales each feature by its standard deviation. With a uniform penalty, rare indicators
then make the problem ill-conditioned, requiring hundreds of passes, and more the rarer they are. Newton's method is
scale-invariant and converges in about seven iterations, each a single-pass weighted ridge regression.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from duewatch.columns import LABEL, NUMERIC_FEATURES, PROBABILITY
from duewatch.errors import FitError
from duewatch.features.encoding import Vocabulary
from duewatch.features.splits import balanced_weight, count_by_class
from duewatch.models.linear import MAX_PRODUCTS, NormalEquations, linear_prediction
from duewatch.session import run_concurrently
from duewatch.sources.files import StoredPath
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.scratch import materialize, store

log = logging.getLogger(__name__)

_SIGMOID_SQL = "1 / (1 + exp(-log_odds))"


@dataclass(frozen=True)
class LogisticFit:
    """Per-order probabilities, coefficients by name (including the intercept), and solver convergence status."""

    scores: DataFrame
    coefficients: dict[str, float]
    iterations: int
    converged: bool

    def publish(self, output_dir: str) -> None:
        """Write the table ``logistic_coefficients`` and the solver's outcome as ``logistic_fit.json``."""
        spark = self.scores.sparkSession
        coefficients_df = create_local_dataframe(
            spark, self.coefficients.items(), "feature string, coefficient double"
        )
        store(coefficients_df.coalesce(1), f"{output_dir}/logistic_coefficients")
        summary = {"iterations": self.iterations, "converged": self.converged}
        StoredPath(spark, f"{output_dir}/logistic_fit.json").write_json(summary)
        log.log(
            logging.INFO if self.converged else logging.WARNING,
            "Logistic fit: %s",
            summary,
        )


def _standardized_numeric_exprs(features_df: DataFrame) -> list[str]:
    """Return SQL expressions for the z-scores of the numeric features, using 0 for constant or all-null features."""
    moments = features_df.selectExpr(
        *(f"(avg({name}), stddev_pop({name}))" for name in NUMERIC_FEATURES)
    ).first()
    return [
        f"({name} - {mean}D) / {stddev}D" if stddev else "0D"
        for name, (mean, stddev) in zip(NUMERIC_FEATURES, moments)
    ]


def _newton_step(
    examples_df: DataFrame, coefficients: np.ndarray, penalty: float, max_products: int
) -> np.ndarray:
    """Minimize the quadratic approximation of the total loss around ``coefficients``."""
    hessian_sql = f"greatest({_SIGMOID_SQL} * (1 - {_SIGMOID_SQL}), 1e-6)"
    reweighted_df = examples_df.withColumn(
        "log_odds", linear_prediction(coefficients)
    ).selectExpr(
        "entries",
        f"weight * {hessian_sql} AS weight",
        f"log_odds + ({LABEL} - {_SIGMOID_SQL}) / {hessian_sql} AS target",
    )
    return NormalEquations.of(reweighted_df, len(coefficients) - 1, max_products).solve(
        2 * penalty
    )


def fit_logistic(
    features_df: DataFrame,
    penalty: float = 0.005,
    tolerance: float = 1e-5,
    max_iterations: int = 50,
    max_products: int = MAX_PRODUCTS,
) -> LogisticFit:
    """Fit on all rows, minimizing the class-balanced mean log loss plus ``penalty`` times the squared coefficients.

    The fit converges when an iteration changes no coefficient by more than ``tolerance``; the remaining error is
    about ``tolerance`` squared. Raises ``FitError`` if it does not converge within ``max_iterations``. If only one
    class is present, no model is fitted and every probability is null.
    """
    class_counts, vocabulary, numeric_exprs = run_concurrently(
        features_df.sparkSession,
        lambda: count_by_class(features_df),
        lambda: Vocabulary.fit(features_df),
        lambda: _standardized_numeric_exprs(features_df),
    )
    if len(class_counts) < 2:
        return LogisticFit(
            features_df.selectExpr("order_id", LABEL, f"double(NULL) AS {PROBABILITY}"),
            {},
            0,
            False,
        )

    encoded_df = vocabulary.with_entries(features_df, numeric_exprs)
    examples_df = materialize(
        encoded_df.select(
            "order_id", LABEL, "entries", balanced_weight(class_counts).alias("weight")
        ),
        "rows",
    )
    coefficient_names = [*vocabulary.slot_names(), "intercept"]
    coefficients = np.zeros(len(coefficient_names))
    for iteration in range(1, max_iterations + 1):
        previous = coefficients
        coefficients = _newton_step(
            examples_df, coefficients, penalty * class_counts.total(), max_products
        )
        if np.abs(coefficients - previous).max() <= tolerance:
            log_odds_df = examples_df.withColumn(
                "log_odds", linear_prediction(coefficients)
            )
            scores_df = log_odds_df.selectExpr(
                "order_id", LABEL, f"{_SIGMOID_SQL} AS {PROBABILITY}"
            )
            return LogisticFit(
                scores_df,
                dict(zip(coefficient_names, coefficients.tolist())),
                iteration,
                True,
            )
    raise FitError(f"The logistic fit has not converged after {max_iterations} steps.")
