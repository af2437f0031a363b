"""Prediction of delivery time in days from the features available at order approval."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expm1, greatest, least, lit

from duewatch.columns import NUMERIC_FEATURES
from duewatch.errors import InputError
from duewatch.features.baselines import impute_order_features, compute_numeric_baselines
from duewatch.features.encoding import Vocabulary
from duewatch.features.splits import TRAIN_ROWS, stratified_holdout, with_split
from duewatch.models.linear import MAX_PRODUCTS, NormalEquations, linear_prediction
from duewatch.orders.labels import delivery_days
from duewatch.session import run_concurrently

# Raw numeric features plus nonlinear terms: log transforms for diminishing effects, and one-hot month and weekday.
_NUMERIC_FEATURE_EXPRS = (
    *NUMERIC_FEATURES,
    *(f"log1p(greatest({name}, 0))" for name in NUMERIC_FEATURES),
    *(f"purchase_month <=> {month}" for month in range(1, 13)),
    *(f"purchase_dayofweek <=> {weekday}" for weekday in range(7)),
)


@dataclass(frozen=True)
class DurationModel:
    """Ridge regression on log-transformed delivery days, solved by ``NormalEquations`` from one aggregation pass.

    The log transform makes effects multiplicative, which suits distance and peak season, and keeps a few very
    slow orders from inflating every prediction.
    """

    vocabulary: Vocabulary
    coefficients: np.ndarray
    longest_days: float

    @classmethod
    def fit(
        cls, train: DataFrame, penalty: float = 0.01, max_products: int = MAX_PRODUCTS
    ) -> "DurationModel":
        """Fit on imputed feature rows with non-null ``actual_days``. Each feature's penalty scales with its variance."""
        delivered_df = train.where("actual_days IS NOT NULL")
        longest_days, vocabulary = run_concurrently(
            train.sparkSession,
            lambda: delivered_df.selectExpr("max(actual_days)").first()[0],
            lambda: Vocabulary.fit(delivered_df),
        )
        if longest_days is None:
            raise InputError(
                "There is no delivered order to learn delivery times from."
            )
        encoded_df = vocabulary.with_entries(delivered_df, _NUMERIC_FEATURE_EXPRS)
        examples_df = encoded_df.selectExpr(
            "entries", "1D AS weight", "log1p(actual_days) AS target"
        )
        equations = NormalEquations.of(
            examples_df, vocabulary.size + len(_NUMERIC_FEATURE_EXPRS), max_products
        )
        scatter = equations.scatter()
        return cls(
            vocabulary,
            equations.solve(penalty * np.where(scatter > 0, scatter, 1)),
            longest_days,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_days`` to imputed feature rows, clipped between 0 and the maximum seen in training."""
        days = least(
            greatest(expm1(linear_prediction(self.coefficients)), lit(0)),
            lit(self.longest_days),
        )
        return self.vocabulary.with_entries(df, _NUMERIC_FEATURE_EXPRS).select(
            *df.columns, days.alias("predicted_days")
        )


def predict_held_out_durations(master_df: DataFrame) -> DataFrame:
    """Return actual and predicted days for every order, using a model fitted without the ``test`` split."""
    baselines, held_out = run_concurrently(
        master_df.sparkSession,
        lambda: compute_numeric_baselines(master_df),
        lambda: stratified_holdout(master_df),
    )
    features_df = with_split(
        impute_order_features(master_df, baselines), held_out
    ).withColumn("actual_days", delivery_days())
    model = DurationModel.fit(features_df.where(TRAIN_ROWS))
    return model.predict(features_df).select(
        "order_id", "split", "actual_days", "predicted_days"
    )
