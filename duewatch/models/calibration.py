"""Calibration of model scores, which class balancing inflates, into late-delivery probabilities."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from duewatch.models.thresholds import build_score_histogram, floor_percent_sql
from duewatch.sources.scratch import materialize


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from score, in whole percent from 0 to 100, to expected late rate."""

    late_rates: list[float]

    @classmethod
    def fit(cls, held_out: DataFrame) -> "Calibration":
        """Fit an isotonic regression on the score histogram of unweighted held-out orders."""
        histogram_df = build_score_histogram(held_out).selectExpr(
            "double(percent) AS percent",
            "orders",
            "try_divide(late_orders, orders) AS late_rate",
        )
        histogram_df = materialize(histogram_df, "score-histogram")
        regression = IsotonicRegression(
            featuresCol="percent", labelCol="late_rate", weightCol="orders"
        )
        predictions_df = regression.fit(histogram_df.where("orders > 0")).transform(
            histogram_df
        )
        return cls(
            [
                rate
                for _, rate in sorted(
                    predictions_df.select("percent", "prediction").collect()
                )
            ]
        )

    def of(self, probability: str) -> Column:
        """Return a column that maps a raw probability to its calibrated value."""
        rates_sql = ", ".join(f"{rate}D" for rate in self.late_rates)
        return expr(f"array({rates_sql})[{floor_percent_sql(probability)}]")
