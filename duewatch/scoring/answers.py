"""Predictions returned to callers: a rounded probability, a risk level and the model name."""

from pyspark.sql import DataFrame

from duewatch.columns import DISTANCE, PROBABILITY, ESTIMATED_DELIVERY
from duewatch.features.baselines import impute_order_features
from duewatch.functions.display import format_title
from duewatch.functions.expressions import alias_columns
from duewatch.functions.numbers import round_half_even
from duewatch.functions.risk import follow_up_action, risk_level
from duewatch.models.bundle import Bundle
from duewatch.orders.labels import is_open
from duewatch.scoring.quotes import complete_quote_features
from duewatch.scoring.requests import impute_valid_requests

PREDICTION_COLUMNS = (PROBABILITY, "risk_level", "model")


def with_prediction(features: DataFrame, bundle: Bundle) -> DataFrame:
    """Score fully imputed features. The risk level uses the probability before rounding to four decimal places.

    ``calibrated_probability`` estimates the true probability of a delay and is null for an uncalibrated model.
    """
    prediction_columns = alias_columns(
        risk_level=risk_level(PROBABILITY),
        model=f"'{bundle.model.name}'",
        calibrated_probability=(
            bundle.calibration.of(PROBABILITY) if bundle.calibration else "double(NULL)"
        ),
    )
    return (
        bundle.model.score(features)
        .select("*", *prediction_columns)
        .withColumn(PROBABILITY, round_half_even(PROBABILITY, 4))
    )


def predict_requests(parsed_requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Return each valid request with its imputed features and prediction."""
    return with_prediction(
        impute_valid_requests(parsed_requests, bundle.lookups), bundle
    )


def predict_quotes(quotes: DataFrame, bundle: Bundle) -> DataFrame:
    """Score quotes and include the assumed distance and payment value. Risk levels are capitalised for display."""
    predictions = with_prediction(
        complete_quote_features(quotes, bundle.lookups), bundle
    )
    return predictions.withColumn("risk_level", format_title("risk_level")).select(
        "quote_id", DISTANCE, "payment_value", *PREDICTION_COLUMNS
    )


def predict_orders(orders: DataFrame, bundle: Bundle) -> DataFrame:
    """Score master rows after applying the same imputation as in training."""
    return with_prediction(
        impute_order_features(orders, bundle.lookups.baselines), bundle
    )


def triage_open_orders(master: DataFrame, bundle: Bundle) -> DataFrame:
    """Score open orders and assign each a logistics follow-up action based on its risk level."""
    predictions = predict_orders(master.where(is_open()), bundle).withColumn(
        "action", follow_up_action("risk_level")
    )
    return predictions.select(
        "order_id",
        "customer_id",
        "seller_id",
        ESTIMATED_DELIVERY,
        PROBABILITY,
        "risk_level",
        "action",
    )
