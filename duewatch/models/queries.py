"""Models fitted on demand from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import (
    CATEGORY,
    DELIVERED_AT,
    FEATURES,
    LABEL,
    PROBABILITY,
    PURCHASED_AT,
    ROUTE,
)
from duewatch.features.queries import model_features
from duewatch.features.splits import TRAIN_ROWS, stratified_holdout, with_split
from duewatch.models.classifiers import (
    GRADIENT_BOOSTING,
    PREDICTED_LATE,
    RANDOM_FOREST,
    fit_classifiers,
)
from duewatch.models.duration import predict_held_out_durations
from duewatch.models.logistic import fit_logistic
from duewatch.models.rules import compare_rules
from duewatch.models.validation import backtest, cross_validate
from duewatch.orders.master import build_master_columns, materialize_master_columns
from duewatch.sources.scratch import new_scratch_path


def _fit_and_score(features: DataFrame, name: str) -> DataFrame:
    split_df = with_split(features, stratified_holdout(features))
    (model,) = fit_classifiers(split_df.where(TRAIN_ROWS), [name])
    return model.score(split_df).selectExpr(
        "order_id",
        LABEL,
        "split",
        PROBABILITY,
        f"int({PREDICTED_LATE}) AS predicted_late",
    )


def _load_features_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_master_columns(
        spark, data_dir, "order_id", *FEATURES, LABEL, PURCHASED_AT, DELIVERED_AT
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and return each order's probability and predicted class."""
    return _fit_and_score(model_features(spark, data_dir), RANDOM_FOREST)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and return each order's probability and predicted class."""
    return _fit_and_score(model_features(spark, data_dir), GRADIENT_BOOSTING)


def fit_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression, write its coefficients to ``output_dir`` and return each order's probability."""
    fit = fit_logistic(model_features(spark, data_dir))
    fit.publish(output_dir or new_scratch_path(spark, "logistic"))
    return fit.scores


def predict_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from purchase to delivery for each order, to help improve estimated delivery dates."""
    return predict_held_out_durations(_load_features_with_dates(spark, data_dir))


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation on both candidates, so model selection does not depend on a single holdout."""
    return cross_validate(model_features(spark, data_dir))


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on the last two quarters, training only on earlier deliveries."""
    return backtest(_load_features_with_dates(spark, data_dir))


def compare_rule_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the historical late rate of an order's route, category or month as a predictor of late delivery."""
    return compare_rules(
        build_master_columns(spark, data_dir, *ROUTE, CATEGORY, "purchase_month", LABEL)
    )
