"""Feature preparation and diagnostic queries that run directly on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import (
    CATEGORICAL_FEATURES,
    DISTANCE,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PURCHASED_AT,
    ROUTE,
    SEED,
)
from duewatch.features import diagnostics, distances
from duewatch.features.baselines import (
    FEATURE_SCHEMA,
    build_feature_table,
    compute_numeric_baselines,
    compute_baselines,
)
from duewatch.features.encoding import get_categorical_domains
from duewatch.features.splits import (
    TRAIN_ROWS,
    class_weights,
    stratified_holdout,
    with_split,
)
from duewatch.orders.master import build_master_columns, materialize_master_columns
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.scratch import new_scratch_path


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's sixteen features and label, imputing strings with ``unknown`` and numbers with medians."""
    master = materialize_master_columns(spark, data_dir, "order_id", *FEATURES, LABEL)
    return build_feature_table(master, compute_numeric_baselines(master))


def feature_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mode of each categorical feature and the median of each numeric feature."""
    return create_local_dataframe(
        spark,
        [compute_baselines(materialize_master_columns(spark, data_dir, *FEATURES))],
        FEATURE_SCHEMA,
    )


def feature_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical feature, for callers to use as choice lists."""
    return get_categorical_domains(
        build_master_columns(spark, data_dir, *CATEGORICAL_FEATURES)
    )


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median distance per route."""
    return distances.compute_median_distances(
        build_master_columns(spark, data_dir, *ROUTE, DISTANCE)
    )


def approx_route_distances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: list[str] | None = None,
) -> DataFrame:
    """Estimate median route distances from monthly sketches, rebuilding only ``months`` if given."""
    master = build_master_columns(spark, data_dir, *ROUTE, DISTANCE, PURCHASED_AT)
    sketches = distances.write_distance_sketches(
        master, output_dir or new_scratch_path(spark, "route-distances"), months
    )
    return distances.estimate_median_distances(sketches)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign orders to an 80/20 train/test split, stratified by label."""
    orders = materialize_master_columns(spark, data_dir, "order_id", LABEL)
    return with_split(orders, stratified_holdout(orders, seed=seed))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance late and on-time orders in the training set."""
    return class_weights(stratified_split(spark, data_dir).where(TRAIN_ROWS))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate ROC AUC for predicting late delivery."""
    return diagnostics.separating_power(
        build_master_columns(spark, data_dir, *NUMERIC_FEATURES, LABEL)
    )


def late_rate_by_feature_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate per decile of each numeric feature."""
    return diagnostics.late_rate_by_decile(
        build_master_columns(spark, data_dir, *NUMERIC_FEATURES, LABEL)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles as a low-cost estimate of each numeric feature's median and spread."""
    return diagnostics.estimate_quantiles(
        build_master_columns(spark, data_dir, *NUMERIC_FEATURES)
    )
