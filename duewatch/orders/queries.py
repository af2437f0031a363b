"""Queries that compute each component of the order master directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import CATEGORY, DISTANCE
from duewatch.functions.geo import great_circle_km
from duewatch.orders.geography import (
    CUSTOMER_COORDINATES,
    SELLER_COORDINATES,
    mean_centroids,
    median_centroids,
)
from duewatch.orders.items import aggregate_items, with_category, with_seller_location
from duewatch.orders.labels import label_orders
from duewatch.orders.master import build_master_columns
from duewatch.orders.payments import aggregate_payments
from duewatch.sources.tables import Tables


def _with_seller_and_category(df: DataFrame, tables: Tables) -> DataFrame:
    with_location = with_seller_location(df, tables["sellers"])
    enriched = with_category(
        with_location, tables["products"], tables["category_translation"]
    )
    return enriched.select(
        *df.columns, "seller_state", "seller_zip_code_prefix", CATEGORY
    )


def order_delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with parsed dates, delay in days, late label, approval time and calendar fields."""
    return label_orders(Tables(spark, data_dir)["market_orders"])


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line item with its seller location and English product category."""
    tables = Tables(spark, data_dir)
    return _with_seller_and_category(tables["order_items"], tables)


def order_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's item count, price and freight, with the seller and category of its highest-priced item."""
    tables = Tables(spark, data_dir)
    return _with_seller_and_category(
        aggregate_items(tables["order_items"]), tables
    ).drop("product_id")


def order_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total paid, instalments, payment count and primary payment type."""
    return aggregate_payments(Tables(spark, data_dir)["order_payments"])


def order_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master order's review score and count, and whether the score was imputed with the median."""
    return build_master_columns(
        spark, data_dir, "order_id", "review_score", "review_count", "score_imputed"
    )


def postal_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates of each postal prefix."""
    return mean_centroids(Tables(spark, data_dir)["geolocation"])


def robust_postal_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median coordinates and outlier count of each postal prefix."""
    return median_centroids(Tables(spark, data_dir)["geolocation"])


def order_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer and primary seller coordinates, and their Euclidean distance in degrees."""
    return build_master_columns(
        spark,
        data_dir,
        "order_id",
        *CUSTOMER_COORDINATES,
        *SELLER_COORDINATES,
        DISTANCE
    )


def haversine_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's great-circle distance in kilometres and Euclidean distance in degrees."""
    distance_km = great_circle_km(SELLER_COORDINATES, CUSTOMER_COORDINATES).alias(
        "distance_km"
    )
    return order_distances(spark, data_dir).select("order_id", DISTANCE, distance_km)
