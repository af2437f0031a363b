"""Zip code prefix centroids and seller-to-customer distances."""

from pyspark.sql import DataFrame

from duewatch.columns import DISTANCE
from duewatch.functions.expressions import alias_columns
from duewatch.functions.geo import euclidean_distance
from duewatch.functions.numbers import finite_or_null
from duewatch.operators.joins import join_summary
from duewatch.operators.quantiles import clamp_around_medians, compute_medians
from duewatch.sources.scratch import materialize

ZIP_PREFIX = "geolocation_zip_code_prefix"
SELLER_COORDINATES = ("seller_lat", "seller_lng")
CUSTOMER_COORDINATES = ("customer_lat", "customer_lng")


def _select_valid_coordinates(points: DataFrame) -> DataFrame:
    coordinates = alias_columns(
        lat=finite_or_null("geolocation_lat"), lng=finite_or_null("geolocation_lng")
    )
    return points.where(f"{ZIP_PREFIX} IS NOT NULL").select(ZIP_PREFIX, *coordinates)


def mean_centroids(points: DataFrame) -> DataFrame:
    """Compute mean coordinates and point count per zip code prefix from a batch or streaming DataFrame."""
    means = alias_columns(
        geolocation_lat="avg(lat)", geolocation_lng="avg(lng)", points="count(*)"
    )
    return _select_valid_coordinates(points).groupBy(ZIP_PREFIX).agg(*means)


def median_centroids(points: DataFrame, outlier_degrees: float = 1.0) -> DataFrame:
    """Compute the median of each prefix's distinct points and count outliers more than ``outlier_degrees`` away.

    Unlike the mean, this is robust to duplicate points and to swapped or zeroed coordinates.
    """
    distinct_points = materialize(
        _select_valid_coordinates(points).dropna().distinct(), "points"
    )
    clamped = clamp_around_medians(distinct_points, [ZIP_PREFIX], ["lat", "lng"])
    axis_medians = compute_medians(
        clamped.unpivot(ZIP_PREFIX, ["lat", "lng"], "axis", "value"),
        [ZIP_PREFIX, "axis"],
        "value",
        "mid",
    )
    centroids = axis_medians.groupBy(ZIP_PREFIX).agg(
        *alias_columns(
            median_lat="max(if(axis = 'lat', mid, NULL))",
            median_lng="max(if(axis = 'lng', mid, NULL))",
        )
    )
    return (
        join_summary(distinct_points, materialize(centroids, "centres"), [ZIP_PREFIX])
        .withColumn(
            "off_centre",
            euclidean_distance(("lat", "lng"), ("median_lat", "median_lng")),
        )
        .groupBy(ZIP_PREFIX)
        .agg(
            *alias_columns(
                points="count(*)",
                median_lat="max(median_lat)",
                median_lng="max(median_lng)",
                stray_points=f"count_if(off_centre > {outlier_degrees})",
            )
        )
    )


def with_distance(orders: DataFrame, centroids: DataFrame) -> DataFrame:
    """Join the customer and primary seller centroids and add the Euclidean distance between them in degrees.

    ``centroids`` should be materialized, so that both joins read identical means and Spark knows the table's size.
    """
    for party in ("customer", "seller"):
        join_key = f"{party}_zip_code_prefix"
        coordinates = centroids.selectExpr(
            f"{ZIP_PREFIX} AS {join_key}",
            f"geolocation_lat AS {party}_lat",
            f"geolocation_lng AS {party}_lng",
        )
        orders = orders.join(coordinates, join_key, "left")
    return orders.withColumn(
        DISTANCE, euclidean_distance(CUSTOMER_COORDINATES, SELLER_COORDINATES)
    )
