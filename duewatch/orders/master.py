"""Build the order master: one labelled row per order with at least one line item."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import CATEGORY, DISTANCE, UNKNOWN
from duewatch.operators.joins import filter_by_keys
from duewatch.orders.geography import (
    CUSTOMER_COORDINATES,
    SELLER_COORDINATES,
    mean_centroids,
    with_distance,
)
from duewatch.orders.items import aggregate_items, with_category, with_seller_location
from duewatch.orders.labels import label_orders
from duewatch.orders.payments import aggregate_payments
from duewatch.orders.reviews import impute_scores, compute_median_score, with_reviews
from duewatch.sources.schemas import ORDER_DETAIL_TABLES, SCHEMAS
from duewatch.sources.scratch import materialize
from duewatch.sources.tables import Tables

MASTER_COLUMNS = tuple(SCHEMAS["order_master"].names)

_COORDINATE_COLUMNS = {*CUSTOMER_COORDINATES, *SELLER_COORDINATES, DISTANCE}
_CUSTOMER_COLUMNS = {
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
}
_SELLER_COLUMNS = {"seller_state", "seller_zip_code_prefix"}
_PAYMENT_COLUMNS = {
    "payment_installments",
    "payment_value",
    "payment_count",
    "payment_type",
}
_REVIEW_COLUMNS = {"review_score", "review_count", "score_imputed"}


def join_order_facts(
    tables: Tables,
    columns: Collection[str] = MASTER_COLUMNS,
    centroids: DataFrame | None = None,
) -> DataFrame:
    """Return master rows with at least ``columns``, before missing review scores are imputed.

    Spark cannot prune an unused left join because it does not know the key is unique, so tables that supply none
    of ``columns`` are skipped here. One-to-many tables are aggregated to order grain before joining. Customers,
    sellers and products are joined while the rows are still narrow, each directly on a shuffle that adaptive
    query execution can split if a key is skewed. Pass precomputed ``centroids`` to avoid scanning geolocation.
    """
    requested = set(columns)
    orders = label_orders(tables["market_orders"])
    if requested & (_CUSTOMER_COLUMNS | _COORDINATE_COLUMNS):
        orders = orders.join(tables["customers"], "customer_id", "left")

    items = aggregate_items(tables["order_items"])
    if requested & (_SELLER_COLUMNS | _COORDINATE_COLUMNS):
        items = with_seller_location(items, tables["sellers"])
    if CATEGORY in requested:
        items = with_category(items, tables["products"], tables["category_translation"])

    facts = orders.join(items, "order_id")
    if requested & _PAYMENT_COLUMNS:
        payments = aggregate_payments(tables["order_payments"])
        facts = facts.join(payments, "order_id", "left").fillna(
            {"payment_type": UNKNOWN}
        )
    if requested & _REVIEW_COLUMNS:
        facts = with_reviews(facts, tables["order_reviews"])
    if requested & _COORDINATE_COLUMNS:
        if centroids is None:
            centroids = materialize(mean_centroids(tables["geolocation"]), "centroids")
        facts = with_distance(facts, centroids)
    return facts


def filter_tables_to_orders(tables: Tables, orders: DataFrame) -> Tables:
    """Filter the tables to the rows needed for a subset of raw ``orders``.

    If ``orders`` is small enough, Spark broadcasts its keys and scans the large tables without shuffling them.
    """

    def filter_table(name: str, join_key: str) -> DataFrame:
        return filter_by_keys(tables[name], orders, join_key)

    return tables.replacing(
        market_orders=orders,
        customers=partial(filter_table, "customers", "customer_id"),
        **{
            name: partial(filter_table, name, "order_id")
            for name in ORDER_DETAIL_TABLES
        },
    )


def compute_master_median_score(tables: Tables) -> DataFrame:
    """Return one row with the median score used for imputation, computed from order IDs and reviews only."""
    return compute_median_score(join_order_facts(tables, ["review_score"]))


def build_master_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Build the given master columns, reading only the required raw tables from ``data_dir``."""
    facts = join_order_facts(Tables(spark, data_dir), columns)
    if "review_score" in columns:
        # The median needs a separate pass. Materializing a few columns is cheaper than recomputing the joins.
        facts = materialize(
            facts.selectExpr(*dict.fromkeys([*columns, "score_imputed"])), "master"
        )
        facts = impute_scores(facts, compute_median_score(facts).scalar())
    return facts.selectExpr(*columns)


def materialize_master_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize ``build_master_columns`` to scratch storage for reuse across multiple passes."""
    return materialize(build_master_columns(spark, data_dir, *columns), "master")
