"""Aggregate line items to one row per order and enrich them with seller locations and product categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from duewatch.columns import CATEGORY, UNKNOWN
from duewatch.functions.expressions import first_row_sql, alias_columns


def aggregate_items(items: DataFrame) -> DataFrame:
    """Return each order's item count, price and freight aggregates, and its highest-priced item's seller and product.

    Price ties are broken by the lowest item number, then seller, then product. Totals and the primary item come
    from a single aggregation, which combines on the map side however many items an order has.
    """
    primary_item = first_row_sql("-price", "order_item_id", "seller_id", "product_id")
    return items.groupBy("order_id").agg(
        *alias_columns(
            item_count="count(order_item_id)",
            total_price="nvl(double(sum(price)), 0)",
            avg_price="try_divide(double(sum(price)), count(price))",
            total_freight="nvl(double(sum(freight_value)), 0)",
            avg_freight="try_divide(double(sum(freight_value)), count(freight_value))",
            seller_id=f"{primary_item}.seller_id",
            product_id=f"{primary_item}.product_id",
        )
    )


def with_seller_location(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the state and zip code prefix for each row's ``seller_id``; null for unmatched sellers."""
    locations = sellers.select("seller_id", "seller_state", "seller_zip_code_prefix")
    return df.join(locations, "seller_id", "left")


def with_category(
    df: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Add the English category for each row's ``product_id``, falling back to the original name, then ``unknown``."""
    categories = products.join(translation, "product_category_name", "left").select(
        "product_id", coalesce(CATEGORY, "product_category_name").alias(CATEGORY)
    )
    return df.join(categories, "product_id", "left").fillna({CATEGORY: UNKNOWN})
