"""Schemas for all input tables and the order master table."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from duewatch.columns import CATEGORICAL_FEATURES, ORDER_DATES

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Order dates remain strings until an order is labelled, so that unparseable values can still be reported.
_ORDER_COLUMNS = dict.fromkeys(
    ("order_id", "customer_id", "order_status", *ORDER_DATES), TEXT
)

EXPORT_SCHEMAS = {
    "market_orders": _build_schema(**_ORDER_COLUMNS),
    "customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=LONG,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "order_items": _build_schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        price=MONEY,
        freight_value=MONEY,
    ),
    "products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "category_translation": _build_schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
    "sellers": _build_schema(
        seller_id=TEXT, seller_zip_code_prefix=LONG, seller_city=TEXT, seller_state=TEXT
    ),
    "order_reviews": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment=TEXT,
        review_created_at=TIME,
    ),
    "order_payments": _build_schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    "geolocation": _build_schema(
        geolocation_zip_code_prefix=LONG, geolocation_lat=DOUBLE, geolocation_lng=DOUBLE
    ),
}
EXPORTS = tuple(EXPORT_SCHEMAS)
# Exports with zero or more rows per order.
ORDER_DETAIL_TABLES = ("order_items", "order_payments", "order_reviews")

SCHEMAS = EXPORT_SCHEMAS | {
    "order_updates": _build_schema(update_id=LONG, updated_at=TIME, **_ORDER_COLUMNS),
    "risk_requests": _build_schema(
        request_id=LONG, requested_at=TIME, request_body=TEXT
    ),
    "risk_quotes": _build_schema(
        quote_id=LONG,
        **dict.fromkeys(CATEGORICAL_FEATURES, TEXT),
        distancia_aprox=DOUBLE,
        total_price=DOUBLE,
        total_freight=DOUBLE,
        payment_installments=DOUBLE,
    ),
    "follow_up_costs": _build_schema(
        scenario_id=LONG,
        **dict.fromkeys(("late_cost", "monitor_cost", "prioritize_cost"), MONEY),
        **dict.fromkeys(("monitor_avoided_percent", "prioritize_avoided_percent"), INT),
    ),
    "order_master": _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        **dict.fromkeys(ORDER_DATES, TIME),
        dias_retraso=INT,
        entrego_tarde=INT,
        approval_time_hours=DOUBLE,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=LONG,
        customer_city=TEXT,
        customer_state=TEXT,
        item_count=LONG,
        total_price=DOUBLE,
        avg_price=DOUBLE,
        total_freight=DOUBLE,
        avg_freight=DOUBLE,
        seller_id=TEXT,
        seller_state=TEXT,
        seller_zip_code_prefix=LONG,
        product_category_name_english=TEXT,
        review_score=DOUBLE,
        review_count=LONG,
        payment_installments=INT,
        payment_value=DOUBLE,
        payment_count=LONG,
        payment_type=TEXT,
        customer_lat=DOUBLE,
        customer_lng=DOUBLE,
        seller_lat=DOUBLE,
        seller_lng=DOUBLE,
        distancia_aprox=DOUBLE,
        purchase_month=INT,
        purchase_dayofweek=INT,
    ),
}
