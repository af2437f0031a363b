"""Column names and business constants shared across jobs.

A few published column names are Spanish: ``entrego_tarde`` is "delivered late", ``dias_retraso`` is "days of
delay" and ``distancia_aprox`` is "approximate distance".
"""

LABEL = "entrego_tarde"
DISTANCE = "distancia_aprox"
CATEGORY = "product_category_name_english"
PROBABILITY = "delay_probability"
ROUTE = ("seller_state", "customer_state")

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
ORDER_DATES = (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT, ESTIMATED_DELIVERY)

# Model features, in feature matrix order. All are available at order approval time.
CATEGORICAL_FEATURES = (
    "seller_state",
    "customer_state",
    "product_category_name_english",
    "payment_type",
)
NUMERIC_FEATURES = (
    "distancia_aprox",
    "total_price",
    "avg_price",
    "total_freight",
    "avg_freight",
    "item_count",
    "payment_installments",
    "payment_value",
    "payment_count",
    "approval_time_hours",
    "purchase_month",
    "purchase_dayofweek",
)
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Placeholder for missing string values.
UNKNOWN = "unknown"
# Statuses of orders that are still awaiting delivery.
OPEN_STATUSES = ("created", "approved", "shipped")
# Minimum group size; rates for smaller groups are too noisy to rank.
MIN_ORDERS = 30
SEED = 42
