"""Check that order payments match the billed amounts, which feature imputation for quotes assumes."""

from pyspark.sql import DataFrame

from duewatch.functions.expressions import alias_columns

_FINDING_SQL = """
    CASE WHEN payments = 0 THEN 'unpaid'
         WHEN difference > 0.01 THEN 'overpaid'
         WHEN difference < -0.01 THEN 'underpaid' END AS finding
"""


def reconcile_payments(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders that have no payment, or whose payments differ from price plus freight by more than a cent.

    Only orders that appear in ``orders`` and have line items are checked.
    """
    billed = items.groupBy("order_id").agg(
        *alias_columns(billed="nvl(sum(price), 0) + nvl(sum(freight_value), 0)")
    )
    paid = payments.groupBy("order_id").agg(
        *alias_columns(paid="sum(payment_value)", payments="count(*)")
    )
    return (
        billed.join(orders, "order_id", "left_semi")
        .join(paid, "order_id", "left")
        .selectExpr(
            "order_id",
            "nvl(payments, 0) AS payments",
            "cast(billed AS decimal(20, 2)) AS billed",
            "cast(nvl(paid, 0) AS decimal(20, 2)) AS paid",
            "cast(nvl(paid, 0) - billed AS decimal(20, 2)) AS difference",
        )
        .selectExpr("order_id", "billed", "paid", "difference", _FINDING_SQL)
        .where("finding IS NOT NULL")
    )
