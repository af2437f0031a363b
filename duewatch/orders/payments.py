"""Aggregate payments to one row per order."""

from pyspark.sql import DataFrame

from duewatch.columns import UNKNOWN
from duewatch.functions.expressions import first_row_sql, alias_columns


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return each order's maximum instalments, total paid, payment count and the type of its largest payment.

    Ties on amount are broken by the earliest payment, then alphabetically by type.
    """
    largest_payment = first_row_sql(
        "-payment_value", "payment_sequential", "payment_type"
    )
    return payments.groupBy("order_id").agg(
        *alias_columns(
            payment_installments="max(payment_installments)",
            payment_value="nvl(double(sum(payment_value)), 0)",
            payment_count="count(payment_sequential)",
            payment_type=f"nvl({largest_payment}.payment_type, '{UNKNOWN}')",
        )
    )
