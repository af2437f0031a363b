"""Entry points that run the data quality checks directly on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.quality.integrity import audit_referential_integrity
from duewatch.quality.payments import reconcile_payments
from duewatch.quality.timelines import quarantine_orders
from duewatch.sources.scratch import new_scratch_path
from duewatch.sources.tables import Tables


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each relationship between raw tables, count the rows the master table's joins drop or fill with nulls."""
    return audit_referential_integrity(Tables(spark, data_dir))


def quarantine_order_timelines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orders with invalid dates for correction, and return their validation issues."""
    orders = Tables(spark, data_dir)["market_orders"]
    return quarantine_orders(orders, output_dir or new_scratch_path(spark, "timelines"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpaid, overpaid and underpaid orders."""
    tables = Tables(spark, data_dir)
    return reconcile_payments(
        tables["market_orders"], tables["order_items"], tables["order_payments"]
    )
