"""The order change feed. Each update contains the full new row for its order."""

from pyspark.sql import DataFrame

from duewatch.operators.changes import latest_per_key
from duewatch.sources.schemas import SCHEMAS
from duewatch.sources.versions import SnapshotTable

# Versions are ordered by event time; arrival order only breaks ties.
ORDER_VERSION = ("last_updated_at", "last_update_id")


def with_null_version(orders: DataFrame) -> DataFrame:
    """Add null version columns to exported orders so that any update supersedes them."""
    return orders.selectExpr(
        "*",
        "bigint(NULL) AS last_update_id",
        "cast(NULL AS timestamp_ntz) AS last_updated_at",
    )


def updates_to_order_rows(updates: DataFrame) -> DataFrame:
    """Project updates to the schema returned by ``with_null_version``."""
    return updates.selectExpr(
        *SCHEMAS["market_orders"].names,
        "update_id AS last_update_id",
        "updated_at AS last_updated_at"
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest row for each order in ``updates``."""
    return latest_per_key(updates_to_order_rows(updates), "order_id", ORDER_VERSION)


class PendingOrderUpdates(SnapshotTable):
    """Updates that arrived before their order's line items and are retried with every later batch.

    This table is written last in a batch. If the job stops earlier, the replayed batch sees the same pending orders.
    """

    def together_with(self, updates: DataFrame) -> DataFrame:
        """Return the latest row per order across the pending rows and ``updates``."""
        rows = updates_to_order_rows(updates)
        return latest_per_key(
            rows.unionByName(self.read()) if self.current() else rows,
            "order_id",
            ORDER_VERSION,
        )

    def keep(self, orders: DataFrame) -> None:
        """Write ``orders``, a subset of the ``together_with`` output, unless the pending set is unchanged."""
        combined = orders.unionByName(self.read()) if self.current() else orders
        if not combined.groupBy("last_update_id").count().where("count = 1").isEmpty():
            self.write(orders)
