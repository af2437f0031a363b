"""Apply the order change feed to the current orders table and the order history table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from duewatch.orders.history import order_versions
from duewatch.orders.updates import (
    ORDER_VERSION,
    with_null_version,
    updates_to_order_rows,
    get_latest_updates,
)
from duewatch.sources.keyed_table import KeyedTable, LayeredTable
from duewatch.sources.scratch import temporary_table


def upsert_orders(
    exported_orders: DataFrame, batches: Iterable[DataFrame], output_dir: str
) -> DataFrame:
    """Upsert batches of updates into ``current_orders``, initialised from the export, and return the table.

    The latest update for an order replaces its entire row. Batches are atomic and idempotent and may arrive
    out of order, so an interrupted run can be completed by rerunning it.
    """
    orders_table = KeyedTable(
        exported_orders.sparkSession,
        f"{output_dir}/current_orders",
        "order_id",
        ORDER_VERSION,
    )
    if not orders_table.current():
        orders_table.replace(with_null_version(exported_orders))
    for updates in batches:
        orders_table.merge(get_latest_updates(updates))
    return orders_table.read()


def record_order_history(
    exported_orders: DataFrame, batches: Iterable[DataFrame], output_dir: str
) -> DataFrame:
    """Append batches of updates to ``order_history``, initialised from the export, and return each order's versions.

    Every distinct update is stored, including no-ops, because a late-arriving update may precede them.
    Batches are atomic and idempotent.
    """
    history_table = LayeredTable(
        exported_orders.sparkSession, f"{output_dir}/order_history", "order_id"
    )
    if not history_table.current():
        history_table.replace(with_null_version(exported_orders))
    for updates in batches:
        incoming = updates_to_order_rows(updates).distinct()
        with temporary_table(
            incoming.join(
                history_table.look_up(incoming), "last_update_id", "left_anti"
            )
        ) as new_rows:
            if not new_rows.isEmpty():
                history_table.append(new_rows)
    return order_versions(history_table.read())
