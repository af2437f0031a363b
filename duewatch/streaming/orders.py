"""Streaming jobs over the order change feed: late delivery rate per state, and scoring of new orders.

Each micro-batch looks up only its own keys in the current version of the source tables. An update that arrives
before its order items is buffered and applied in the first micro-batch after they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duewatch.columns import FEATURES, LABEL
from duewatch.functions.expressions import alias_columns
from duewatch.models.bundle import load_bundle
from duewatch.orders.geography import mean_centroids
from duewatch.orders.labels import label_orders
from duewatch.orders.master import join_order_facts
from duewatch.orders.updates import (
    ORDER_VERSION,
    PendingOrderUpdates,
    with_null_version,
)
from duewatch.scoring.answers import predict_orders
from duewatch.session import run_concurrently
from duewatch.sources.keyed_table import KeyedTable
from duewatch.sources.schemas import SCHEMAS
from duewatch.sources.scratch import materialize, temporary_table
from duewatch.sources.source_index import SourceIndex
from duewatch.sources.tables import Tables
from duewatch.sources.versions import SnapshotTable
from duewatch.streaming.arrivals import Pace


def _create_source_index(
    tables: Tables, table_name: str, progress_dir: str, pace: Pace, *columns: str
) -> SourceIndex:
    """Create an index over the given columns of a table (all by default), keyed by the first column."""
    columns = columns or SCHEMAS[table_name].names
    return SourceIndex(
        tables,
        table_name,
        columns[0],
        columns,
        f"{progress_dir}/indexes",
        pace.bucket_bytes,
    )


def _compute_state_contributions(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the customer state and late label of each order that has at least one item."""
    labeled_orders = label_orders(orders).join(
        items.select("order_id").distinct(), "order_id", "left_semi"
    )
    return labeled_orders.join(customers, "customer_id", "left").select(
        "order_id", "customer_state", LABEL, *ORDER_VERSION
    )


def _aggregate_by_state(counts: DataFrame) -> DataFrame:
    return (
        counts.where("customer_state IS NOT NULL")
        .groupBy("customer_state")
        .agg(*alias_columns(orders="sum(orders)", late_orders="sum(late_orders)"))
        .where("orders > 0")
        .selectExpr("*", "late_orders / orders AS late_rate")
    )


def state_report_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the output table maintained by ``start_state_delay``."""
    return SnapshotTable(spark, f"{output_dir}/state_delay")


def start_state_delay(
    spark: SparkSession,
    tables_dir: str,
    input_dir: str,
    output_dir: str,
    progress_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain order count, late count and late rate per customer state, bootstrapped from the exported orders.

    The report is updated incrementally. A contributions table stores what each order adds to it, and a newer row
    retracts that contribution and adds its own. Each report snapshot is numbered with the contributions version
    written after it, so a replayed batch can tell whether its deltas have already been applied.
    """
    tables = Tables(spark, tables_dir)
    items = _create_source_index(tables, "order_items", progress_dir, pace, "order_id")
    customers = _create_source_index(
        tables, "customers", progress_dir, pace, "customer_id", "customer_state"
    )
    contributions = KeyedTable(
        spark,
        f"{progress_dir}/contributions",
        "order_id",
        ORDER_VERSION,
        pace.bucket_bytes,
    )
    pending_updates = PendingOrderUpdates(spark, f"{progress_dir}/waiting")
    report = state_report_table(spark, output_dir)
    if not contributions.current():
        contributions.replace(
            _compute_state_contributions(
                with_null_version(tables["market_orders"]),
                tables["order_items"],
                tables["customers"],
            )
        )
    if not report.current():
        initial_counts = contributions.read().selectExpr(
            "customer_state", "1 AS orders", f"{LABEL} AS late_orders"
        )
        report.write(_aggregate_by_state(initial_counts), contributions.latest().number)

    deltas_expr = f"""
        stack(2,
              customer_state,         1, {LABEL},
              stored.customer_state, -1, -stored.{LABEL}) AS (customer_state, orders, late_orders)
    """
    # Stage each batch's changes before applying them to either table. Otherwise a replay could read newer source
    # data and upsert contributions that the report does not include.
    staged_changes = SnapshotTable(spark, f"{progress_dir}/changes")

    def apply_staged_changes() -> None:
        version = staged_changes.latest().number
        changes = staged_changes.read()
        if not report.has_reached(version):
            deltas = contributions.newer_than_stored(changes).selectExpr(deltas_expr)
            report.write(
                _aggregate_by_state(
                    deltas.unionByName(report.read().drop("late_rate"))
                ),
                version,
            )
        contributions.merge(changes)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if staged_changes.has_reached(contributions.latest().number + 1):
            apply_staged_changes()
        with temporary_table(pending_updates.together_with(batch_df)) as updates:
            changes = _compute_state_contributions(
                updates, items.look_up(updates), customers.look_up(updates)
            )
            staged_changes.write(changes, contributions.latest().number + 1)
            apply_staged_changes()
            pending_updates.write(
                updates.join(staged_changes.read(), "order_id", "left_anti")
            )

    return pace.for_each_batch(
        pace.read(spark, "order_updates", input_dir), process_batch, progress_dir
    )


def new_order_scores_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table maintained by ``start_new_order_scoring``."""
    return KeyedTable(
        spark, f"{output_dir}/new_order_scores", "order_id", ORDER_VERSION
    )


def start_new_order_scoring(
    spark: SparkSession,
    bundle_dir: str,
    tables_dir: str,
    input_dir: str,
    output_dir: str,
    progress_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Score each order that is not yet in the export, and rescore it on every update.

    The model and centroids are loaded once at startup. Each score is upserted with its features and order
    version, so neither a late-arriving update nor a replayed batch can overwrite a newer score.
    """
    tables = Tables(spark, tables_dir)
    exported_orders = _create_source_index(
        tables, "market_orders", progress_dir, pace, "order_id"
    )
    items, payments, customers, sellers, products = (
        _create_source_index(tables, table_name, progress_dir, pace)
        for table_name in (
            "order_items",
            "order_payments",
            "customers",
            "sellers",
            "products",
        )
    )
    scores = new_order_scores_table(spark, output_dir)
    pending_updates = PendingOrderUpdates(spark, f"{progress_dir}/waiting")
    bundle, centroids = run_concurrently(
        spark,
        lambda: load_bundle(spark, bundle_dir),
        lambda: materialize(mean_centroids(tables["geolocation"]), "centroids"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_table(pending_updates.together_with(batch_df)) as updates:
            new_orders = updates.join(
                exported_orders.look_up(updates), "order_id", "left_anti"
            )
            with temporary_table(items.look_up(new_orders)) as order_items:
                batch_tables = tables.replacing(
                    market_orders=new_orders,
                    order_items=order_items,
                    order_payments=payments.look_up(order_items),
                    customers=customers.look_up(updates),
                    sellers=sellers.look_up(order_items),
                    products=products.look_up(order_items),
                )
                facts = join_order_facts(batch_tables, FEATURES, centroids)
                scores.merge(
                    predict_orders(
                        facts.selectExpr("order_id", *ORDER_VERSION, *FEATURES), bundle
                    )
                )
                pending_updates.write(
                    new_orders.join(
                        order_items.select("order_id").distinct(),
                        "order_id",
                        "left_anti",
                    )
                )

    return pace.for_each_batch(
        pace.read(spark, "order_updates", input_dir), process_batch, progress_dir
    )
