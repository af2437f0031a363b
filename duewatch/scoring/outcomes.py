"""Backtest of delay alerts: approval-time predictions for new orders against actual delivery outcomes."""

from pyspark.sql import DataFrame

from duewatch.columns import APPROVED_AT, FEATURES, PROBABILITY, ESTIMATED_DELIVERY
from duewatch.functions.dates import SECONDS_PER_HOUR, parse_timestamp
from duewatch.functions.expressions import alias_columns
from duewatch.functions.risk import LOW
from duewatch.models.bundle import Bundle
from duewatch.operators.changes import earliest_per_key
from duewatch.operators.metrics import precision_recall_f1
from duewatch.orders.labels import label_orders
from duewatch.orders.master import join_order_facts, filter_tables_to_orders
from duewatch.orders.updates import (
    ORDER_VERSION,
    updates_to_order_rows,
    get_latest_updates,
)
from duewatch.scoring.answers import predict_orders
from duewatch.sources.scratch import materialize
from duewatch.sources.tables import Tables

OUTCOMES = ("caught", "missed", "false_alert", "quiet", "unresolved")
_OUTCOME_SQL = f"""
    CASE WHEN dias_retraso > 0 THEN if(risk_level = '{LOW.name}', 'missed', 'caught')
         WHEN dias_retraso <= 0 THEN if(risk_level = '{LOW.name}', 'quiet', 'false_alert')
         ELSE 'unresolved' END AS outcome
"""


def compute_approval_outcomes(
    tables: Tables, updates: DataFrame, bundle: Bundle
) -> DataFrame:
    """Score each new order as of its first approved update and classify the prediction's outcome.

    Only orders that have line items and are absent from ``market_orders`` are included. ``notice_hours`` is the
    time from that update to the delivery estimate it carried. Medium and high risk levels count as alerts.
    """
    approved_updates = updates_to_order_rows(updates).where(
        parse_timestamp(APPROVED_AT).isNotNull()
    )
    first_approvals = earliest_per_key(
        approved_updates, "order_id", ORDER_VERSION
    ).join(tables["market_orders"], "order_id", "left_anti")
    order_facts = join_order_facts(
        filter_tables_to_orders(tables, materialize(first_approvals, "approvals")),
        FEATURES,
    )
    predictions = predict_orders(
        order_facts.select("order_id", *ORDER_VERSION, ESTIMATED_DELIVERY, *FEATURES),
        bundle,
    )
    actuals = label_orders(get_latest_updates(updates)).select(
        "order_id", "dias_retraso"
    )
    return predictions.join(actuals, "order_id").selectExpr(
        "order_id",
        "last_update_id AS scored_update_id",
        "last_updated_at AS scored_at",
        "customer_state",
        PROBABILITY,
        "risk_level",
        f"double(cast({ESTIMATED_DELIVERY} - last_updated_at AS decimal(20, 6))) / {SECONDS_PER_HOUR} AS notice_hours",
        "dias_retraso",
        _OUTCOME_SQL,
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return a single row of outcome counts, with alert precision, recall and F1 over resolved orders."""
    counts = outcomes.agg(
        *alias_columns(
            **{outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES}
        )
    )
    return counts.select(
        "*", *precision_recall_f1("caught", "caught + false_alert", "caught + missed")
    )
