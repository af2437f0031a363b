"""Rule-based baselines that need no training and that a model should outperform."""

from pyspark.sql import DataFrame

from duewatch.columns import CATEGORY, LABEL, ROUTE
from duewatch.operators.metrics import compute_classification_metrics
from duewatch.operators.ranking import mark_best
from duewatch.reports.measures import measure_columns
from duewatch.sources.scratch import materialize_with_totals

# Each rule groups orders by these columns and scores an order with its group's late rate.
RULES = {"route": ROUTE, "category": (CATEGORY,), "month": ("purchase_month",)}


def compare_rules(master: DataFrame) -> DataFrame:
    """Return confusion counts and metrics per rule, predicting late when a score exceeds the overall late rate.

    All orders in a group share a score, so the metrics are derived from group counts computed in a single pass.
    """
    rule_keys_sql = ", ".join(
        f"({position}, '{name}', array({', '.join(f'string({column})' for column in columns)}))"
        for position, (name, columns) in enumerate(RULES.items())
    )
    group_stats, totals = materialize_with_totals(
        master.selectExpr(
            LABEL, f"inline(array({rule_keys_sql})) AS (position, scorer, member_of)"
        )
        .groupBy("position", "scorer", "member_of")
        .agg(*measure_columns("orders", "late_orders", "late_rate")),
        "rule-groups",
        late_rate="nvl(sum(late_orders) / sum(orders), 0)",
    )
    predicted_late = f"late_rate > {totals.late_rate}D"
    metrics = compute_classification_metrics(
        group_stats,
        ["position", "scorer"],
        "late_rate",
        predicted_late,
        positives="late_orders",
        cases="orders",
    )
    return mark_best(metrics, ["-f1", "position"]).drop("position")
