"""Detect unparseable, missing or out-of-sequence order dates, any of which can corrupt the late label."""

from pyspark.sql import DataFrame

from duewatch.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SHIPPED_AT,
)
from duewatch.functions.dates import parse_timestamp

# Maps each date column to the columns that must not be later than it.
_PRECEDING_DATES = {
    PURCHASED_AT: (),
    APPROVED_AT: (PURCHASED_AT,),
    SHIPPED_AT: (PURCHASED_AT, APPROVED_AT),
    DELIVERED_AT: (PURCHASED_AT, APPROVED_AT, SHIPPED_AT),
    ESTIMATED_DELIVERY: (PURCHASED_AT,),
}
_REQUIRED_DATES = (PURCHASED_AT, ESTIMATED_DELIVERY)


def _date_issue_sql(column: str) -> str:
    required_sql = "true" if column in _REQUIRED_DATES else "order_status = 'delivered'"
    out_of_order_sql = (
        " OR ".join(
            f"parsed_{column} < parsed_{prior}" for prior in _PRECEDING_DATES[column]
        )
        or "false"
    )
    problem_sql = f"""
        CASE WHEN {column} IS NULL THEN if({required_sql}, 'missing', NULL)
             WHEN parsed_{column} IS NULL THEN 'unreadable'
             WHEN {out_of_order_sql} THEN 'out_of_order' END
    """
    return f"struct('{column}' AS column_name, {problem_sql} AS problem, {column} AS raw_value)"


def with_timeline_reasons(orders: DataFrame) -> DataFrame:
    """Add a ``reasons`` array to raw orders, with the column name, problem and raw value of each invalid date."""
    issues_sql = ", ".join(_date_issue_sql(column) for column in _PRECEDING_DATES)
    return orders.withColumns(
        {f"parsed_{column}": parse_timestamp(column) for column in _PRECEDING_DATES}
    ).selectExpr(
        *orders.columns,
        f"filter(array({issues_sql}), finding -> finding.problem IS NOT NULL) AS reasons",
    )


def quarantine_orders(orders: DataFrame, output_dir: str) -> DataFrame:
    """Write every order unchanged to ``checked_orders/verdict=clean`` or ``checked_orders/verdict=quarantined``.

    Both folders come from one pass and one commit, so no order can land in both or in neither. Returns the
    quarantined orders' problems, one row each.
    """
    output_path = f"{output_dir}/checked_orders"
    validated = with_timeline_reasons(orders).selectExpr(
        "*", "if(size(reasons) = 0, 'clean', 'quarantined') AS verdict"
    )
    validated.write.parquet(output_path, mode="overwrite", partitionBy="verdict")
    stored_orders = orders.sparkSession.read.schema(validated.schema).parquet(
        output_path
    )
    return stored_orders.where("verdict = 'quarantined'").selectExpr(
        "order_id", "inline(reasons)"
    )
