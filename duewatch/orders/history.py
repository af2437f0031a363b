"""Order state history with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame

from duewatch.functions.expressions import alias_columns
from duewatch.operators.running import with_running_totals
from duewatch.sources.schemas import SCHEMAS
from duewatch.sources.scratch import materialize

_ORDER_STATE_SQL = f"struct({', '.join(SCHEMAS['market_orders'].names[1:])})"


def _numbered(df: DataFrame) -> DataFrame:
    """Add ``place``, a 1-based chronological row number per order, so self-joins can replace lag/lead windows."""
    running_counts = with_running_totals(
        df.selectExpr("*", "1 AS places"), ["order_id"], ["valid_from"], ["places"]
    )
    return materialize(
        running_counts.selectExpr(*df.columns, "int(places_before + 1) AS place"),
        "states",
    )


def order_versions(states: DataFrame) -> DataFrame:
    """Build one row per ``order_id`` and ``version`` from order rows with ``last_update_id`` and ``last_updated_at``.

    A row from the export has a null update id and timestamp and sorts first. Only the last update per timestamp is
    kept, and an unchanged state does not create a new version. ``valid_to`` is the next version's ``valid_from``.
    """
    snapshots = states.groupBy(
        "order_id", *alias_columns(valid_from="last_updated_at")
    ).agg(
        *alias_columns(
            update_id="max(last_update_id)",
            state=f"max_by({_ORDER_STATE_SQL}, struct(last_update_id))",
        )
    )
    snapshots = _numbered(snapshots)
    previous_states = snapshots.selectExpr(
        "order_id", "place + 1 AS place", "state AS previous"
    )
    changes = snapshots.join(previous_states, ["order_id", "place"], "left").where(
        "NOT state <=> previous"
    )
    versions = _numbered(changes.drop("place", "previous"))
    next_versions = versions.selectExpr(
        "order_id", "place - 1 AS place", "valid_from AS valid_to"
    )
    return versions.join(next_versions, ["order_id", "place"], "left").selectExpr(
        "order_id", "place AS version", "state.*", "update_id", "valid_from", "valid_to"
    )
