"""Referential integrity checks: raw rows that the master table's joins drop, fill with nulls or would duplicate."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from duewatch.functions.expressions import alias_columns
from duewatch.sources.schemas import ORDER_DETAIL_TABLES
from duewatch.sources.tables import Tables


class SharedKey(NamedTuple):
    """A join key, the (source, target) table relationships to check on it, and per-table column name overrides."""

    column: str
    links: Sequence[tuple[str, str]]
    other_names: Mapping[str, str] = {}


SHARED_KEYS = (
    SharedKey(
        "order_id",
        [
            link
            for table in ORDER_DETAIL_TABLES
            for link in (("market_orders", table), (table, "market_orders"))
        ],
    ),
    SharedKey("customer_id", [("market_orders", "customers")]),
    SharedKey("product_id", [("order_items", "products")]),
    SharedKey("seller_id", [("order_items", "sellers")]),
    SharedKey("product_category_name", [("products", "category_translation")]),
    SharedKey(
        "geolocation_zip_code_prefix",
        [("customers", "geolocation"), ("sellers", "geolocation")],
        {"customers": "customer_zip_code_prefix", "sellers": "seller_zip_code_prefix"},
    ),
)


def _count_rows_per_key(tables: Tables, join_key: SharedKey) -> DataFrame:
    """Return one row per key value, including null, with a row count column for each table."""
    table_names = sorted({table for link in join_key.links for table in link})
    tagged_keys = (
        tables[name].selectExpr(
            f"{join_key.other_names.get(name, join_key.column)} AS key", f"{tag} AS tag"
        )
        for tag, name in enumerate(table_names)
    )
    count_exprs = {
        name: f"count_if(tag = {tag})" for tag, name in enumerate(table_names)
    }
    return (
        reduce(DataFrame.union, tagged_keys)
        .groupBy("key")
        .agg(*alias_columns(**count_exprs))
    )


def _link_metrics_sql(source: str, target: str) -> str:
    unmatched_sql = f"key IS NOT NULL AND {source} > 0 AND {target} = 0"
    return f"""struct(
        '{source}' AS from_table,
        '{target}' AS to_table,
        nvl(sum({source}), 0) AS from_rows,
        nvl(sum({source}) FILTER (WHERE key IS NULL), 0) AS null_keys,
        nvl(sum({source}) FILTER (WHERE {unmatched_sql}), 0) AS unmatched_rows,
        count_if({unmatched_sql}) AS unmatched_keys,
        nvl(max({target}) FILTER (WHERE key IS NOT NULL AND {source} > 0), 0) AS max_matches
    )"""


def audit_referential_integrity(tables: Tables) -> DataFrame:
    """Return one row per table relationship, with its null and unmatched key counts and its maximum fan-out.

    No joins are performed. All tables that share a join key are counted in one aggregation, which covers every
    relationship on that key and is insensitive to key skew.
    """
    audits = (
        _count_rows_per_key(tables, join_key)
        .agg(
            *alias_columns(
                links=f"array({', '.join(_link_metrics_sql(*link) for link in join_key.links)})"
            )
        )
        .selectExpr("inline(links)")
        for join_key in SHARED_KEYS
    )
    return reduce(DataFrame.union, audits)
