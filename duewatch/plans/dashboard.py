"""Publish the tables behind the delay dashboard."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import CATEGORY
from duewatch.features.encoding import get_categorical_domains
from duewatch.functions.display import format_count, format_percent, format_title
from duewatch.models.bundle import read_model_name
from duewatch.plans.master import read_master
from duewatch.reports.categories import lowest_rated
from duewatch.reports.overview import label_balance
from duewatch.reports.states import late_rate_ranking
from duewatch.session import run_concurrently
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.scratch import store

_SUMMARY_SCHEMA = """
    orders bigint, late_rate double, state_rows bigint, worst_state string,
    category_rows bigint, lowest_rated_category string, choice_rows bigint, model string
"""


def _publish_report(report: DataFrame, location: str, *agg_exprs: str) -> tuple:
    """Write a report and return its row count and ``agg_exprs`` values, computed from the written data."""
    return tuple(store(report, location).selectExpr("count(*)", *agg_exprs).first())


def _top_ranked_sql(column: str) -> str:
    return f"min_by({column}, rank)"


def publish_dashboard(
    spark: SparkSession, master_dir: str, bundle_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite both chart tables and the feature domains, then write and return the ``headline`` row."""
    model_name = read_model_name(spark, bundle_dir)
    master = read_master(spark, master_dir)
    balance, states, categories, domains = run_concurrently(
        spark,
        lambda: label_balance(master).select("orders", "late_rate").first(),
        lambda: _publish_report(
            late_rate_ranking(master),
            f"{output_dir}/state_delay",
            _top_ranked_sql("customer_state"),
        ),
        lambda: _publish_report(
            lowest_rated(master),
            f"{output_dir}/lowest_rated_categories",
            _top_ranked_sql(CATEGORY),
        ),
        lambda: _publish_report(
            get_categorical_domains(master), f"{output_dir}/feature_domains"
        ),
    )
    summary = create_local_dataframe(
        spark, [[*balance, *states, *categories, *domains, model_name]], _SUMMARY_SCHEMA
    ).select(
        "orders",
        format_count("orders").alias("orders_text"),
        "late_rate",
        format_percent("late_rate").alias("late_rate_text"),
        "state_rows",
        "category_rows",
        "choice_rows",
        "worst_state",
        "lowest_rated_category",
        format_title("model").alias("active_model"),
    )
    return store(summary, f"{output_dir}/headline")
