"""Registry of reports on the master table, and their CSV export with caller-supplied parameters."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duewatch.errors import InputError
from duewatch.features import diagnostics
from duewatch.models.rules import compare_rules
from duewatch.models.validation import backtest
from duewatch.parameters import bind_parameters
from duewatch.plans.ingest import Exports, ingest_exports
from duewatch.plans.master import build_master
from duewatch.reports import (
    buyers,
    categories,
    forecast,
    fulfilment,
    overview,
    routes,
    sellers,
    states,
)
from duewatch.session import run_concurrently
from duewatch.sources.csv_files import write_csv
from duewatch.sources.scratch import materialize

REPORTS = {
    "target_balance": overview.label_balance,
    "delay_cube": overview.late_rate_cube,
    "category_stats": categories.category_figures,
    "top_risk_categories": categories.most_often_late,
    "lowest_rated_categories": categories.lowest_rated,
    "category_risk": categories.risk_ranking,
    "state_delay": states.late_rate_ranking,
    "monthly_delay_trend": states.monthly_trend,
    "daily_open_backlog": states.daily_backlog,
    "route_delay_ranking": routes.late_rate_ranking,
    "route_rolling_late_rate": routes.rolling_late_rate,
    "delivery_promise_by_route": routes.suggested_promises,
    "revised_delivery_dates": forecast.revised_dates,
    "seller_scorecard": sellers.scorecard,
    "seller_record_at_purchase": sellers.record_at_purchase,
    "fulfilment_stage_times": fulfilment.stage_times,
    "review_undelivered_orders": fulfilment.undelivered_orders,
    "repurchase_after_delay": buyers.return_rates,
    "feature_auc": diagnostics.separating_power,
    "late_rate_by_feature_decile": diagnostics.late_rate_by_decile,
    "approx_feature_quantiles": diagnostics.estimate_quantiles,
    "compare_rule_scorers": compare_rules,
    "backtest_by_quarter": backtest,
}


def get_report(
    name: str, parameters: Mapping[str, object]
) -> Callable[[DataFrame], DataFrame]:
    """Return the named report as a function of the master table. Omitted parameters keep their defaults."""
    if name not in REPORTS:
        raise InputError(
            f"There is no report {name}. Choose from {', '.join(sorted(REPORTS))}."
        )
    return bind_parameters(name, REPORTS[name], parameters)


def deliver_reports(
    spark: SparkSession,
    exports: Exports,
    wanted: Mapping[str, Mapping],
    processed_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Ingest the exports, build the master table once, and write each requested report to ``<name>.csv``.

    ``wanted`` maps report names to their parameters; both are validated before any data is read. A ranked report's
    part files are in rank order when sorted by file name.
    """
    reports = {
        name: get_report(name, parameters) for name, parameters in wanted.items()
    }
    master = build_master(
        spark, ingest_exports(spark, exports, processed_dir).folder, processed_dir
    )

    def write_report(name: str) -> DataFrame:
        df = materialize(reports[name](master), "report")
        write_csv(
            df.orderBy("rank") if "rank" in df.columns else df,
            f"{output_dir}/{name}.csv",
        )
        return df

    return dict(
        zip(
            reports,
            run_concurrently(spark, *(partial(write_report, name) for name in reports)),
        )
    )
