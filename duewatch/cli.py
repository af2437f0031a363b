"""Command-line interface. A job's ``*_dir`` parameters map to ``--*-dir`` options and numeric ones to ``--set``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duewatch.errors import InputError
from duewatch.features import queries as feature_queries
from duewatch.features.distances import (
    estimate_median_distances,
    write_distance_sketches,
)
from duewatch.models import queries as model_queries
from duewatch.models.bundle import read_serving_routes
from duewatch.orders import queries as order_queries
from duewatch.parameters import get_numeric_defaults, bind_parameters
from duewatch.plans import queries as plan_queries
from duewatch.plans.backfill import MonthlyMaster, summarize_periods
from duewatch.plans.dashboard import publish_dashboard
from duewatch.plans.flow import run_flow
from duewatch.plans.ingest import Exports, ingest_exports, profile_columns
from duewatch.plans.master import build_master, read_master, refresh_master
from duewatch.plans.promotion import activate_model, promote_model
from duewatch.plans.reports import REPORTS, deliver_reports, get_report
from duewatch.plans.scoring import (
    list_follow_ups,
    review_approval_scores,
    score_quote_table,
    score_request_table,
)
from duewatch.plans.training import calibrate_model, train_model
from duewatch.plans.updates import record_order_history, upsert_orders
from duewatch.quality import queries as quality_queries
from duewatch.reports import queries as report_queries
from duewatch.scoring import queries as scoring_queries
from duewatch.session import build_session
from duewatch.sources.scratch import store
from duewatch.sources.tables import read_checked_table
from duewatch.streaming.arrivals import Pace
from duewatch.streaming.centroids import start_centroids
from duewatch.streaming.orders import start_new_order_scoring, start_state_delay
from duewatch.streaming.requests import start_request_health, start_request_scoring
from duewatch.streaming.reviews import start_late_bad_reviews


def _ingest(spark: SparkSession, exports: Exports, tables_dir: str) -> DataFrame:
    """Load the nine CSV exports into typed tables and profile every column."""
    return profile_columns(ingest_exports(spark, exports, tables_dir))


def _backfill(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    months: list[str],
    only_missing: bool,
    months_per_job: int,
) -> DataFrame:
    """Backfill the master table, partitioned by purchase month."""
    monthly_master = MonthlyMaster(spark, tables_dir, output_dir)
    monthly_master.write(months, only_missing, months_per_job)
    return summarize_periods(monthly_master.read())


def _sketch_distances(
    spark: SparkSession, master_dir: str, output_dir: str, months: list[str] | None
) -> DataFrame:
    """Build route distance sketches for the given months and estimate medians from all stored sketches."""
    return estimate_median_distances(
        write_distance_sketches(read_master(spark, master_dir), output_dir, months)
    )


def _record_history(
    spark: SparkSession, orders_dir: str, updates_dir: str, output_dir: str
) -> DataFrame:
    """Merge a batch of updates into the order history table, which is initialized from the export."""
    updates = read_checked_table(spark, "order_updates", updates_dir)
    return record_order_history(
        read_checked_table(spark, "market_orders", orders_dir), [updates], output_dir
    )


def _upsert_orders(
    spark: SparkSession, orders_dir: str, updates_dir: str, output_dir: str
) -> DataFrame:
    """Upsert a batch of updates into the orders table, which is initialized from the export."""
    updates = read_checked_table(spark, "order_updates", updates_dir)
    return upsert_orders(
        read_checked_table(spark, "market_orders", orders_dir), [updates], output_dir
    )


def _refresh_master(
    spark: SparkSession, tables_dir: str, updates_dir: str, master_dir: str
) -> DataFrame:
    """Apply a batch of updates to the master table, building it first if it does not exist."""
    return refresh_master(
        spark,
        tables_dir,
        read_checked_table(spark, "order_updates", updates_dir),
        master_dir,
    )


def _watch_requests(
    spark: SparkSession,
    bundle_dir: str,
    input_dir: str,
    output_dir: str,
    progress_dir: str,
    pace: Pace,
) -> StreamingQuery:
    """Start the stream that updates the scoring service's hourly health table."""
    return start_request_health(
        spark,
        read_serving_routes(spark, bundle_dir),
        input_dir,
        output_dir,
        progress_dir,
        pace,
    )


JOBS = {
    "run": run_flow,
    "ingest": _ingest,
    "build-master": build_master,
    "refresh-master": _refresh_master,
    "backfill": _backfill,
    "upsert-orders": _upsert_orders,
    "record-history": _record_history,
    "sketch-distances": _sketch_distances,
    "deliver-reports": deliver_reports,
    "train": train_model,
    "promote": promote_model,
    "activate": activate_model,
    "calibrate": calibrate_model,
    "score-requests": score_request_table,
    "score-quotes": score_quote_table,
    "list-follow-ups": list_follow_ups,
    "review-approvals": review_approval_scores,
    "publish-dashboard": publish_dashboard,
}
STREAMS = {
    "stream-request-scores": start_request_scoring,
    "stream-request-health": _watch_requests,
    "stream-state-delay": start_state_delay,
    "stream-order-scores": start_new_order_scoring,
    "stream-centroids": start_centroids,
    "stream-bad-reviews": start_late_bad_reviews,
}
QUERIES = {
    name: function
    for module in (
        order_queries,
        report_queries,
        quality_queries,
        feature_queries,
        model_queries,
        scoring_queries,
        plan_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# CLI options for job parameters other than directories and those with numeric defaults.
_OPTIONS = {
    "exports": {
        "--raw-dir": {"help": "holds TABLE.csv for each table that is given no path"},
        "--export": {"action": "append", "default": [], "metavar": "TABLE=PATH"},
        "--single-line": {
            "nargs": "+",
            "default": [],
            "metavar": "TABLE",
            "help": "has one record per line",
        },
    },
    "wanted": {
        "--report": {
            "action": "append",
            "nargs": "+",
            "required": True,
            "metavar": ("NAME", "NAME=VALUE"),
        }
    },
    "pace": {
        "--files-per-batch": {"type": int, "default": Pace.files_per_batch},
        "--interval": {
            "help": "such as '1 minute'; by default, end once all files are done"
        },
        "--state-partitions": {
            "type": int,
            "help": "by default, spark.sql.shuffle.partitions",
        },
    },
    "months": {
        "--months": {"nargs": "+", "metavar": "YYYY-MM", "help": "all by default"}
    },
    "only_missing": {
        "--only-missing": {
            "action": "store_true",
            "help": "skip the months that are complete",
        }
    },
    "months_per_job": {
        "--months-per-job": {"type": int, "help": "commit this many months at a time"}
    },
    "version": {"--version": {"type": int, "required": True}},
}


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    if malformed := [pair for pair in pairs if "=" not in pair]:
        raise InputError(f"Write {malformed[0]} as NAME=VALUE.")
    return dict(pair.split("=", 1) for pair in pairs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duewatch", description="Late-delivery analytics and early warning."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.set_defaults(set=[])
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    set_kwargs = {
        "nargs": "+",
        "action": "extend",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    for name, job in (JOBS | STREAMS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name.endswith("_dir"):
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, required=parameter.default is parameter.empty
                )
            for flag, flag_kwargs in _OPTIONS.get(parameter.name, {}).items():
                subparser.add_argument(flag, **flag_kwargs)
        if defaults := get_numeric_defaults(job):
            subparser.add_argument(
                "--set",
                **set_kwargs,
                help=" ".join(f"{key}={value}" for key, value in defaults.items()),
            )

    for name, choices, source_flag, summary in (
        ("report", REPORTS, "--master-dir", "Run a report on the stored master."),
        (
            "query",
            QUERIES,
            "--tables-dir",
            "Answer one question straight from the raw tables.",
        ),
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "name", choices=choices, metavar="NAME", help=", ".join(sorted(choices))
        )
        subparser.add_argument(source_flag, required=True)
        subparser.add_argument(
            "--output-dir",
            help="keep the result there as NAME.parquet, with any side outputs",
        )
        subparser.add_argument(
            "--set", **set_kwargs, help="such as limit=25 min_orders=5"
        )
    return parser


def _resolve_job_argument(name: str, options: argparse.Namespace) -> object:
    if name == "exports":
        return Exports(
            options.raw_dir, _parse_key_value_pairs(options.export), options.single_line
        )
    if name == "wanted":
        return {
            report: _parse_key_value_pairs(parameters)
            for report, *parameters in options.report
        }
    if name == "pace":
        return Pace(options.files_per_batch, options.interval, options.state_partitions)
    return getattr(options, name)


def _run(spark: SparkSession, options: argparse.Namespace) -> object:
    parameters = _parse_key_value_pairs(options.set)
    if job := (JOBS | STREAMS).get(options.command):
        arg_names = (
            name
            for name in inspect.signature(job).parameters
            if name.endswith("_dir") or name in _OPTIONS
        )
        job_kwargs = {name: _resolve_job_argument(name, options) for name in arg_names}
        result = bind_parameters(options.command, job, parameters)(spark, **job_kwargs)
        return result.awaitTermination() if options.command in STREAMS else result
    if options.command == "report":
        result = get_report(options.name, parameters)(
            read_master(spark, options.master_dir)
        )
    else:
        query = QUERIES[options.name]
        output_kwargs = (
            {"output_dir": options.output_dir}
            if "output_dir" in inspect.signature(query).parameters
            else {}
        )
        result = bind_parameters(options.name, query, parameters)(
            spark, options.tables_dir, **output_kwargs
        )
    return (
        store(result, f"{options.output_dir}/{options.name}.parquet")
        if options.output_dir
        else result
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 2 if an input is missing or invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duewatch").setLevel(logging.INFO)
    try:
        result = _run(build_session(), options)
    except InputError as error:
        print(f"duewatch: {error}", file=sys.stderr)
        return 2
    if isinstance(result, DataFrame) and options.show:
        result.show(options.show, truncate=40)
    return 0
