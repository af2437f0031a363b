"""Batch scoring with the stored model. These jobs only run inference, and each run overwrites its previous output."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.functions.risk import LOW
from duewatch.models.bundle import load_bundle
from duewatch.plans.master import read_master
from duewatch.scoring.answers import (
    predict_quotes,
    predict_requests,
    triage_open_orders,
)
from duewatch.scoring.outcomes import compute_approval_outcomes, summarize_outcomes
from duewatch.scoring.requests import parse_requests, quarantine_requests
from duewatch.session import run_concurrently
from duewatch.sources.files import StoredPath
from duewatch.sources.scratch import materialize, store
from duewatch.sources.tables import Tables, read_checked_table

REQUEST_OUTPUTS = ("request_scores", "quarantined_requests")


def score_request_table(
    spark: SparkSession, bundle_dir: str, requests_dir: str, output_dir: str
) -> DataFrame:
    """Write the scores and input features of valid requests to ``request_scores``, and quarantine invalid ones."""
    requests = read_checked_table(spark, "risk_requests", requests_dir)
    bundle, parsed_requests = run_concurrently(
        spark,
        lambda: load_bundle(spark, bundle_dir),
        lambda: materialize(parse_requests(requests), "requests"),
    )
    scores, _ = run_concurrently(
        spark,
        lambda: store(
            predict_requests(parsed_requests, bundle), f"{output_dir}/request_scores"
        ),
        lambda: quarantine_requests(parsed_requests, output_dir),
    )
    return scores


def score_quote_table(
    spark: SparkSession, bundle_dir: str, quotes_dir: str, output_dir: str
) -> DataFrame:
    """Write the prediction for each quote to ``quote_scores``."""
    quotes = read_checked_table(spark, "risk_quotes", quotes_dir)
    return store(
        predict_quotes(quotes, load_bundle(spark, bundle_dir)),
        f"{output_dir}/quote_scores",
    )


def list_follow_ups(
    spark: SparkSession, bundle_dir: str, master_dir: str, output_dir: str
) -> DataFrame:
    """Write all open orders to ``open_order_scores``, and those of medium or high risk to ``follow_ups``."""
    triaged_orders = triage_open_orders(
        read_master(spark, master_dir), load_bundle(spark, bundle_dir)
    )
    scores = store(triaged_orders, f"{output_dir}/open_order_scores")
    store(scores.where(f"risk_level != '{LOW.name}'"), f"{output_dir}/follow_ups")
    return scores


def review_approval_scores(
    spark: SparkSession,
    bundle_dir: str,
    tables_dir: str,
    updates_dir: str,
    output_dir: str,
) -> DataFrame:
    """Write the outcome of each new order's approval-time score to ``approval_outcomes``, plus a JSON summary."""
    updates = read_checked_table(spark, "order_updates", updates_dir)
    evaluated_orders = compute_approval_outcomes(
        Tables(spark, tables_dir), updates, load_bundle(spark, bundle_dir)
    )
    outcomes = store(evaluated_orders, f"{output_dir}/approval_outcomes")
    StoredPath(spark, f"{output_dir}/approval_outcomes.json").write_json(
        summarize_outcomes(outcomes).first().asDict()
    )
    return outcomes
