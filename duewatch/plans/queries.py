"""Entry points that run the batch jobs and model queries directly on a directory of raw tables.

Outputs are written to scratch space. To persist them, call the underlying jobs with your own output directories.
"""

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import UNKNOWN
from duewatch.models import thresholds
from duewatch.models.bundle import save_bundle
from duewatch.models.classifiers import compute_test_metrics
from duewatch.plans.backfill import MonthlyMaster, summarize_periods
from duewatch.plans.dashboard import publish_dashboard
from duewatch.plans.master import StoredMaster, build_master, refresh_master
from duewatch.plans.promotion import promote_model
from duewatch.plans.scoring import (
    list_follow_ups,
    review_approval_scores,
    score_quote_table,
    score_request_table,
)
from duewatch.plans.training import calibrate_model, publish_importances
from duewatch.plans.workspace import Workspace
from duewatch.scoring.answers import PREDICTION_COLUMNS
from duewatch.scoring.explanations import top_feature_effects
from duewatch.scoring.requests import impute_valid_requests, parse_requests
from duewatch.sources.scratch import new_scratch_path
from duewatch.sources.tables import Tables


def build_order_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the master table: one labelled row of 37 columns per order."""
    return build_master(spark, data_dir, new_scratch_path(spark, "master"))


def refresh_order_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the exported orders, then apply the change feed to it."""
    return refresh_master(
        spark,
        data_dir,
        Tables(spark, data_dir)["order_updates"],
        new_scratch_path(spark, "master"),
    )


def backfill_master_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill and the routine rewrite of the latest, still open month. Return monthly control totals."""
    monthly_master = MonthlyMaster(spark, data_dir, new_scratch_path(spark, "backfill"))
    monthly_master.write()
    monthly_master.write(
        [period for period in monthly_master.stored_periods() if period != UNKNOWN][-1:]
    )
    return summarize_periods(monthly_master.read())


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and GBT models and return their test metrics. The queries below use the best one."""
    return Workspace(spark, data_dir).train()


def promote_retrained_model(
    spark: SparkSession, data_dir: str, trial_days: int = 14
) -> DataFrame:
    """Retrain on the refreshed master table and compare with the stored model on recent orders held out from both."""
    workspace = Workspace.trained(spark, data_dir)
    champion = workspace.bundle()
    master_dir = new_scratch_path(spark, "master")
    bundle_dir = new_scratch_path(spark, "models")
    save_bundle(
        spark,
        bundle_dir,
        champion.model,
        champion.lookups,
        champion.held_out,
        champion.source_rows,
    )
    StoredMaster(spark, master_dir).start_from(StoredMaster(spark, workspace.folder))
    refresh_master(
        spark, data_dir, Tables(spark, data_dir)["order_updates"], master_dir
    )
    return promote_model(spark, master_dir, bundle_dir, trial_days)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's top 30 encoded features by importance."""
    model = Workspace.trained(spark, data_dir).bundle().model
    return publish_importances(spark, model, new_scratch_path(spark, "importance"))


def model_quality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's test metrics per customer state, since one state dominates the overall metrics."""
    return compute_test_metrics(
        Workspace.trained(spark, data_dir).scored_test_orders(), ["customer_state"]
    )


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and late held-out orders in each risk level."""
    return thresholds.summarize_risk_levels(
        Workspace.trained(spark, data_dir).scored_test_orders()
    )


def tune_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between missed delays and false alerts at each probability threshold."""
    return thresholds.compute_alert_curve(
        Workspace.trained(spark, data_dir).scored_test_orders()
    )


def choose_risk_bands_by_cost(
    spark: SparkSession,
    data_dir: str,
    costs: thresholds.FollowUpCosts = thresholds.FollowUpCosts(),
) -> DataFrame:
    """Find the two risk thresholds that minimise cost, and compare with the current ones and a no-action baseline."""
    return thresholds.optimize_thresholds(
        Workspace.trained(spark, data_dir).scored_test_orders(), costs
    )


def risk_bands_by_cost_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost thresholds for each of the planners' cost scenarios in ``follow_up_costs``."""
    workspace = Workspace.trained(spark, data_dir)
    return thresholds.optimize_thresholds_by_scenario(
        workspace.scored_test_orders(), workspace.tables["follow_up_costs"]
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw score and its probability calibrated to the observed late rate."""
    workspace = Workspace.trained(spark, data_dir)
    return calibrate_model(spark, workspace.folder, workspace.bundle_dir)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delay probability and risk level of each valid request."""
    workspace = Workspace.trained(spark, data_dir)
    requests_dir = workspace.tables.location("risk_requests")
    scores = score_request_table(
        spark, workspace.bundle_dir, requests_dir, new_scratch_path(spark, "scores")
    )
    return scores.select("request_id", *PREDICTION_COLUMNS)


def score_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delay probability and risk level of each quote (a planned order)."""
    workspace = Workspace.trained(spark, data_dir)
    quotes_dir = workspace.tables.location("risk_quotes")
    return score_quote_table(
        spark, workspace.bundle_dir, quotes_dir, new_scratch_path(spark, "scores")
    )


def score_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delay risk of each open order and recommend whether to monitor or prioritise it."""
    workspace = Workspace.trained(spark, data_dir)
    return list_follow_ups(
        spark, workspace.bundle_dir, workspace.folder, new_scratch_path(spark, "scores")
    )


def approval_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each new order's approval-time score to identify detected delays, missed delays and false alerts."""
    workspace = Workspace.trained(spark, data_dir)
    updates_dir = workspace.tables.location("order_updates")
    return review_approval_scores(
        spark,
        workspace.bundle_dir,
        data_dir,
        updates_dir,
        new_scratch_path(spark, "outcomes"),
    )


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features with the largest effect on each valid request's score."""
    workspace = Workspace.trained(spark, data_dir)
    bundle = workspace.bundle()
    imputed_requests = impute_valid_requests(
        parse_requests(workspace.tables["risk_requests"]), bundle.lookups
    )
    return top_feature_effects(
        imputed_requests, "request_id", bundle.model, bundle.lookups.baselines
    )


def publish_dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's chart tables and option lists, and return its summary row."""
    workspace = Workspace.trained(spark, data_dir)
    return publish_dashboard(
        spark,
        workspace.folder,
        workspace.bundle_dir,
        new_scratch_path(spark, "dashboard"),
    )
