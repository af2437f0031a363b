"""Train the delay model on the stored master table, and publish it with its metrics and reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import LABEL, PROBABILITY
from duewatch.features.splits import TEST_ROWS
from duewatch.functions.expressions import alias_columns
from duewatch.models.bundle import load_bundle, save_bundle, save_calibration
from duewatch.models.calibration import Calibration
from duewatch.models.classifiers import DelayModel, FitLimits
from duewatch.models.selection import ModelSelection, select_model
from duewatch.operators.metrics import QUALITY_METRICS
from duewatch.operators.ranking import top_n
from duewatch.plans.master import read_master
from duewatch.reports.categories import publish_risk_ranking
from duewatch.reports.overview import label_balance
from duewatch.session import run_concurrently
from duewatch.sources.csv_files import write_ranked_csv
from duewatch.sources.files import StoredPath

log = logging.getLogger(__name__)

BUNDLE = "bundle"
TRAINING_OUTPUTS = (
    BUNDLE,
    "metrics.json",
    "feature_importance.csv",
    "category_risk.csv",
)


def publish_importances(
    spark: SparkSession, model: DelayModel, output_dir: str, limit: int = 30
) -> DataFrame:
    """Write the model's most important encoded features to ``feature_importance.csv``, and return them."""
    top_features = top_n(model.importances(spark), ["-importance", "feature"], limit)
    write_ranked_csv(
        top_features, ["feature", "importance"], f"{output_dir}/feature_importance.csv"
    )
    return top_features.selectExpr(
        "rank", "feature", "importance", f"'{model.name}' AS model"
    )


def _publish_metrics(
    master: DataFrame, selection: ModelSelection, results_dir: str
) -> None:
    metrics = {
        "target_balance": label_balance(master).drop("orders").first().asDict(),
        "models": {
            name: {m: results[m] for m in QUALITY_METRICS}
            for name, results in selection.quality.items()
        },
        "best_model": selection.winner.name,
    }
    StoredPath(master.sparkSession, f"{results_dir}/metrics.json").write_json(metrics)
    log.info("Trained the delay model: %s", metrics)


def train_model(
    spark: SparkSession,
    master_dir: str,
    results_dir: str,
    limits: FitLimits = FitLimits(),
) -> DataFrame:
    """Train both candidate models on the master table, and publish the best one with its metrics and reports.

    ``TRAINING_OUTPUTS`` are overwritten only after both models are fitted and evaluated. Returns the model comparison.
    """
    master = read_master(spark, master_dir)
    selection = select_model(master, limits)
    best_model = selection.winner
    bundle_dir = f"{results_dir}/{BUNDLE}"
    run_concurrently(
        spark,
        lambda: save_bundle(
            spark,
            bundle_dir,
            best_model,
            selection.lookups,
            selection.held_out,
            selection.orders,
        ),
        lambda: _publish_metrics(master, selection, results_dir),
        lambda: publish_importances(spark, best_model, results_dir),
        lambda: publish_risk_ranking(master, results_dir),
    )
    return selection.comparison(spark)


def calibrate_model(spark: SparkSession, master_dir: str, bundle_dir: str) -> DataFrame:
    """Fit the stored model's probability calibration on its test split, save it, and apply it to all orders."""
    bundle = load_bundle(spark, bundle_dir)
    scored_orders = bundle.score_history(read_master(spark, master_dir))
    calibration = Calibration.fit(scored_orders.where(TEST_ROWS))
    save_calibration(spark, bundle, calibration)
    probability_columns = alias_columns(
        raw_probability=PROBABILITY, calibrated_probability=calibration.of(PROBABILITY)
    )
    return scored_orders.select("order_id", LABEL, "split", *probability_columns)
