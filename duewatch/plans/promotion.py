"""Retrain the delay model and promote the challenger only if it outperforms the serving model on recent orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from duewatch.columns import FEATURES, LABEL, PURCHASED_AT
from duewatch.features.baselines import build_feature_table
from duewatch.models.bundle import Bundle, ModelStore, write_bundle
from duewatch.models.classifiers import compute_test_metrics, score_with_models
from duewatch.models.selection import select_model
from duewatch.operators.metrics import QUALITY_SCHEMA
from duewatch.orders.labels import latest_purchase
from duewatch.plans.master import StoredMaster
from duewatch.session import run_concurrently
from duewatch.sources.files import StoredPath
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.scratch import materialize

_TRIAL_FILE = "trial.json"
_TRIAL_SCHEMA = f"""
    role string, model string, source_rows bigint, trial_rows bigint, trial_late bigint,
    true_positives bigint, false_positives bigint, {QUALITY_SCHEMA}, is_active boolean
"""
_ZERO_DEFAULT_METRICS = (
    "trial_rows",
    "trial_late",
    "true_positives",
    "false_positives",
    "precision",
    "recall",
    "f1",
)


def _with_trial_flag(master: StoredMaster, trial_days: int) -> DataFrame:
    orders = master.read("is_exported")
    cutoff = latest_purchase(orders) - expr(f"INTERVAL {trial_days * 24} HOURS")
    is_trial = expr("NOT is_exported AND dias_retraso IS NOT NULL") & (
        col(PURCHASED_AT) >= cutoff
    )
    flagged = orders.select(
        "order_id", *FEATURES, LABEL, is_trial.eqNullSafe(True).alias("on_trial")
    )
    return materialize(flagged, "trial")


def _evaluate_on_trial(role: str, bundle: Bundle, holdout: DataFrame) -> dict:
    scored = score_with_models(
        [bundle.model], build_feature_table(holdout, bundle.lookups.baselines)
    )
    row = (
        compute_test_metrics(scored, ["model"])
        .selectExpr("*", "test_rows AS trial_rows", "test_late AS trial_late")
        .first()
    )
    metrics = row.asDict() if row else dict.fromkeys(_ZERO_DEFAULT_METRICS, 0)
    return {
        "role": role,
        "model": bundle.model.name,
        "source_rows": bundle.source_rows,
        **metrics,
    }


def promote_model(
    spark: SparkSession, master_dir: str, bundle_dir: str, trial_days: int = 14
) -> DataFrame:
    """Retrain on the refreshed master and promote the new model only if it has a higher F1 on the trial orders.

    Trial orders are resolved orders absent from the export, placed at most ``trial_days`` before the latest purchase.
    They are held out from training. The new model is stored as a version alongside the serving one, published
    atomically with both results and the promotion decision. A rerun on the same orders skips training and returns
    the recorded results.
    """
    store = ModelStore(spark, bundle_dir)
    orders = _with_trial_flag(StoredMaster(spark, master_dir), trial_days)
    checksum = orders.selectExpr(
        "concat_ws('-', count(*), hex(bit_xor(xxhash64(*))))"
    ).first()[0]

    def find_trial_record() -> dict | None:
        files = (
            StoredPath(spark, f"{version.location}/{_TRIAL_FILE}")
            for version in store.history()
        )
        return next(
            (
                t
                for t in (file.read_json() for file in files if file.exists())
                if t["orders"] == checksum
            ),
            None,
        )

    if not find_trial_record():
        serving_version = store.active()
        serving = Bundle.load(spark, serving_version.location)
        selection = select_model(orders.where("NOT on_trial"))
        next_version = store.latest().number + 1
        holdout = orders.where("on_trial")
        with store.publishing() as version_dir:
            write_bundle(
                spark,
                version_dir,
                selection.winner,
                selection.lookups,
                selection.held_out,
                selection.orders,
            )
            champion, challenger = run_concurrently(
                spark,
                lambda: _evaluate_on_trial("serving", serving, holdout)
                | {"version": serving_version.number},
                lambda: _evaluate_on_trial(
                    "retrained", Bundle.load(spark, version_dir), holdout
                )
                | {"version": next_version},
            )
            promoted = challenger["f1"] > champion["f1"]
            record = {
                "orders": checksum,
                "promoted": promoted,
                "results": [champion, challenger],
            }
            StoredPath(spark, f"{version_dir}/{_TRIAL_FILE}").write_json(record)
            store.record_choice(
                version_dir, next_version if promoted else serving_version.number
            )
    active_version = store.active().number
    results = (
        result | {"is_active": result["version"] == active_version}
        for result in find_trial_record()["results"]
    )
    return create_local_dataframe(spark, results, _TRIAL_SCHEMA)


def activate_model(spark: SparkSession, bundle_dir: str, version: int) -> None:
    """Make a stored version the serving model without retraining."""
    ModelStore(spark, bundle_dir).activate(version)
