"""Fit the candidate models and select the best on a single holdout set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from duewatch.columns import NUMERIC_FEATURES
from duewatch.errors import InputError
from duewatch.features.baselines import build_feature_table
from duewatch.features.lookups import Lookups, build_lookups
from duewatch.features.splits import (
    TEST_ROWS,
    TRAIN_ROWS,
    count_by_class,
    stratified_holdout,
    with_split,
)
from duewatch.models.classifiers import (
    DelayModel,
    FitLimits,
    select_best_candidate,
    fit_classifiers,
    compute_test_metrics,
    score_with_models,
)
from duewatch.operators.metrics import QUALITY_SCHEMA
from duewatch.operators.sampling import StratifiedSplit
from duewatch.session import run_concurrently
from duewatch.sources.local import create_local_dataframe

_COMPARISON_SCHEMA = f"""
    model string, train_rows bigint, test_rows bigint, test_late bigint,
    true_positives bigint, false_positives bigint, {QUALITY_SCHEMA}, is_best boolean
"""


@dataclass(frozen=True)
class ModelSelection:
    """The selected model, the lookups it needs for scoring, and the test metrics of every candidate."""

    winner: DelayModel
    lookups: Lookups
    held_out: StratifiedSplit
    orders: int
    quality: dict[str, Row]

    def comparison(self, spark: SparkSession) -> DataFrame:
        """Return one row of test metrics per candidate."""
        rows = (
            metrics.asDict()
            | {
                "train_rows": self.orders - metrics.test_rows,
                "is_best": name == self.winner.name,
            }
            for name, metrics in self.quality.items()
        )
        return create_local_dataframe(spark, rows, _COMPARISON_SCHEMA)


def select_model(master: DataFrame, limits: FitLimits = FitLimits()) -> ModelSelection:
    """Select the best candidate on a 20% holdout of a materialized master table, without refitting it.

    The imputation medians include the test rows, and the same rows are used for selection and evaluation, so the
    selected model's metrics are slightly optimistic. ``validation.backtest`` avoids both sources of leakage.
    """
    class_counts, lookups, holdout = run_concurrently(
        master.sparkSession,
        lambda: count_by_class(master),
        lambda: build_lookups(master),
        lambda: stratified_holdout(master),
    )
    if min(class_counts[0], class_counts[1]) < 2:
        raise InputError(
            f"Training needs two orders of each class, but has {class_counts[1]} late and {class_counts[0]} on time."
        )
    empty_features = [
        name for name in NUMERIC_FEATURES if lookups.baselines[name] is None
    ]
    if empty_features:
        raise InputError(
            f"Training needs a value for every feature, but {', '.join(empty_features)} has none."
        )

    split_df = with_split(build_feature_table(master, lookups.baselines), holdout)
    models = {
        model.name: model
        for model in fit_classifiers(split_df.where(TRAIN_ROWS), limits=limits)
    }
    metric_rows = compute_test_metrics(
        score_with_models(list(models.values()), split_df.where(TEST_ROWS)), ["model"]
    ).collect()
    metrics_by_model = dict.fromkeys(models) | {row.model: row for row in metric_rows}
    best_name = select_best_candidate(
        {name: row.f1 for name, row in metrics_by_model.items()}
    )
    return ModelSelection(
        models[best_name], lookups, holdout, class_counts.total(), metrics_by_model
    )
