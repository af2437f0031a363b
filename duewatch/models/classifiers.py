"""Training, scoring and evaluation of the two candidate classifiers."""

import math
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import LABEL, PROBABILITY
from duewatch.errors import InputError
from duewatch.features.encoding import MAX_INDICATORS, FEATURES_COL, Encoder
from duewatch.features.splits import balanced_weight, count_by_class
from duewatch.models.boosting import fit_boosted_trees
from duewatch.models.ensembles import build_binned_dataset
from duewatch.models.forest import fit_forest, predict_late_probability
from duewatch.operators.metrics import compute_classification_metrics
from duewatch.session import run_concurrently
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.scratch import cached

RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
PREDICTED_LATE = f"{PROBABILITY} > 0.5"


class ClassifierSpec(NamedTuple):
    fit: Callable[..., RandomForestClassificationModel | GBTClassificationModel]
    fitted: type[RandomForestClassificationModel | GBTClassificationModel]
    settings: Mapping[str, Any]


# Candidate classifiers and their hyperparameters. Ties in model selection go to the first entry.
CANDIDATES = {
    RANDOM_FOREST: ClassifierSpec(
        fit_forest,
        RandomForestClassificationModel,
        {
            "numTrees": 80,
            "maxDepth": 10,
            "minInstancesPerNode": 20,
            "featureSubsetStrategy": "sqrt",
        },
    ),
    GRADIENT_BOOSTING: ClassifierSpec(
        fit_boosted_trees,
        GBTClassificationModel,
        {"maxIter": 80, "stepSize": 0.07, "maxDepth": 3},
    ),
}

# Tree training runs one job per tree level. Below the minimum, task startup overhead outweighs the added
# parallelism; above the maximum, a task holds too many binned rows in memory.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 7_500, 250_000
_SMALL_FIT_TASKS = 8
# Loose upper bound on task size. Sampling depends on partitioning, so changing these values changes the trees.
_SLOT_BYTES = 8
_ROW_BYTES = 1_200
_MAX_TASK_BYTES = 800_000_000
# Feature vectors use several times the memory of binned rows, so only one concurrent fit caches them at a time.
_vectors_lock = threading.Lock()


@dataclass(frozen=True)
class FitLimits:
    """Training size limits. Exceeding ``max_indicators`` categorical values fails the fit instead of truncating.

    Tree training makes about 250 passes over the data. If ``max_fit_rows`` is not 0, it uses a deterministic
    sample of about that many rows. The encoding, baselines and metrics are still computed without sampling.
    """

    max_indicators: int = MAX_INDICATORS
    max_fit_rows: int = 0


@dataclass(frozen=True)
class DelayModel:
    """A fitted classifier and the encoder it was trained with."""

    name: str
    encoder: Encoder
    classifier: RandomForestClassificationModel | GBTClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add the unrounded late-delivery probability to a batch or streaming DataFrame with no missing features."""
        scored_df = self.classifier.transform(self.encoder.encode(df))
        scored_df = scored_df.withColumn(PROBABILITY, vector_to_array("probability")[1])
        return scored_df.selectExpr(*df.columns, PROBABILITY)

    def with_probability(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Like ``score``, for already encoded rows. Random forests have a setup cost here but are faster per row."""
        if isinstance(self.classifier, RandomForestClassificationModel):
            return encoded_df.withColumn(
                output_col,
                predict_late_probability(encoded_df.sparkSession, self.classifier),
            )
        scored_df = self.classifier.transform(encoded_df)
        return scored_df.select(
            *encoded_df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the normalized impurity-based importance of each encoded feature."""
        importances = self.classifier.featureImportances.toArray().tolist()
        return create_local_dataframe(
            spark,
            zip(self.encoder.slot_names, importances),
            "feature string, importance double",
        )


def repartition_for_training(
    df: DataFrame, row_count: int, num_features: int
) -> DataFrame:
    """Repartition evenly and sort within partitions so that a seeded fit is reproducible, even after executor loss.

    Spark samples per partition, so the partitioning must depend only on the data and not on the cluster.
    Wide feature vectors (large ``num_features``) get more partitions to bound the input size per task.
    """
    rows_per_task = min(
        _MAX_TASK_ROWS, _MAX_TASK_BYTES / (_ROW_BYTES + _SLOT_BYTES * num_features)
    )
    num_partitions = max(
        math.ceil(row_count / rows_per_task),
        min(_SMALL_FIT_TASKS, row_count // _MIN_TASK_ROWS),
        1,
    )
    return df.repartition(num_partitions, "order_id").sortWithinPartitions("order_id")


def fit_classifiers(
    train_df: DataFrame,
    model_names: Sequence[str] = tuple(CANDIDATES),
    limits: FitLimits = FitLimits(),
) -> list[DelayModel]:
    """Fit the named candidates concurrently on one binned, class-balanced copy of the training data."""
    spark = train_df.sparkSession
    class_counts, encoder = run_concurrently(
        spark,
        lambda: count_by_class(train_df),
        lambda: Encoder.fit(train_df, limits.max_indicators),
    )
    if 0 < limits.max_fit_rows < class_counts.total():
        train_df = train_df.where(
            f"pmod(xxhash64(order_id, 'fitted'), {class_counts.total()}) < {limits.max_fit_rows}"
        )
        class_counts = count_by_class(train_df)
    if len(class_counts) < 2:
        raise InputError(
            "A classifier needs both late and on-time orders to learn from."
        )
    partitioned_df = repartition_for_training(
        train_df, class_counts.total(), len(encoder.slot_names)
    )
    weighted_df = partitioned_df.withColumn("weight", balanced_weight(class_counts))

    with _vectors_lock, cached(
        encoder.encode(weighted_df).select(FEATURES_COL, LABEL, "weight")
    ) as examples_df:
        dataset = build_binned_dataset(examples_df)

    def fit_candidate(name: str) -> DelayModel:
        candidate = CANDIDATES[name]
        return DelayModel(name, encoder, candidate.fit(dataset, **candidate.settings))

    return run_concurrently(
        spark, *(partial(fit_candidate, name) for name in model_names)
    )


def _score_in_single_pass(
    encoder: Encoder, models: Sequence[DelayModel], df: DataFrame
) -> DataFrame:
    scored_df = encoder.encode(df)
    for index, model in enumerate(models):
        scored_df = model.with_probability(scored_df, f"{PROBABILITY}_{index}")
    stack_args = ", ".join(
        f"{PROBABILITY}_{index}, '{model.name}'" for index, model in enumerate(models)
    )
    return scored_df.selectExpr(
        *df.columns, f"stack({len(models)}, {stack_args}) AS ({PROBABILITY}, model)"
    )


def score_with_models(models: Sequence[DelayModel], df: DataFrame) -> DataFrame:
    """Score each row once per model, named in ``model``. Consecutive models with the same encoder share one pass."""
    by_encoder = groupby(models, lambda model: model.encoder)
    return reduce(
        DataFrame.union,
        (
            _score_in_single_pass(encoder, list(group), df)
            for encoder, group in by_encoder
        ),
    )


def compute_test_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute unweighted test metrics per group, including the ``test_rows`` and ``test_late`` counts."""
    return compute_classification_metrics(
        scored_df, group_cols, PROBABILITY, PREDICTED_LATE, LABEL
    ).selectExpr(
        "*",
        "true_positives + false_positives + false_negatives + true_negatives AS test_rows",
        "true_positives + false_negatives AS test_late",
    )


def select_best_candidate(f1_by_name: Mapping[str, float]) -> str:
    """Return the name of the candidate with the highest F1. Accuracy would be inflated by class imbalance."""
    return max(CANDIDATES, key=f1_by_name.__getitem__)
