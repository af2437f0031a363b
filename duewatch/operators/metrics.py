"""Exact binary classification metrics, computed for any number of scorers in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from duewatch.functions.expressions import alias_columns
from duewatch.operators.quantiles import compute_distribution

QUALITY_METRICS = ("precision", "recall", "f1", "roc_auc")
QUALITY_SCHEMA = ", ".join(f"{name} double" for name in QUALITY_METRICS)


def roc_auc(positives: str) -> Column:
    """Return an aggregate expression for ROC AUC over a score distribution from ``compute_distribution``.

    Uses the Mann-Whitney statistic with mid-ranks, so ties count as half and positive-negative pairs are never
    enumerated. The result is null if either class is absent.
    """
    positive_count = f"double(sum({positives}))"
    u_statistic = f"sum({positives} * (n_before + n / 2)) - {positive_count} * {positive_count} / 2"
    return expr(
        f"try_divide({u_statistic}, {positive_count} * (sum(n) - {positive_count}))"
    )


def precision_recall_f1(
    true_positives: str, predicted: str, actual: str
) -> list[Column]:
    """Compute precision, recall and F1 from counts of true, predicted and actual positives; 0 where undefined."""
    return alias_columns(
        precision=f"nvl(try_divide({true_positives}, {predicted}), 0)",
        recall=f"nvl(try_divide({true_positives}, {actual}), 0)",
        f1=f"nvl(try_divide(2 * ({true_positives}), ({predicted}) + ({actual})), 0)",
    )


def compute_classification_metrics(
    scored: DataFrame,
    groups: Sequence[str],
    score: str,
    predicted: str,
    positives: str,
    cases: str = "1",
) -> DataFrame:
    """Compute confusion matrix counts, precision, recall, F1 and ROC AUC per group.

    Each row represents ``cases`` observations, of which ``positives`` are positive. ``predicted`` is the SQL
    condition for a positive prediction.
    """
    score_distribution = compute_distribution(
        scored,
        groups,
        score,
        n=f"sum({cases})",
        actual=f"sum({positives})",
        flagged=f"sum(if({predicted}, {cases}, 0))",
        hits=f"sum(if({predicted}, {positives}, 0))",
    )
    counts = score_distribution.groupBy(*groups).agg(
        *alias_columns(
            true_positives="sum(hits)",
            false_positives="sum(flagged - hits)",
            false_negatives="sum(actual - hits)",
            true_negatives="sum(n - flagged - actual + hits)",
            roc_auc=roc_auc("actual"),
        )
    )
    metric_cols = precision_recall_f1(
        "true_positives",
        "true_positives + false_positives",
        "true_positives + false_negatives",
    )
    return counts.select(*counts.columns[:-1], *metric_cols, "roc_auc")
