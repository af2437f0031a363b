"""Reproducible stratified splits, and class weights that correct for the imbalance of late and on-time orders."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from duewatch.columns import LABEL, SEED
from duewatch.functions.expressions import alias_columns
from duewatch.operators.sampling import StratifiedSplit, compute_stratified_split

TRAIN_ROWS = "split = 'train'"
TEST_ROWS = "split = 'test'"


def stratified_holdout(
    orders: DataFrame, test_percent: int = 20, seed: int = SEED
) -> StratifiedSplit:
    """Hold out exactly ``test_percent`` percent of the orders (rounded up), stratified by label."""

    def compute_test_sizes(class_counts: Counter[int]) -> dict[int, list[int]]:
        total = class_counts.total()
        test_count = (total * test_percent + 99) // 100
        late_count = (
            (2 * test_count * class_counts[1] + total) // (2 * total) if total else 0
        )
        return {0: [test_count - late_count], 1: [late_count]}

    return compute_stratified_split(orders, "order_id", LABEL, compute_test_sizes, seed)


def with_split(orders: DataFrame, holdout: StratifiedSplit) -> DataFrame:
    """Add a ``split`` column: ``test`` for holdout orders and ``train`` otherwise."""
    return orders.withColumn(
        "split", when(holdout.part() == 0, "test").otherwise("train")
    )


def with_fold(orders: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` column. Each class is split evenly, with any remainder assigned to the first folds."""

    def compute_fold_boundaries(class_counts: Counter[int]) -> dict[int, list[int]]:
        return {
            label: [
                count // num_folds * fold + min(fold, count % num_folds)
                for fold in range(1, num_folds)
            ]
            for label, count in class_counts.items()
        }

    return orders.withColumn(
        "fold",
        compute_stratified_split(
            orders, "order_id", LABEL, compute_fold_boundaries, seed
        ).part()
        + 1,
    )


def count_by_class(orders: DataFrame) -> Counter[int]:
    """Count on-time (0) and late (1) orders."""
    return Counter(dict(orders.groupBy(LABEL).count().collect()))


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return sample weights that give each class the same total weight and sum to the row count."""
    class_total_expr = f"{sum(class_counts.values())} / {len(class_counts)}"
    return expr(
        f"{class_total_expr} / if({LABEL} = 1, {class_counts.get(1, 0)}, {class_counts.get(0, 0)})"
        if class_counts
        else "1D"
    )


def class_weights(train: DataFrame) -> DataFrame:
    """Return the row count, sample weight and total weight of each class in the training set."""
    class_counts = count_by_class(train)
    agg_exprs = alias_columns(
        class_rows="count(*)",
        train_rows=f"{class_counts.total()}L",
        weight="max(weight)",
        total_weight="sum(weight)",
    )
    return (
        train.withColumn("weight", balanced_weight(class_counts))
        .groupBy(LABEL)
        .agg(*agg_exprs)
    )
