"""Model validation beyond a single holdout: k-fold cross-validation and out-of-time backtesting."""

import datetime
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from duewatch.columns import DELIVERED_AT, PURCHASED_AT
from duewatch.features.baselines import build_feature_table, compute_numeric_baselines
from duewatch.features.splits import count_by_class, with_fold
from duewatch.functions.dates import period_start
from duewatch.models.classifiers import (
    CANDIDATES,
    GRADIENT_BOOSTING,
    select_best_candidate,
    fit_classifiers,
    compute_test_metrics,
    score_with_models,
)
from duewatch.operators.metrics import QUALITY_SCHEMA
from duewatch.session import run_concurrently
from duewatch.sources.local import create_local_dataframe

_TEST_SCHEMA = f"test_rows bigint, test_late bigint, {QUALITY_SCHEMA}"
_FOLD_SCHEMA = (
    f"model string, fold int, train_rows bigint, {_TEST_SCHEMA}, is_best boolean"
)
_QUARTER_SCHEMA = (
    f"quarter_start date, train_rows bigint, train_late bigint, {_TEST_SCHEMA}"
)


def cross_validate(features: DataFrame, num_folds: int = 3) -> DataFrame:
    """Run k-fold cross-validation for each candidate; ``is_best`` marks the model with the highest mean F1.

    Folds run concurrently because each fit launches hundreds of short jobs that leave cores idle as they finish.
    """
    spark = features.sparkSession
    folds_df = with_fold(features, num_folds)

    def score_fold(fold: int) -> DataFrame:
        return score_with_models(
            fit_classifiers(folds_df.where(f"fold != {fold}")),
            folds_df.where(f"fold = {fold}"),
        )

    scored = run_concurrently(
        spark, *(partial(score_fold, fold) for fold in range(1, num_folds + 1))
    )
    results = compute_test_metrics(
        reduce(DataFrame.union, scored), ["model", "fold"]
    ).collect()
    best_name = select_best_candidate(
        {
            name: fmean(row.f1 for row in results if row.model == name)
            for name in CANDIDATES
        }
    )
    order_count = sum(row.test_rows for row in results if row.model == best_name)
    report = (
        row.asDict()
        | {"train_rows": order_count - row.test_rows, "is_best": row.model == best_name}
        for row in results
    )
    return create_local_dataframe(spark, report, _FOLD_SCHEMA)


def _backtest_quarter(orders: DataFrame, start: datetime.date) -> dict:
    train_df = orders.where(
        f"date({PURCHASED_AT}) < DATE '{start}' AND date({DELIVERED_AT}) < DATE '{start}'"
    )
    test_df = orders.where(f"quarter_start = DATE '{start}'")
    train_counts, test_counts, baselines = run_concurrently(
        orders.sparkSession,
        lambda: count_by_class(train_df),
        lambda: count_by_class(test_df),
        lambda: compute_numeric_baselines(train_df),
    )
    report = {
        "quarter_start": start,
        "train_rows": train_counts.total(),
        "train_late": train_counts[1],
        "test_rows": test_counts.total(),
        "test_late": test_counts[1],
    }
    if len(train_counts) == len(test_counts) == 2:
        models = fit_classifiers(
            build_feature_table(train_df, baselines), [GRADIENT_BOOSTING]
        )
        report |= (
            compute_test_metrics(
                score_with_models(models, build_feature_table(test_df, baselines)),
                ["model"],
            )
            .first()
            .asDict()
        )
    return report


def backtest(master: DataFrame, quarters: int = 2) -> DataFrame:
    """Backtest gradient-boosted trees on each of the latest quarters, training only on data available at its start.

    Medians, vocabulary and weights come from the orders delivered before the quarter. Metrics are null for a
    quarter whose training or test set does not contain both classes.
    """
    spark = master.sparkSession
    orders = master.withColumn("quarter_start", period_start(PURCHASED_AT, "quarter"))
    latest_quarters = (
        orders.select("quarter_start")
        .dropna()
        .distinct()
        .orderBy(desc("quarter_start"))
        .take(quarters)
    )
    report = run_concurrently(
        spark,
        *(
            partial(_backtest_quarter, orders, start)
            for (start,) in reversed(latest_quarters)
        ),
    )
    return create_local_dataframe(spark, report, _QUARTER_SCHEMA)
