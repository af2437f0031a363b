"""Tests for model training, selection and persistence, using held-out orders or brute-force references."""

import csv
import json
import shutil
from datetime import datetime, time
from pathlib import Path
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from duewatch.columns import (
    CATEGORICAL_FEATURES,
    DELIVERED_AT,
    LABEL,
    NUMERIC_FEATURES,
    PROBABILITY,
    PURCHASED_AT,
)
from duewatch.errors import FitError, InputError
from duewatch.features.baselines import FEATURE_SCHEMA, build_feature_table
from duewatch.features.encoding import Encoder
from duewatch.features.queries import stratified_split
from duewatch.models import queries
from duewatch.models.bundle import ModelStore, load_bundle, save_bundle, read_model_name
from duewatch.models.classifiers import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    FitLimits,
    select_best_candidate,
    fit_classifiers,
)
from duewatch.models.logistic import fit_logistic
from duewatch.models.selection import select_model
from duewatch.models.validation import backtest
from duewatch.plans.master import read_master, refresh_master
from duewatch.plans.promotion import activate_model, promote_model
from duewatch.plans.queries import (
    approval_score_outcomes,
    calibrate_probabilities,
    feature_importance,
    model_quality_by_state,
    train_delay_model,
)
from duewatch.plans.training import train_model
from duewatch.scoring.answers import predict_orders
from duewatch.sources.files import StoredPath
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.tables import Tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    index_by_key,
    column,
    run_reference_query,
    pairwise_auc,
    records,
    sample_data_dir,
    stop,
)


@pytest.fixture
def master(spark, workspace):
    return read_master(spark, workspace.folder)


@pytest.fixture
def metrics(workspace):
    return json.loads(Path(workspace.folder, "metrics.json").read_text())


def test_saved_metrics_match_saved_model(workspace, metrics, sample_dir):
    test_pdf = workspace.scored_test_orders().toPandas()
    predicted_late = test_pdf[PROBABILITY] > 0.5
    is_late = test_pdf[LABEL] == 1
    best_metrics = metrics["models"][metrics["best_model"]]
    assert workspace.bundle().model.name == metrics["best_model"]
    assert best_metrics["f1"] == max(
        model["f1"] for model in metrics["models"].values()
    )
    assert best_metrics["precision"] == pytest.approx(is_late[predicted_late].mean())
    assert best_metrics["recall"] == pytest.approx(predicted_late[is_late].mean())
    assert best_metrics["roc_auc"] == pytest.approx(
        pairwise_auc(test_pdf[PROBABILITY], is_late)
    )
    class_balance = records(
        run_reference_query(sample_dir, "target_balance").drop_columns("orders")
    )[0]
    assert metrics["target_balance"] == pytest.approx(class_balance)


@pytest.mark.parametrize("name", [RANDOM_FOREST, GRADIENT_BOOSTING])
def test_classifier_auc_exceeds_threshold_and_matches_training_job(
    spark, sample_dir, metrics, name
):
    scored_df = getattr(queries, f"fit_{name}")(spark, sample_dir)
    assert_same_rows(
        scored_df.select("order_id", LABEL, "split"),
        stratified_split(spark, sample_dir),
    )
    pdf = scored_df.toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert pdf[PROBABILITY].between(0, 1).all()
    assert (pdf.predicted_late == (pdf[PROBABILITY] > 0.5)).all()
    assert (
        0.7
        < pairwise_auc(test_pdf[PROBABILITY], test_pdf[LABEL])
        == pytest.approx(metrics["models"][name]["roc_auc"])
    )


def test_model_trained_on_10x_data_generalizes_to_future_orders(spark):
    data_dir = sample_data_dir("sf0.1")
    holdout_auc = column(train_delay_model(spark, data_dir), "model", "roc_auc")
    assert holdout_auc[RANDOM_FOREST] > 0.68 and holdout_auc[GRADIENT_BOOSTING] > 0.72
    resolved_pdf = (
        approval_score_outcomes(spark, data_dir)
        .where("outcome != 'unresolved'")
        .toPandas()
    )
    assert pairwise_auc(resolved_pdf[PROBABILITY], resolved_pdf.dias_retraso > 0) > 0.58


def test_bundle_contains_lookups(workspace, sample_dir):
    lookups = workspace.bundle().lookups
    assert lookups.baselines == pytest.approx(
        records(run_reference_query(sample_dir, "feature_baselines"))[0]
    )
    assert_same_rows(lookups.routes, run_reference_query(sample_dir, "route_distances"))


def test_save_load_round_trip_preserves_scores(
    spark, workspace, master, few_trees, tmp_path
):
    bundle = workspace.bundle()
    features_df = build_feature_table(master, bundle.lookups.baselines)
    for model in fit_classifiers(features_df):
        save_bundle(spark, str(tmp_path), model, bundle.lookups, bundle.held_out)
        loaded_model = load_bundle(spark, str(tmp_path)).model
        assert loaded_model.name == model.name
        assert column(
            loaded_model.score(features_df), "order_id", PROBABILITY
        ) == column(model.score(features_df), "order_id", PROBABILITY)


def test_interrupted_save_leaves_no_loadable_bundle(
    spark, workspace, tmp_path, monkeypatch
):
    bundle = workspace.bundle()
    monkeypatch.setattr(StoredPath, "write_json", stop)
    with pytest.raises(SimulatedCrash):
        save_bundle(spark, str(tmp_path), bundle.model, bundle.lookups, bundle.held_out)
    with pytest.raises(InputError, match="Nothing complete"):
        load_bundle(spark, str(tmp_path))


def test_retraining_overwrites_all_outputs(
    spark, workspace, master, few_trees, tmp_path
):
    files = [
        tmp_path / name
        for name in ("metrics.json", "feature_importance.csv", "category_risk.csv")
    ]
    for file in files:
        file.write_text("from an earlier run")
    comparison = index_by_key(
        train_model(spark, workspace.folder, str(tmp_path)), "model"
    )
    assert not any("earlier run" in file.read_text() for file in files)
    best_models = [name for name, row in comparison.items() if row["is_best"]]
    assert best_models == [read_model_name(spark, f"{tmp_path}/bundle")]
    for row in comparison.values():
        assert row["train_rows"] + row["test_rows"] == master.count()
        assert row["recall"] == pytest.approx(row["true_positives"] / row["test_late"])


def test_training_rejects_single_positive_or_all_null_feature(master):
    single_positive_df = master.where(f"{LABEL} = 0").union(
        master.where(f"{LABEL} = 1").orderBy("order_id").limit(1)
    )
    with pytest.raises(InputError, match="1 late"):
        select_model(single_positive_df)
    with pytest.raises(InputError, match="avg_freight"):
        select_model(master.withColumn("avg_freight", lit(None).cast("double")))


def test_model_selection_prefers_random_forest_on_tie():
    assert (
        select_best_candidate({GRADIENT_BOOSTING: 0.2, RANDOM_FOREST: 0.2})
        == RANDOM_FOREST
    )
    assert (
        select_best_candidate({GRADIENT_BOOSTING: 0.3, RANDOM_FOREST: 0.2})
        == GRADIENT_BOOSTING
    )


def test_feature_importances_are_named_normalized_and_ranked(
    spark, workspace, sample_dir
):
    top_features = sorted(feature_importance(spark, sample_dir).collect())
    importances = column(
        workspace.bundle().model.importances(spark), "feature", "importance"
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert [row.feature for row in top_features] == sorted(
        importances, key=lambda name: (-importances[name], name)
    )[:30]
    assert "num__purchase_month" in [row.feature for row in top_features[:5]]
    with open(
        f"{workspace.folder}/feature_importance.csv", encoding="utf-8", newline=""
    ) as report_file:
        report_rows = [
            (row["feature"], float(row["importance"]))
            for row in csv.DictReader(report_file)
        ]
    assert report_rows == [(row.feature, row.importance) for row in top_features]


def test_quality_by_state(spark, workspace, sample_dir):
    metrics_by_state = index_by_key(
        model_quality_by_state(spark, sample_dir), "customer_state"
    )
    for state, orders_pdf in (
        workspace.scored_test_orders().toPandas().groupby("customer_state")
    ):
        row = metrics_by_state.pop(state)
        auc = (
            pairwise_auc(orders_pdf[PROBABILITY], orders_pdf[LABEL])
            if orders_pdf[LABEL].nunique() == 2
            else None
        )
        assert (row["test_rows"], row["test_late"]) == (
            len(orders_pdf),
            orders_pdf[LABEL].sum(),
        )
        assert row["roc_auc"] == pytest.approx(auc)
    assert not metrics_by_state


def test_evaluation_encodes_only_held_out_orders(workspace, master, monkeypatch):
    encoded_counts, encode = [], Encoder.encode
    monkeypatch.setattr(
        Encoder,
        "encode",
        lambda self, rows: encoded_counts.append(rows.count()) or encode(self, rows),
    )
    scored_df = workspace.scored_test_orders()
    assert encoded_counts == [scored_df.count()]
    assert_same_rows(
        scored_df, workspace.bundle().score_history(master).where("split = 'test'")
    )


def test_calibration_matches_late_rate_and_applies_at_inference(
    spark, workspace, master, sample_dir
):
    pdf = (
        calibrate_probabilities(spark, sample_dir)
        .toPandas()
        .sort_values("raw_probability")
    )
    inference_scores = column(
        predict_orders(master, workspace.bundle()), "order_id", "calibrated_probability"
    )
    assert (
        pdf.calibrated_probability.is_monotonic_increasing
        and pdf.calibrated_probability.between(0, 1).all()
    )
    assert inference_scores == dict(zip(pdf.order_id, pdf.calibrated_probability))

    test_pdf = pdf[pdf.split == "test"]
    late_rate = test_pdf[LABEL].mean()
    predictions = test_pdf.calibrated_probability, test_pdf.raw_probability, late_rate
    brier_scores = [
        ((test_pdf[LABEL] - prediction) ** 2).mean() for prediction in predictions
    ]
    assert test_pdf.calibrated_probability.mean() == pytest.approx(late_rate)
    assert brier_scores[0] < min(brier_scores[1:])


def test_cross_validation_tests_every_order_once_per_model(spark, sample_dir):
    cv_pdf = queries.cross_validate_models(spark, sample_dir).toPandas()
    class_balance = records(run_reference_query(sample_dir, "target_balance"))[0]
    mean_f1 = {}
    for name, folds in cv_pdf.groupby("model"):
        assert sorted(folds.fold) == [1, 2, 3]
        assert (folds.test_rows.sum(), folds.test_late.sum()) == (
            class_balance["orders"],
            class_balance["late_count"],
        )
        mean_f1[name] = fmean(folds.f1)
    assert (cv_pdf.train_rows + cv_pdf.test_rows == class_balance["orders"]).all()
    assert (cv_pdf.is_best == (cv_pdf.model == max(mean_f1, key=mean_f1.get))).all()
    assert cv_pdf.roc_auc.between(0.65, 0.9).all()


def test_backtest_trains_only_on_earlier_deliveries(spark, sample_dir, few_trees):
    pdf = run_reference_query(sample_dir, "order_master").to_pandas()
    quarters = pdf[PURCHASED_AT].dt.to_period("Q").dt.start_time
    metrics_by_quarter = index_by_key(
        queries.backtest_by_quarter(spark, sample_dir), "quarter_start"
    )
    assert sorted(metrics_by_quarter) == [
        start.date() for start in sorted(quarters.dropna().unique())[-2:]
    ]
    for start_date, row in metrics_by_quarter.items():
        start = datetime.combine(start_date, time())
        train_pdf = pdf[(pdf[PURCHASED_AT] < start) & (pdf[DELIVERED_AT] < start)]
        test_pdf = pdf[quarters == start]
        assert list(row.values())[1:5] == [
            len(train_pdf),
            train_pdf[LABEL].sum(),
            len(test_pdf),
            test_pdf[LABEL].sum(),
        ]
        assert row["roc_auc"] > 0.5


def test_backtest_without_late_orders_returns_counts_and_null_metrics(master):
    for row in records(backtest(master.where(f"{LABEL} = 0"))):
        assert row["train_rows"] > 0 and row["test_rows"] > 0
        assert [row[name] for name in ("precision", "recall", "f1", "roc_auc")] == [
            None
        ] * 4


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_logistic_regression_converges_to_exact_optimum(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    pdf = (
        run_reference_query(data_dir, "model_features")
        .to_pandas()
        .set_index("order_id")
    )
    numeric = pdf[list(NUMERIC_FEATURES)]
    one_hot = pd.get_dummies(pdf[list(CATEGORICAL_FEATURES)], dtype=float).add_prefix(
        "cat__"
    )
    design = one_hot.join(
        ((numeric - numeric.mean()) / numeric.std(ddof=0)).add_prefix("num__")
    ).assign(intercept=1)
    inputs = design.to_numpy()
    labels = pdf[LABEL].to_numpy()
    weights = 0.5 / np.bincount(labels)[labels]
    ridge = np.diag(0.01 * (design.columns != "intercept"))
    beta = np.zeros(len(ridge))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-inputs @ beta))
        hessian = (
            inputs.T * (weights * probabilities * (1 - probabilities)) @ inputs + ridge
        )
        beta -= np.linalg.solve(
            hessian, inputs.T @ (weights * (probabilities - labels)) + ridge @ beta
        )

    scored_df = queries.fit_logistic_model(spark, data_dir, str(tmp_path))
    coefficients_df = spark.read.parquet(f"{tmp_path}/logistic_coefficients")
    assert column(scored_df, "order_id", PROBABILITY) == pytest.approx(
        dict(zip(pdf.index, probabilities)), abs=1e-8
    )
    assert column(coefficients_df, "feature", "coefficient") == pytest.approx(
        dict(zip(design.columns, beta)), abs=1e-8
    )
    assert json.loads((tmp_path / "logistic_fit.json").read_text())["converged"]


def test_logistic_regression_converges_with_high_cardinality_feature(spark):
    rng = np.random.default_rng(3)
    num_rows = 12_000
    num_categories = 5_000
    category = np.arange(num_rows) % num_categories
    price = rng.normal(size=num_rows)
    labels = (rng.random(num_rows) < 1 / (1 + np.exp(2 - price - category % 3))).astype(
        int
    )
    rows = [
        ("AA", "BB", f"c{category[n]}", "x", price[n], *[0.0] * 11, str(n), labels[n])
        for n in range(num_rows)
    ]
    features_df = create_local_dataframe(
        spark, rows, f"{FEATURE_SCHEMA}, order_id string, {LABEL} int"
    )

    # Newton's method via the Schur complement of the diagonal category block. Constant indicators get coefficient 0.
    dense = np.column_stack([np.ones(num_rows), (price - price.mean()) / price.std()])
    weights = 0.5 / np.bincount(labels)[labels]
    category_beta = np.zeros(num_categories)
    dense_beta = np.zeros(2)
    ridge = np.diag([0, 0.01])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-category_beta[category] - dense @ dense_beta))
        error, curvature = weights * (
            probabilities - labels
        ), weights * probabilities * (1 - probabilities)
        diagonal = np.bincount(category, curvature) + 0.01
        gradient = np.bincount(category, error) + 0.01 * category_beta
        cross_block = np.array(
            [np.bincount(category, curvature * feature) for feature in dense.T]
        )
        schur = (
            dense.T * curvature @ dense + ridge - cross_block / diagonal @ cross_block.T
        )
        step = np.linalg.solve(
            schur,
            dense.T @ error + ridge @ dense_beta - cross_block @ (gradient / diagonal),
        )
        category_beta = category_beta - (gradient - step @ cross_block) / diagonal
        dense_beta = dense_beta - step

    fit = fit_logistic(features_df)
    assert fit.iterations < 10 and len(fit.coefficients) == num_categories + 16
    expected = {str(index): value for index, value in enumerate(probabilities)}
    assert column(fit.scores, "order_id", PROBABILITY) == pytest.approx(
        expected, abs=1e-8
    )


def test_fit_raises_when_limit_is_exceeded(workspace, master):
    features_df = build_feature_table(master, workspace.bundle().lookups.baselines)
    with pytest.raises(FitError, match="not converged"):
        fit_logistic(features_df, max_iterations=1)
    with pytest.raises(InputError, match="max_products"):
        fit_logistic(features_df, max_products=100)
    with pytest.raises(InputError, match="max_indicators"):
        fit_classifiers(features_df, limits=FitLimits(max_indicators=10))


def test_trees_fitted_on_sample_encode_and_score_all_orders(
    workspace, master, few_trees
):
    features_df = build_feature_table(master, workspace.bundle().lookups.baselines)
    (full,), (sampled,) = (
        fit_classifiers(features_df, [RANDOM_FOREST], FitLimits(max_fit_rows=n))
        for n in (0, 1_000)
    )
    assert (
        sampled.encoder == full.encoder
        and sampled.classifier.totalNumNodes < full.classifier.totalNumNodes / 2
    )
    assert (
        sampled.score(features_df).where(f"{PROBABILITY} BETWEEN 0 AND 1").count()
        == master.count()
    )


def test_retrained_model_is_promoted_only_if_f1_improves(
    spark, workspace, sample_dir, few_trees, tmp_path, monkeypatch
):
    master_dir = str(tmp_path)
    bundle_dir = str(shutil.copytree(workspace.bundle_dir, tmp_path / "models"))
    refresh_master(
        spark, sample_dir, Tables(spark, sample_dir)["order_updates"], master_dir
    )
    store = ModelStore(spark, bundle_dir)
    initial_version = store.active()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ModelStore, "record_choice", stop)
        promote_model(spark, master_dir, bundle_dir)
    assert store.active() == store.latest() == initial_version

    results = index_by_key(promote_model(spark, master_dir, bundle_dir), "role")
    serving = results["serving"]
    retrained = results["retrained"]
    orders_pdf, exported_pdf = (
        run_reference_query(sample_dir, name).to_pandas()
        for name in ("refresh_order_master", "order_master")
    )
    is_recent = orders_pdf[PURCHASED_AT] >= orders_pdf[
        PURCHASED_AT
    ].max() - pd.Timedelta(days=14)
    holdout_pdf = orders_pdf[
        is_recent
        & orders_pdf.dias_retraso.notna()
        & ~orders_pdf.order_id.isin(exported_pdf.order_id)
    ]
    assert (serving["source_rows"], retrained["source_rows"]) == (
        len(exported_pdf),
        len(orders_pdf) - len(holdout_pdf),
    )
    assert {(row["trial_rows"], row["trial_late"]) for row in results.values()} == {
        (len(holdout_pdf), holdout_pdf[LABEL].sum())
    }
    assert retrained["is_active"] == (retrained["f1"] > serving["f1"])
    assert (
        serving["is_active"]
        == (store.active() == initial_version)
        != retrained["is_active"]
    )

    latest_version = store.latest()
    assert (
        index_by_key(promote_model(spark, master_dir, bundle_dir), "role") == results
        and store.latest() == latest_version
    )
    for version in (latest_version, initial_version):
        activate_model(spark, bundle_dir, version.number)
        assert load_bundle(spark, bundle_dir).location == version.location


def test_serving_model_stays_active_when_holdout_is_empty(
    spark, workspace, few_trees, tmp_path
):
    bundle_dir = str(shutil.copytree(workspace.bundle_dir, tmp_path / "models"))
    comparison_df = promote_model(spark, workspace.folder, bundle_dir)
    results_df = comparison_df.select(
        "role", "trial_rows", "f1", "roc_auc", "is_active"
    )
    assert results_df.collect() == [
        ("serving", 0, 0, None, True),
        ("retrained", 0, 0, None, False),
    ]


def test_logistic_regression_returns_null_probabilities_for_single_class(
    workspace, master
):
    features_df = build_feature_table(
        master.where(f"{LABEL} = 0"), workspace.bundle().lookups.baselines
    )
    assert set(
        column(fit_logistic(features_df).scores, "order_id", PROBABILITY).values()
    ) == {None}


def test_predicted_days_beat_median_baseline_on_held_out_orders(spark, sample_dir):
    pdf = queries.predict_delivery_days(spark, sample_dir).toPandas()
    test_pdf = pdf[pdf.split == "test"].dropna()
    baseline = pdf[pdf.split == "train"].actual_days.median()
    assert (test_pdf.actual_days - test_pdf.predicted_days).abs().mean() < 0.75 * (
        test_pdf.actual_days - baseline
    ).abs().mean()


def test_predicted_days_stay_in_range_on_edge_case_orders(spark, awkward_dir):
    pdf = queries.predict_delivery_days(spark, awkward_dir).toPandas()
    assert len(pdf) == len(run_reference_query(awkward_dir, "order_master"))
    assert (
        pdf.actual_days.min() == 0
        and pdf.predicted_days.between(0, pdf.actual_days.max()).all()
    )
