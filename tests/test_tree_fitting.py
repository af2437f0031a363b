"""Tests for fitting tree ensembles at scale, using synthetic orders."""

import gc
import threading

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from duewatch.columns import LABEL, PROBABILITY, SEED
from duewatch.features.baselines import FEATURE_SCHEMA
from duewatch.features.encoding import Encoder
from duewatch.features.splits import balanced_weight, count_by_class
from duewatch.models import bagged, binned, boosting, draws, ensembles, forest
from duewatch.models.classifiers import (
    CANDIDATES,
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    DelayModel,
    fit_classifiers,
    repartition_for_training,
    score_with_models,
)
from duewatch.models.validation import cross_validate
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.scratch import cached
from tests.support import column, stop


def _orders(spark, size, categories=8):
    rng = np.random.default_rng(size)
    categorical = rng.integers(categories, size=(size, 4))
    numeric = rng.normal(size=(size, 12)).round(2)
    numeric[:, 1], numeric[:, 2] = rng.integers(3, size=size), 0
    logits = (
        numeric[:, 0] * numeric[:, 1]
        + (categorical[:, 2] == 1)
        - (categorical[:, 0] == 0)
        - 2
    )
    labels = (rng.random(size) < 1 / (1 + np.exp(-logits))).astype(int)
    rows = [
        (*map(str, categorical[n]), *numeric[n], str(n), labels[n]) for n in range(size)
    ]
    return create_local_dataframe(
        spark, rows, f"{FEATURE_SCHEMA}, order_id string, {LABEL} int"
    )


def _get_cached_rdd_sizes(spark):
    return {
        rdd.id(): rdd.memSize() + rdd.diskSize()
        for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
    }


# With few categories, some feature vectors are dense. Above 10,000 rows, bin edges are computed from a sample.
@pytest.mark.parametrize(("size", "categories"), [(4_000, (5, 1, 5, 1)), (16_000, 8)])
def test_boosting_matches_spark_ml(spark, size, categories):
    orders_df = _orders(spark, size, categories)
    params = {"maxIter": 13, "stepSize": 0.07, "maxDepth": 3}
    encoder = Encoder.fit(orders_df)
    sorted_df = orders_df.repartition(3, "order_id").sortWithinPartitions("order_id")
    with cached(
        encoder.encode(
            sorted_df.withColumn("weight", balanced_weight(count_by_class(orders_df)))
        )
    ) as train_df:
        actual = boosting.fit_boosted_trees(train_df, **params)
        expected = GBTClassifier(
            labelCol=LABEL, weightCol="weight", seed=SEED, **params
        ).fit(train_df)
    actual_df, expected_df = (
        DelayModel(GRADIENT_BOOSTING, encoder, model).score(orders_df)
        for model in (actual, expected)
    )
    assert column(actual_df, "order_id", PROBABILITY) == pytest.approx(
        column(expected_df, "order_id", PROBABILITY), abs=1e-10
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-10
    )


def test_boosting_cache_is_bounded_per_row_and_released_for_wide_features(
    spark, few_trees, monkeypatch
):
    def get_cache_sizes():
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def grow_spy(*args):
        tree = original_grow(*args)
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cache_sizes().items()
                if rdd_id not in cached_before
            )
        )
        return tree

    cached_before = get_cache_sizes()
    cache_sizes = []
    original_grow = boosting._grow
    monkeypatch.setattr(boosting, "_grow", grow_spy)
    (model,) = fit_classifiers(_orders(spark, 5_000, 500), [GRADIENT_BOOSTING])
    assert model.classifier.numFeatures > 2_000 and 0 < max(cache_sizes) < 5_000 * 400
    assert get_cache_sizes().keys() <= cached_before.keys()


def test_boosting_histograms_batch_columns_and_limit_gc_tracked_objects(
    monkeypatch, request
):
    request.addfinalizer(gc.unfreeze)
    rng = np.random.default_rng(1)
    size = 9_000
    num_bins = 8
    active_indices = rng.integers(num_bins, size=(4, size))
    bins = rng.integers(num_bins, size=(12, size))
    sign = rng.choice([-1, 1], size)
    weight = rng.random(size)
    block = {
        "present": active_indices,
        "bins": bins,
        "sign": sign,
        "weight": weight,
        "margin": np.zeros(size),
    }
    expected = np.zeros((2, 13 * num_bins, 4))
    row_stats = np.column_stack([weight, weight * sign, weight, np.ones(size)])
    for bin_indices in (
        *active_indices,
        *(feature_bins + num_bins * i for i, feature_bins in enumerate(bins, 1)),
    ):
        np.add.at(expected, ((bins[0] > 2).astype(int), bin_indices), row_stats)

    bincount_calls = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: bincount_calls.append(1) or original_bincount(*args),
    )
    actual = binned.histograms(
        num_bins - 1, num_bins, (), True, {1: (num_bins - 1, 2)}, [2, 3], block
    )
    assert len(bincount_calls) == 4 * 6 and len(gc.get_objects()) < 40_000
    assert actual == pytest.approx(expected, abs=1e-9)


# A binary feature produces tied splits, and the three-row case leaves some partitions and trees empty.
@pytest.mark.parametrize(
    ("size", "categories", "partitions", "trees"),
    [
        (4_000, (5, 2, 5, 1), 1, 80),
        (24_000, 30, 3, 20),
        (2_000, 100, 2, 3),
        (3, 2, 5, 80),
    ],
)
def test_forest_matches_spark_ml(spark, size, categories, partitions, trees):
    orders_df, params = _orders(spark, size, categories), CANDIDATES[
        RANDOM_FOREST
    ].settings | {"numTrees": trees}
    orders_df = orders_df.selectExpr(
        f"* EXCEPT ({LABEL})",
        f"if(order_id IN ('0', '1'), int(order_id), {LABEL}) AS {LABEL}",
    )
    encoder = Encoder.fit(orders_df)
    sorted_df = orders_df.repartition(partitions, "order_id").sortWithinPartitions(
        "order_id"
    )
    with cached(
        encoder.encode(
            sorted_df.withColumn("weight", balanced_weight(count_by_class(orders_df)))
        )
    ) as train_df:
        actual = forest.fit_forest(train_df, **params)
        expected = RandomForestClassifier(
            labelCol=LABEL, weightCol="weight", seed=SEED, **params
        ).fit(train_df)
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    actual_df, expected_df = (
        DelayModel(RANDOM_FOREST, encoder, model).score(orders_df)
        for model in (actual, expected)
    )
    assert column(actual_df, "order_id", PROBABILITY) == pytest.approx(
        column(expected_df, "order_id", PROBABILITY), abs=1e-14
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-14
    )


def test_forest_cache_is_bounded_per_row_and_released_for_wide_features(
    spark, few_trees, monkeypatch
):
    def split_level_spy(*args):
        original_split_level(*args)
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in _get_cached_rdd_sizes(spark).items()
                if rdd_id not in cached_before
            )
        )

    cached_before = _get_cached_rdd_sizes(spark)
    cache_sizes = []
    original_split_level = forest._split_level
    monkeypatch.setattr(forest, "_split_level", split_level_spy)
    (model,) = fit_classifiers(_orders(spark, 5_000, 500), [RANDOM_FOREST])
    assert model.classifier.numFeatures > 2_000 and 0 < max(cache_sizes) < 5_000 * 400
    assert _get_cached_rdd_sizes(spark).keys() <= cached_before.keys()


def test_candidates_share_binning_and_do_not_cache_feature_vectors(
    spark, few_trees, monkeypatch
):
    edges_calls = []
    vector_rdds = []
    original_edges = ensembles._edges
    original_grow = boosting._grow

    def grow_spy(*args):
        cached_rdds = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        vector_rdds.extend(
            rdd
            for rdd in cached_rdds
            if rdd.id() not in cached_before and rdd.name() != "PythonRDD"
        )
        return original_grow(*args)

    cached_before = _get_cached_rdd_sizes(spark)
    monkeypatch.setattr(
        ensembles,
        "_edges",
        lambda *args: edges_calls.append(1) or original_edges(*args),
    )
    monkeypatch.setattr(boosting, "_grow", grow_spy)
    models = fit_classifiers(_orders(spark, 500))
    assert [model.classifier.numFeatures for model in models] == [
        len(edges_calls)
    ] * 2 and not vector_rdds


def test_forest_histograms_batch_all_nodes_and_accumulate_in_row_order(monkeypatch):
    rng = np.random.default_rng(2)
    size = 9_000
    num_indicators = 20
    active_indices = rng.integers(num_indicators + 1, size=(1, size))
    bins = rng.integers(2, size=(12, size))
    sign = np.sort(rng.choice([-1, 1], size))
    weight = rng.random(size)
    sample_counts = rng.poisson(size=(1, size))
    block = {
        "present": active_indices,
        "bins": bins,
        "sign": sign,
        "weight": weight,
        "draws": sample_counts,
    }
    splits = {
        node: (num_indicators + node.bit_length() - 1, 0) for node in range(1, 256)
    }
    nodes = rng.permutation(range(256, 512))[:200].tolist()
    feature_subsets = np.array([rng.permutation(num_indicators)[:5] for _ in nodes])
    expected = np.zeros((3, *feature_subsets.shape, 2))
    leaves = 256 + 2 ** np.arange(8)[::-1] @ bins[:8]
    for node_index, row in zip(*np.equal.outer(nodes, leaves).nonzero()):
        bin_indices = (
            node_index,
            range(5),
            (feature_subsets[node_index] == active_indices[0, row]).astype(int),
        )
        expected[int(sign[row] > 0), *bin_indices] += (
            sample_counts[0, row] * weight[row]
        )
        expected[2, *bin_indices] += sample_counts[0, row]

    bincount_calls = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: bincount_calls.append(1) or original_bincount(*args),
    )
    level = {0: (splits, nodes, feature_subsets)}
    ((_, actual),) = bagged.histograms(
        num_indicators, np.ones(num_indicators + 12, int), level, 0, [block]
    )
    assert np.array_equal(actual, expected.reshape(3, -1)) and len(bincount_calls) == 2


@pytest.mark.parametrize("categories", [(2, 1, 2, 1), 30])
def test_batched_forest_scoring_matches_model_scores_exactly(
    spark, few_trees, monkeypatch, categories
):
    (model,) = fit_classifiers(_orders(spark, 2_000, categories), [RANDOM_FOREST])
    test_df = _orders(spark, 1_000, 40)
    expected = column(model.score(test_df), "order_id", PROBABILITY)
    monkeypatch.setattr(model.classifier, "transform", stop)
    assert (
        column(score_with_models([model], test_df), "order_id", PROBABILITY) == expected
    )
    assert (
        len(set(expected.values())) > 10
        and not score_with_models([model], test_df.where("order_id = ''")).collect()
    )


def test_models_fitted_together_score_in_one_pass(spark, few_trees, monkeypatch):
    orders_df = _orders(spark, 1_000)
    encode_calls = []
    original_encode = Encoder.encode
    models = fit_classifiers(orders_df)
    monkeypatch.setattr(
        Encoder,
        "encode",
        lambda *args: encode_calls.append(1) or original_encode(*args),
    )
    scored_df = score_with_models(models, orders_df)
    assert len(encode_calls) == 1 and scored_df.columns == [
        *orders_df.columns,
        PROBABILITY,
        "model",
    ]
    for model in models:
        actual_df = scored_df.where(f"model = '{model.name}'")
        assert column(actual_df, "order_id", PROBABILITY) == column(
            model.score(orders_df), "order_id", PROBABILITY
        )


def test_folds_of_any_size_train_concurrently_and_share_bootstrap_samples(
    spark, few_trees, monkeypatch
):
    orders_df = _orders(spark, 620)
    fold_barrier = threading.Barrier(3, timeout=120)
    orders_df = orders_df.selectExpr(
        f"* EXCEPT ({LABEL})", f"int(order_id % 4 = 0) AS {LABEL}"
    ).where("order_id < 600")
    bootstrap_calls = []
    original_bootstrap = draws.bootstrap_samples
    original_split_level = forest._split_level

    def split_level_spy(blocks, edges, min_rows, trees, level):
        if not trees[0].sums:
            fold_barrier.wait()
        original_split_level(blocks, edges, min_rows, trees, level)

    monkeypatch.setattr(type(orders_df), "count", lambda _: 10**9)
    monkeypatch.setattr(forest, "_split_level", split_level_spy)
    monkeypatch.setattr(
        draws,
        "bootstrap_samples",
        lambda *args: bootstrap_calls.append(1) or original_bootstrap(*args),
    )
    report = (
        cross_validate(orders_df)
        .select("train_rows", "test_rows", "test_late")
        .collect()
    )
    assert report == [(400, 200, 50)] * 6 and len(bootstrap_calls) == 1


def test_constant_features_predict_probability_of_one_half(spark, few_trees):
    rows = [(*"abcd", *[0.0] * 12, str(n), int(n == 0)) for n in range(5)]
    orders_df = create_local_dataframe(
        spark, rows, f"{FEATURE_SCHEMA}, order_id string, {LABEL} int"
    )
    (model,) = fit_classifiers(orders_df, [GRADIENT_BOOSTING])
    assert list(
        column(model.score(orders_df), "order_id", PROBABILITY).values()
    ) == pytest.approx([0.5] * 5)


def _count_fitting_partitions(spark, num_rows, num_features):
    return repartition_for_training(
        _orders(spark, 10), num_rows, num_features
    ).rdd.getNumPartitions()


@pytest.mark.parametrize("rows", [400_000, 4_000_000, 24_000_000])
def test_feature_values_per_partition_are_bounded(spark, rows):
    for num_features in (200, 1_000, 5_000):
        assert (
            rows * num_features / _count_fitting_partitions(spark, rows, num_features)
            < 100_000_000
        )


def test_partition_count_depends_only_on_row_count_with_few_features(spark):
    assert [
        _count_fitting_partitions(spark, rows, 200)
        for rows in (4_000, 400_000, 4_000_000, 24_000_000)
    ] == [1, 8, 16, 96]
