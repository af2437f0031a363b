"""Tests for the generic operators against brute-force references, with groups spanning multiple partitions."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from duewatch.errors import InputError
from duewatch.operators.changes import deduplicate_with_counts, latest_per_key
from duewatch.operators.metrics import compute_classification_metrics
from duewatch.operators.quantiles import (
    clamp_around_medians,
    compute_distribution,
    compute_medians,
    quantile,
)
from duewatch.operators.ranking import ranked, top_n
from duewatch.operators.running import with_running_totals
from duewatch.operators.sampling import compute_stratified_split
from duewatch.sources.local import create_local_dataframe
from tests.support import index_by_key, column, pairwise_auc

GROUPS = ["hot"] * 12 + [None] * 5 + ["", "a", "z"]


@pytest.fixture(params=["one slice", "many slices"])
def slicing(request):
    if request.param == "many slices":
        request.getfixturevalue("like_a_cluster")


def test_running_totals(spark, slicing):
    rng = random.Random(1)
    rows = [
        (rng.choice(GROUPS), position, rng.randint(-5, 9)) for position in range(600)
    ]
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "g string, position int, amount bigint"
    )
    actual = index_by_key(
        with_running_totals(df, ["g"], ["position"], ["amount"]), "position"
    )
    assert len(actual) == len(rows)
    for group in set(GROUPS):
        positions, amounts = zip(
            *((position, amount) for g, position, amount in rows if g == group)
        )
        assert [actual[position]["amount_before"] for position in positions] == [
            0,
            *accumulate(amounts[:-1]),
        ]
        assert {actual[position]["amount_total"] for position in positions} == {
            sum(amounts)
        }


def test_quantiles_are_exact(spark, slicing):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(GROUPS),
            rng.choice([None, 1.0, 1.0, rng.gauss(0, 1e-9), rng.gauss(0, 1e9)]),
        )
        for _ in range(900)
    ]
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    distribution_df = compute_distribution(
        create_local_dataframe(spark, rows, "g string, x double"), ["g"], "x"
    )
    actual = distribution_df.groupBy("g").agg(*map(quantile, probabilities)).collect()
    assert len(actual) == len(set(GROUPS))
    for group, *quantiles in actual:
        group_values = [x for g, x in rows if g == group and x is not None]
        assert quantiles == pytest.approx(
            np.quantile(group_values, probabilities), rel=1e-12, abs=0
        )


def test_median_averages_middle_values_and_is_null_for_all_null_group(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", None)],
        "g string, x double",
    )
    assert column(compute_medians(df, ["g"], "x", "median"), "g", "median") == {
        "a": 2.5,
        "b": None,
    }


def test_clamping_preserves_median_across_group_sizes(spark, like_a_cluster):
    sizes = [*range(1, 210), 499, 500, 501, 1_000, 2_001, 120_000]
    values = {size: np.random.default_rng(size).normal(size=size) for size in sizes}
    df = create_local_dataframe(
        spark, ((size, x) for size in sizes for x in values[size]), "g int, x double"
    ).repartition(8)
    clamped_df = clamp_around_medians(df, ["g"], ["x"])
    assert column(compute_medians(clamped_df, ["g"], "x", "m"), "g", "m") == {
        size: np.median(values[size]) for size in sizes
    }
    assert clamped_df.distinct().count() < sum(sizes) / 30


def test_classification_metrics_match_brute_force(spark, slicing):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.2) for _ in range(400)]
    scores = [round(rng.random() * 0.7 + label * 0.2, 2) for label in labels]
    rows = [("mixed", score, label) for score, label in zip(scores, labels)]
    rows += [("silent", 0.1, 0), ("silent", 0.1, 1), ("one class", 0.9, 0)]
    df = create_local_dataframe(spark, rows, "g string, score double, label int")
    actual = index_by_key(
        compute_classification_metrics(df, ["g"], "score", "score > 0.5", "label"), "g"
    )

    confusion = Counter((score > 0.5, label) for score, label in zip(scores, labels))
    precision = confusion[True, 1] / (confusion[True, 1] + confusion[True, 0])
    recall = confusion[True, 1] / sum(labels)
    assert actual["mixed"] == {
        "g": "mixed",
        "true_positives": confusion[True, 1],
        "false_positives": confusion[True, 0],
        "false_negatives": confusion[False, 1],
        "true_negatives": confusion[False, 0],
        "precision": pytest.approx(precision),
        "recall": pytest.approx(recall),
        "f1": pytest.approx(2 / (1 / precision + 1 / recall)),
        "roc_auc": pytest.approx(pairwise_auc(scores, labels), rel=1e-12),
    }
    assert [
        actual["silent"][name] for name in ("precision", "recall", "f1", "roc_auc")
    ] == [0, 0, 0, 0.5]
    assert actual["one class"]["roc_auc"] is None


def test_stratified_split_is_exact_regardless_of_pass_count(spark):
    df = spark.range(30_000).selectExpr(
        "concat('it\\'s ', id) AS id", "int(id % 10 = 0) AS label"
    )

    def get_split_points(class_counts):
        assert class_counts == {0: 27_000, 1: 3_000}
        return {0: [0, 26_999], 1: [1_234, 3_000]}

    split = compute_stratified_split(df, "id", "label", get_split_points, seed=7)
    assert (
        compute_stratified_split(
            df.repartition(5), "id", "label", get_split_points, seed=7, max_fetched=1
        )
        == split
    )
    counts = df.groupBy("label", split.part()).count().collect()
    assert sorted(map(tuple, counts)) == [
        (0, 1, 26_999),
        (0, 2, 1),
        (1, 0, 1_234),
        (1, 1, 1_766),
    ]


def test_latest_per_key_keeps_entire_row_and_treats_null_version_as_oldest(spark):
    rows = [
        ("a", None, None, "export"),
        ("a", 1, 9, "older"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
    ]
    rows.append(("b", None, None, "only"))
    df = create_local_dataframe(
        spark, rows, "id string, time int, arrival int, text string"
    )
    assert column(latest_per_key(df, "id", ["time", "arrival"]), "id", "text") == {
        "a": None,
        "b": "only",
    }


def test_removes_duplicates_and_counts_occurrences(spark):
    df = create_local_dataframe(
        spark, [(1, None), (1, None), (2, "x")], "id int, text string"
    )
    assert sorted(map(tuple, deduplicate_with_counts(df, "id").collect())) == [
        (1, None, 2),
        (2, "x", 1),
    ]


def test_ranks_are_consecutive_across_partitions(spark, slicing):
    df = spark.range(500).selectExpr("id", "id % 7 AS score")
    expected = sorted(range(500), key=lambda row_id: (-(row_id % 7), row_id))
    assert column(ranked(df, ["-score", "id"]), "rank", "id") == dict(
        enumerate(expected, start=1)
    )


def test_top_n_limit_edge_cases(spark):
    assert top_n(spark.range(5), ["id"], 0).count() == 0
    assert column(top_n(spark.range(2), ["id"], 9), "id", "rank") == {0: 1, 1: 2}
    with pytest.raises(InputError, match="negative"):
        top_n(spark.range(5), ["id"], -1)
