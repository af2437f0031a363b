"""Test holdout splits, cross-validation folds, class weights and feature encoding."""

from collections import Counter

import pytest

from duewatch.columns import LABEL
from duewatch.errors import InputError
from duewatch.features.baselines import FEATURE_SCHEMA, compute_baselines
from duewatch.features.encoding import FEATURES_COL, Encoder, Vocabulary
from duewatch.features.splits import (
    TEST_ROWS,
    class_weights,
    stratified_holdout,
    with_fold,
    with_split,
)
from duewatch.sources.local import create_local_dataframe
from tests.support import column


def _orders(spark, on_time, late):
    return spark.range(on_time + late).selectExpr(
        "string(id) AS order_id", f"int(id < {late}) AS {LABEL}"
    )


def _get_holdout_ids(orders, **options):
    return {
        int(row.order_id)
        for row in with_split(orders, stratified_holdout(orders, **options))
        .where(TEST_ROWS)
        .collect()
    }


def _make_features(spark, *rows):
    return create_local_dataframe(spark, rows, FEATURE_SCHEMA)


@pytest.mark.parametrize(
    ("on_time", "late", "test_rows", "test_late"),
    [
        (15, 5, 4, 1),
        (12, 2, 3, 0),
        (6, 2, 2, 1),
        (1, 1, 1, 1),
        (7, 0, 2, 0),
        (0, 1, 1, 1),
        (93_000, 7_001, 20_001, 1_400),
    ],
)
def test_holdout_sizes_are_exact(spark, on_time, late, test_rows, test_late):
    holdout_ids = _get_holdout_ids(_orders(spark, on_time, late))
    assert (len(holdout_ids), sum(order_id < late for order_id in holdout_ids)) == (
        test_rows,
        test_late,
    )


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    orders = _orders(spark, 9_000, 1_000)
    holdout_ids = _get_holdout_ids(orders)
    assert (
        _get_holdout_ids(orders.repartition(7).sortWithinPartitions("order_id"))
        == holdout_ids
    )
    assert len(_get_holdout_ids(orders, seed=43) & holdout_ids) == pytest.approx(
        400, abs=80
    )
    assert all(
        150 < count < 250
        for count in Counter(order_id // 1_000 for order_id in holdout_ids).values()
    )


def test_remainder_rows_are_assigned_to_first_folds(spark):
    sizes = Counter(
        (row[LABEL], row.fold) for row in with_fold(_orders(spark, 100, 2), 3).collect()
    )
    assert sizes == {(0, 1): 34, (0, 2): 33, (0, 3): 33, (1, 1): 1, (1, 2): 1}


def test_weights_balance_classes(spark):
    assert column(class_weights(_orders(spark, 8, 2)), LABEL, "weight") == {
        0: 0.625,
        1: 2.5,
    }
    assert column(class_weights(_orders(spark, 3, 0)), LABEL, "weight") == {0: 1}


def test_baselines_use_median_and_mode(spark):
    rows = [
        {"seller_state": state, "total_price": price}
        for state, price in zip("baba", (1, 2, 3, 4))
    ]
    baselines = compute_baselines(
        _make_features(spark, *rows, {"customer_state": "AA"})
    )
    expected = {
        "seller_state": "a",
        "customer_state": "unknown",
        "total_price": 2.5,
        "avg_price": None,
    }
    assert {name: baselines[name] for name in expected} == expected


def test_unseen_category_encodes_as_all_zeros(spark):
    encoder = Encoder.fit(
        _make_features(
            spark,
            *({"seller_state": state, "payment_type": "b"} for state in ("b", "", "a")),
        )
    )
    assert encoder.slot_names[:5] == [
        "cat__seller_state_",
        "cat__seller_state_a",
        "cat__seller_state_b",
        "cat__payment_type_b",
        "num__distancia_aprox",
    ]
    df = _make_features(
        spark,
        {"seller_state": "", "distancia_aprox": 2.5},
        {"seller_state": "z", "payment_type": "b"},
    )
    vectors = [
        row[FEATURES_COL].toArray().tolist()[:5] for row in encoder.encode(df).collect()
    ]
    assert vectors == [[1, 0, 0, 0, 2.5], [0, 0, 0, 1, 0]]


def test_cardinality_limit_applies_to_encoder_but_not_vocabulary(spark):
    df = _make_features(spark, *({"seller_state": state} for state in "abc"))
    with pytest.raises(InputError, match="max_indicators"):
        Encoder.fit(df, max_indicators=2)
    high_cardinality_df = df.limit(1).selectExpr(
        "* EXCEPT (payment_type)", "explode(sequence(1, 120000)) AS id"
    )
    high_cardinality_df = high_cardinality_df.selectExpr(
        "*", "lpad(id, 6, '0') AS payment_type"
    )
    entries = (
        Vocabulary.fit(high_cardinality_df)
        .nonzero_entries(high_cardinality_df.where("id = 120000"), "id")
        .drop("id")
        .collect()
    )
    assert max(entries) == (120_000, "cat__payment_type_120000", 1, 120_013)
