"""Tests for score thresholds, checked against brute-force per-order calculations."""

import random

import numpy as np
import pytest

from duewatch.columns import LABEL, PROBABILITY
from duewatch.models.thresholds import (
    FollowUpCosts,
    compute_alert_curve,
    optimize_thresholds,
    optimize_thresholds_by_scenario,
    summarize_risk_levels,
)
from duewatch.plans import queries
from duewatch.sources.local import create_local_dataframe
from tests.support import index_by_key, column, make_dataframe

_RNG = random.Random(5)
# Cover each whole-percent boundary, the nearest double below it, and random scores in between.
SCORES = np.array(
    [p / 100 for p in range(101)] + [np.nextafter(p / 100, 0) for p in range(101)]
)
SCORES = np.append(SCORES, [_RNG.random() for _ in range(500)])
LATE_LABELS = np.array([int(_RNG.random() < score**2 / 2) for score in SCORES])


def _make_scored_df(spark, scores=SCORES, labels=LATE_LABELS):
    return create_local_dataframe(
        spark, zip(scores, labels), f"{PROBABILITY} double, {LABEL} int"
    )


def test_alert_curve_matches_brute_force(spark):
    curve = index_by_key(
        compute_alert_curve(_make_scored_df(spark)), "threshold_percent"
    )
    assert sorted(curve) == list(range(101))
    for percent, row in curve.items():
        alert_mask = SCORES >= percent / 100
        assert (row["test_rows"], row["test_late"]) == (
            len(LATE_LABELS),
            LATE_LABELS.sum(),
        )
        assert (row["alerts"], row["true_positives"]) == (
            alert_mask.sum(),
            LATE_LABELS[alert_mask].sum(),
        )
        assert row["f1"] == pytest.approx(
            2 * LATE_LABELS[alert_mask].sum() / (alert_mask.sum() + LATE_LABELS.sum())
        )


def test_f1_tie_selects_lowest_threshold(spark):
    best_rows = (
        compute_alert_curve(_make_scored_df(spark, [0.2, 0.8], [0, 1]))
        .where("is_best")
        .collect()
    )
    assert [(row.threshold_percent, row.f1) for row in best_rows] == [(21, 1)]


def test_summary_includes_empty_risk_levels(spark):
    summary_df = summarize_risk_levels(
        _make_scored_df(spark, [0.1, 0.3, 0.61], [0, 1, 1])
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        ("alto", 1, 1, 1, 0.61, 3, 2),
        ("bajo", 2, 1, 0.5, 0.2, 3, 2),
        ("medio", 0, 0, None, None, 3, 2),
    ]


@pytest.mark.parametrize(
    "costs", [FollowUpCosts(), FollowUpCosts(delay=0.5), FollowUpCosts(monitoring=9)]
)
def test_optimized_thresholds_minimize_total_cost(spark, costs):
    def compute_cost(medium_percent, high_percent):
        level = (SCORES >= medium_percent / 100).astype(int) + (
            SCORES >= high_percent / 100
        )
        relief = np.array([0, costs.monitoring_relief, costs.prioritizing_relief])[
            level
        ]
        return (
            np.array([0, costs.monitoring, costs.prioritizing])[level]
            + LATE_LABELS * costs.delay * (1 - relief)
        ).sum()

    policies = index_by_key(
        optimize_thresholds(_make_scored_df(spark), costs), "policy"
    )
    for row in policies.values():
        assert row["total_cost"] == pytest.approx(
            compute_cost(row["medio_from_percent"], row["alto_from_percent"])
        )
        assert row["bajo_orders"] + row["medio_orders"] + row["alto_orders"] == len(
            SCORES
        )
    min_cost = min(
        compute_cost(medium, high) for high in range(102) for medium in range(high + 1)
    )
    assert policies["cheapest"]["total_cost"] == pytest.approx(min_cost)


def test_saved_model_thresholds_rank_risk_and_reduce_cost(spark, workspace, sample_dir):
    levels = index_by_key(queries.risk_band_outcomes(spark, sample_dir), "risk_level")
    assert (
        levels["bajo"]["late_rate"]
        < levels["medio"]["late_rate"]
        < levels["alto"]["late_rate"]
    )
    assert (
        queries.tune_alert_threshold(spark, sample_dir)
        .where("is_best")
        .first()
        .threshold_percent
        > 0
    )
    costs = column(
        queries.choose_risk_bands_by_cost(spark, sample_dir), "policy", "total_cost"
    )
    assert costs["cheapest"] <= costs["current"] < costs["no_follow_up"]


def test_thresholds_are_optimized_per_cost_scenario(spark):
    valid_rows = [
        (1, 40, 1, 3, 40, 75),
        (2, 0, 1, 3, 40, 75),
        (3, 16, 0, 2, 25, 100),
        (4, 8, 1, 1, 50, 50),
    ]
    invalid_rows = [
        (5, None, 1, 3, 40, 75),
        (6, 40, -1, 3, 40, 75),
        (7, 40, 1, 3, 40, 101),
    ]
    scenarios_df = make_dataframe(spark, "follow_up_costs", valid_rows + invalid_rows)
    actual = index_by_key(
        optimize_thresholds_by_scenario(_make_scored_df(spark), scenarios_df),
        "scenario_id",
    )
    for (
        scenario_id,
        delay_cost,
        monitor_cost,
        priority_cost,
        monitor_relief_pct,
        priority_relief_pct,
    ) in valid_rows:
        costs = FollowUpCosts(
            delay_cost,
            monitor_cost,
            monitor_relief_pct / 100,
            priority_cost,
            priority_relief_pct / 100,
        )
        policies = index_by_key(
            optimize_thresholds(_make_scored_df(spark), costs), "policy"
        )
        assert all(
            actual[scenario_id][f"{name}_cost"] == pytest.approx(row["total_cost"])
            for name, row in policies.items()
        )
        for threshold_col in ("medio_from_percent", "alto_from_percent"):
            assert (
                actual[scenario_id][threshold_col]
                == policies["cheapest"][threshold_col]
            )
    assert [list(actual[row[0]].values())[1:] for row in invalid_rows] == [
        [False, *[None] * 5]
    ] * 3
