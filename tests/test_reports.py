"""Tests for reports and checks with no SQL equivalent: approximations, fitted effects and side outputs."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from duewatch.columns import (
    DELIVERED_AT,
    DISTANCE,
    NUMERIC_FEATURES,
    PURCHASED_AT,
    ROUTE,
)
from duewatch.features.diagnostics import estimate_quantiles
from duewatch.features.distances import (
    build_distance_sketches,
    estimate_median_distances,
)
from duewatch.features.queries import approx_route_distances
from duewatch.orders.master import build_master_columns
from duewatch.quality.queries import quarantine_order_timelines
from duewatch.reports.buyers import buyer_sketches, estimate_buyers
from duewatch.reports.effects import fit_effects
from duewatch.reports.queries import approx_late_buyers, top_risk_categories
from duewatch.sources.local import create_local_dataframe
from tests.support import (
    REFERENCE_QUERIES,
    assert_same_rows,
    index_by_key,
    run_reference_query,
    read_input,
    records,
    run_sql,
)

EFFECT_COLUMNS = ("seller_id", "customer_zip_code_prefix", PURCHASED_AT, DELIVERED_AT)


def _ridge_solution(master_df):
    """Compute reference effects with a dense solve of the ridge normal equations."""
    orders = [
        (
            ("seller", seller),
            ("destination", str(prefix)),
            (delivered - purchased) / timedelta(days=1),
        )
        for seller, prefix, purchased, delivered in (
            row.values() for row in records(master_df)
        )
        if None not in (seller, prefix, purchased, delivered) and delivered >= purchased
    ]
    members = sorted({member for order in orders for member in order[:2]})
    design = np.array(
        [[member in order[:2] for member in members] for order in orders], dtype=float
    )
    days = np.array([order[2] for order in orders])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(members)), design.T @ (days - days.mean())
    )
    counts = design.sum(axis=0)
    return dict(
        zip(members, zip(counts, design.T @ days / counts, days.mean() + effects))
    )


def _assert_effects_are_optimal(master_df):
    fitted = fit_effects(master_df)
    actual = index_by_key(fitted.members, "kind", "member")
    expected = _ridge_solution(master_df)
    assert fitted.converged and 0 < fitted.iterations < 25
    assert actual.keys() == expected.keys()
    for member, row in actual.items():
        assert (row["orders"], row["mean_days"], row["adjusted_days"]) == pytest.approx(
            expected[member], abs=1e-6
        )


def test_effects_match_ridge_solution_on_edge_cases(spark, awkward_dir, like_a_cluster):
    _assert_effects_are_optimal(
        build_master_columns(spark, awkward_dir, *EFFECT_COLUMNS)
    )


@pytest.mark.parametrize("prefixes", ["1", "1, 2", "3"])
def test_effects_match_ridge_solution_on_immediate_convergence(
    spark, awkward_dir, prefixes
):
    master_df = build_master_columns(spark, awkward_dir, *EFFECT_COLUMNS)
    _assert_effects_are_optimal(
        master_df.where(f"customer_zip_code_prefix IN ({prefixes})")
    )


def test_effects_converge_when_sellers_mostly_serve_their_own_region(spark):
    rng = random.Random(4)
    start = datetime(2023, 1, 1)
    orders = []
    for _ in range(6_000):
        seller = rng.choice([0, rng.randrange(12), rng.randrange(12)])
        prefix = (
            seller % 3 * 10 + rng.randrange(6)
            if rng.random() < 0.98
            else rng.randrange(26)
        )
        duration = timedelta(hours=seller * 9 + prefix * 4 + rng.randrange(50))
        orders.append((f"s{seller}", prefix, start, start + duration))
    schema = f"seller_id string, customer_zip_code_prefix bigint, {PURCHASED_AT} timestamp_ntz, {DELIVERED_AT} timestamp_ntz"
    master_df = create_local_dataframe(spark, orders, schema)
    _assert_effects_are_optimal(master_df)
    assert not fit_effects(master_df, max_iterations=1).converged


def test_buyer_estimates_cover_every_state_and_period(spark, awkward_dir, tmp_path):
    exact_sql = f"""
        SELECT customer_state, coalesce(period, 'all') AS period, count(*) AS orders,
               count(DISTINCT customer_unique_id) AS buyers,
               count(DISTINCT customer_unique_id) FILTER (entrego_tarde = 1) AS late_buyers
        FROM (SELECT *, year({PURCHASED_AT}) || '-Q' || quarter({PURCHASED_AT}) AS period
              FROM ({REFERENCE_QUERIES["order_master"]})) m
        WHERE customer_state IS NOT NULL AND customer_unique_id IS NOT NULL AND m.period IS NOT NULL
        GROUP BY customer_state, ROLLUP (m.period)
    """
    assert_same_rows(
        approx_late_buyers(spark, awkward_dir, str(tmp_path)),
        run_sql(awkward_dir, exact_sql),
    )
    assert (tmp_path / "buyer_sketches").is_dir()


def test_buyer_sketches_are_compact_and_accurate_at_high_cardinality(spark):
    master_df = spark.range(600_000).selectExpr(
        "'AA' AS customer_state",
        "string(id % 200000) AS customer_unique_id",
        f"make_timestamp_ntz(2023, 1 + id % 12, 1, 0, 0, 0) AS {PURCHASED_AT}",
        "int(id < 30000) AS entrego_tarde",
    )
    sketches_df = buyer_sketches(master_df)
    overall = index_by_key(estimate_buyers(sketches_df), "period")["all"]
    assert overall["orders"] == 600_000
    assert (overall["buyers"], overall["late_buyers"]) == pytest.approx(
        (200_000, 30_000), rel=0.05
    )
    assert sketches_df.selectExpr("max(length(buyers))").first()[0] < 17_000


def test_route_sketches_cover_routes_with_non_null_distance(spark, awkward_dir):
    estimates = index_by_key(approx_route_distances(spark, awkward_dir), *ROUTE)
    reference_pdf = (
        run_reference_query(awkward_dir, "order_master")
        .select([*ROUTE, DISTANCE])
        .drop_null()
        .to_pandas()
    )
    distances_by_route = dict(list(reference_pdf.groupby(list(ROUTE))[DISTANCE]))
    assert estimates.keys() == distances_by_route.keys()
    for route, row in estimates.items():
        distances = distances_by_route[route]
        assert row["orders"] == len(distances)
        assert (
            max(
                (distances < row[DISTANCE] - 1e-6).sum(),
                (distances > row[DISTANCE] + 1e-6).sum(),
            )
            <= len(distances) / 2
        )


def test_route_sketches_are_compact_and_accurate_when_monthly_distributions_differ(
    spark,
):
    master_df = spark.range(400_000).selectExpr(
        "'AA' AS seller_state",
        "'BB' AS customer_state",
        f"double(id) AS {DISTANCE}",
        f"try_make_timestamp_ntz(2023, int(sqrt(id) / 50), 1, 0, 0, 0) AS {PURCHASED_AT}",
    )
    sketches_df = build_distance_sketches(master_df)
    assert estimate_median_distances(sketches_df).first()[2:] == (
        400_000,
        pytest.approx(200_000, abs=4_000),
    )
    assert sketches_df.selectExpr("count(*)", "max(length(sketch)) < 25000").first()[
        :
    ] == (13, True)


def test_quantile_estimates_are_within_rank_error_bound(spark):
    size = 200_000
    null_features = (
        f"double(NULL) AS {name}" for name in NUMERIC_FEATURES if name != DISTANCE
    )
    master_df = spark.range(size).selectExpr(
        f"id * 7919 % {size} AS {DISTANCE}", *null_features
    )
    for (feature, percent), row in index_by_key(
        estimate_quantiles(master_df), "feature", "percent"
    ).items():
        expected = (
            (size, pytest.approx(size * percent / 100, abs=size / 1_000))
            if feature == DISTANCE
            else (0, None)
        )
        assert (row["orders"], row["estimate"]) == expected


def test_each_order_is_written_unchanged_to_exactly_one_partition(
    spark, awkward_dir, tmp_path
):
    violations_df = quarantine_order_timelines(spark, awkward_dir, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/checked_orders/verdict=clean")
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/checked_orders/verdict=quarantined"
    )
    assert_same_rows(
        clean_df.union(quarantined_df).drop("reasons"),
        read_input(awkward_dir, "market_orders"),
    )
    assert set(index_by_key(quarantined_df, "order_id")) == {
        row["order_id"] for row in records(violations_df)
    }


def test_top_risk_categories_respects_limit(spark, sample_dir):
    expected = run_sql(
        sample_dir, f"FROM ({REFERENCE_QUERIES['top_risk_categories']}) WHERE rank <= 3"
    )
    assert_same_rows(top_risk_categories(spark, sample_dir, limit=3), expected)
