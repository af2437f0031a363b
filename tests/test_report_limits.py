"""Test each report against small, hand-computed cases on both sides of every threshold."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from duewatch.columns import (
    APPROVED_AT,
    CATEGORY,
    DELIVERED_AT,
    DISTANCE,
    FEATURES,
    LABEL,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SHIPPED_AT,
)
from duewatch.features import diagnostics
from duewatch.features.lookups import Lookups
from duewatch.models.rules import compare_rules
from duewatch.orders.geography import median_centroids
from duewatch.quality.integrity import audit_referential_integrity
from duewatch.quality.payments import reconcile_payments
from duewatch.reports import (
    buyers,
    categories,
    forecast,
    fulfilment,
    overview,
    routes,
    sellers,
    states,
)
from duewatch.scoring.drift import compute_feature_drift
from duewatch.scoring.quotes import complete_quote_features
from duewatch.scoring.requests import impute_valid_requests, parse_requests
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.tables import Tables
from tests.support import index_by_key, make_dataframe, write_tables

SECOND_IN_DAYS = 1 / 86_400
AB, BA = (
    {"seller_state": seller, "customer_state": customer}
    for seller, customer in ("AB", "BA")
)
_DATES = {
    "bought": PURCHASED_AT,
    "approved": APPROVED_AT,
    "shipped": SHIPPED_AT,
    "arrived": DELIVERED_AT,
    "promised": ESTIMATED_DELIVERY,
}


def day(offset):
    return date(2023, 1, 1) + timedelta(offset)


def orders(count=1, late=0, category="toys", **columns):
    """Return ``count`` copies of a master row, the first ``late`` labelled late. Dates are day offsets from 2023-01-01."""
    for alias, name in _DATES.items():
        if (days := columns.pop(alias, None)) is not None:
            columns[name] = datetime(2023, 1, 1) + timedelta(
                seconds=round(days * 86_400)
            )
    return [
        {CATEGORY: category, "payment_type": "card", LABEL: int(n < late), **columns}
        for n in range(count)
    ]


@pytest.fixture
def master(spark):
    def build(*groups):
        rows = [
            {"order_id": f"o{i:03d}"} | row for i, row in enumerate(sum(groups, []))
        ]
        return make_dataframe(spark, "order_master", rows).coalesce(1)

    return build


def assert_rows(df, *expected):
    actual = sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    assert actual == [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def test_category_rankings_require_30_orders_and_break_ties_by_name(master):
    master_df = master(
        orders(29, 29, "few", review_score=1.0),
        orders(30, 3, "b", review_score=4.125),
        orders(60, 6, "a", review_score=4.125),
        orders(32, 1, "c", review_score=2.0),
    )
    expected = [
        ("a", 0.1, 60, 4.12, 1),
        ("b", 0.1, 30, 4.12, 2),
        ("c", 0.0312, 32, 2, 3),
    ]
    assert_rows(categories.most_often_late(master_df), *expected)
    assert_rows(
        categories.lowest_rated(master_df).select(CATEGORY, "rank"),
        ("a", 2),
        ("b", 3),
        ("c", 1),
    )
    assert_rows(
        categories.category_figures(master_df).where("orders < 31"),
        ("b", 0.1, 30, 4.125),
        ("few", 1, 29, 1),
    )


def test_category_rankings_default_to_top_10_and_top_15(master):
    master_df = master(
        *(orders(30, i, f"c{i}", review_score=float(i)) for i in range(16))
    )
    assert {row[0] for row in categories.most_often_late(master_df).collect()} == {
        f"c{n}" for n in range(6, 16)
    }
    assert {row[0] for row in categories.lowest_rated(master_df).collect()} == {
        f"c{n}" for n in range(15)
    }


def test_cube_distinguishes_null_state_from_subtotal(master):
    cube_df = overview.late_rate_cube(
        master(orders(3, 1, review_score=4.0, **AB), orders(review_score=2.0))
    )
    assert cube_df.count() == 12 * 2 + 4
    assert_rows(
        cube_df.where("rolled_up IN (7, 15)"),
        (7, "A", "*", "*", "*", 3, 1, 1 / 3, 4),
        (7, "unknown", "*", "*", "*", 1, 0, 0, 2),
        (15, "*", "*", "*", "*", 4, 1, 0.25, 3.5),
    )


def test_delay_band_boundaries_and_bad_review_threshold(master):
    scores_by_delay = {
        None: 3.0,
        -1: None,
        0: 5.0,
        1: 2.5,
        3: 2.0,
        4: 1.0,
        7: 1.0,
        8: None,
    }
    master_df = master(
        *(
            orders(dias_retraso=delay, review_score=score)
            for delay, score in scores_by_delay.items()
        )
    )
    assert_rows(
        categories.scores_by_delay_band(master_df).drop(CATEGORY),
        ("late_1_3", 2, 2, 2.25, 0.5),
        ("late_4_7", 2, 2, 1, 1),
        ("late_8_plus", 1, 0, None, None),
        ("on_time", 2, 1, 5, 0),
        ("unresolved", 1, 1, 3, 0),
    )


def test_monthly_trend_lag_is_null_after_missing_month(master):
    master_df = master(
        orders(2, 1, bought=31 - SECOND_IN_DAYS, dias_retraso=0, **AB),
        orders(2, 0, bought=0, **AB),
        orders(1, 1, bought=31, dias_retraso=1, **AB),
        orders(bought=90, **AB),
        orders(bought=365, **AB),
    )
    assert_rows(
        states.monthly_trend(master_df).drop("customer_state"),
        (date(2023, 1, 1), 4, 1, 2, 0.25, 0.5, None, None),
        (date(2023, 2, 1), 1, 1, 0, 1, 1, 0.25, None),
        (date(2023, 4, 1), 1, 0, 1, 0, None, None, None),
        (date(2024, 1, 1), 1, 0, 1, 0, None, None, 0.25),
    )


def test_backlog_counts_open_before_delivery_date_and_overdue_after_promised_date(
    master,
):
    master_df = master(
        orders(bought=0.5, promised=1, arrived=3.5, **AB),
        orders(bought=2, promised=3, order_status="shipped", **AB),
        orders(bought=1, arrived=1.5, **AB),
        orders(bought=4, order_status="canceled", **AB),
    )
    expected = [(1, 0), (1, 0), (2, 1), (1, 0), (1, 1)]
    assert_rows(
        states.daily_backlog(master_df),
        *(("B", day(n), *counts) for n, counts in enumerate(expected)),
    )


def test_route_ranking_requires_30_orders_and_breaks_ties_by_state(master):
    master_df = master(
        orders(30, 3, dias_retraso=2, **BA),
        orders(30, 3, dias_retraso=5, **AB),
        orders(29, 29, seller_state="A", customer_state="A"),
        orders(30, 30, seller_state="A"),
    )
    assert_rows(
        routes.late_rate_ranking(master_df),
        ("A", "B", 30, 3, 0.1, 5, 1),
        ("B", "A", 30, 3, 0.1, 2, 2),
    )


def test_rolling_window_includes_27_preceding_days(master):
    master_df = master(
        orders(2, 2, promised=0, **AB),
        orders(3, 0, promised=27.9, **AB),
        orders(1, 1, promised=28, **AB),
    )
    result_df = routes.rolling_late_rate(master_df).select(
        "due_date", "window_orders", "window_late", "window_late_rate"
    )
    assert_rows(
        result_df, (day(0), 2, 2, 1), (day(27), 5, 2, 0.4), (day(28), 4, 1, 0.25)
    )


def test_suggested_promise_is_p95_delivery_time_in_whole_days(master):
    master_df = master(
        orders(38, bought=0, arrived=4, promised=6, **AB),
        orders(2, 2, bought=0, arrived=9, promised=6, **AB),
        orders(28, bought=0, arrived=4, promised=9, **BA),
        orders(2, bought=0, arrived=7 + SECOND_IN_DAYS, promised=9, **BA),
        orders(
            29, bought=0, arrived=1, promised=9, seller_state="A", customer_state="A"
        ),
    )
    assert_rows(
        routes.suggested_promises(master_df),
        ("A", "B", 40, 4, 6, 0.95, 4, 0.95),
        ("B", "A", 30, 4, 9, 1, 8, 1),
    )


@pytest.mark.parametrize(("stuck", "days"), [(0, 5), (2, 20), (5, 20), (6, None)])
def test_stuck_orders_delay_revised_date_or_make_it_null(master, stuck, days):
    """Of 45 deliveries, 41 occur on day 5 and the rest on day 20. With five stuck orders, exactly 90% are delivered."""
    master_df = master(
        orders(
            order_id="asked", bought=100, promised=110, order_status="shipped", **AB
        ),
        orders(41, bought=0, arrived=5, **AB),
        orders(4, bought=0, arrived=20, **AB),
        orders(stuck, bought=0, order_status="shipped", **AB),
        orders(bought=102, order_status="canceled", **AB),
    )
    result_df = (
        forecast.revised_dates(master_df)
        .where("order_id = 'asked'")
        .drop("order_id", "customer_id", "promised_date")
    )
    assert_rows(
        result_df, (2, "route", 45 + stuck, days and day(100 + days), days != 5)
    )


def test_recent_open_order_is_censored_at_its_current_age(master):
    open_orders = orders(50, bought=97, order_status="shipped", **AB) + orders(
        bought=100, order_status="shipped", **BA
    )
    result_df = forecast.revised_dates(
        master(open_orders, orders(29, bought=0, arrived=5, **AB))
    )
    assert_rows(
        result_df.select("basis", "expected_by").distinct(),
        ("all_routes", day(105)),
        ("none", None),
    )


def test_scorecard_compares_seller_to_route_baselines(master):
    master_df = master(
        orders(2, 2, seller_id="slow", approved=0, shipped=2, review_score=1.0, **AB),
        orders(2, 0, seller_id="slow", approved=0, shipped=1, review_score=4.0, **BA),
        orders(3, 0, seller_id="quick", approved=1, shipped=0, **AB),
        orders(3, 0, **AB),
    )
    assert_rows(
        sellers.scorecard(master_df),
        ("quick", 3, 0, 0, 0.75, 0, None, None),
        ("slow", 4, 2, 0.5, 0.5, 4, 2.5, 36),
    )


def test_ranks_top_five_sellers_per_state_counting_distinct_orders(spark, master):
    items = [("o000", 1, None, seller) for seller in [*"abcdefff", None]]
    items += [("o001", 1, None, "f"), ("o002", 1, None, "e")]
    result_df = sellers.rank_worst_sellers_by_state(
        master(orders(3, 2, **AB)), make_dataframe(spark, "order_items", items)
    )
    assert_rows(
        result_df,
        *(("B", seller, 1, 0.5, rank) for rank, seller in enumerate("abcd", 2)),
        ("B", "f", 2, 1, 1),
    )


def test_seller_history_ends_before_purchase_with_inclusive_90_day_lookback(master):
    late_by_delivery_day = {
        10 - SECOND_IN_DAYS: 1,
        10: 1,
        100 - SECOND_IN_DAYS: 0,
        100: 1,
    }
    history = (
        orders(1, late, seller_id="s", arrived=offset)
        for offset, late in late_by_delivery_day.items()
    )
    master_df = master(orders(1, 1, seller_id="s", bought=100, arrived=50), *history)
    assert_rows(sellers.record_at_purchase(master_df), ("o000", "s", 3, 2, 2 / 3, 2, 1))


def test_stage_times_include_zero_and_exclude_negative_durations(master):
    approvals = (orders(bought=0, approved=hours / 24) for hours in (-1, 0, 2, 10))
    result_df = fulfilment.stage_times(
        master(*approvals, orders(1, 1, shipped=0, arrived=1, **AB))
    )
    assert_rows(
        result_df,
        ("A", 1, "transit", 1, 24, 24, 24.0),
        ("unknown", 0, "approval", 3, 4, 2, 8.4),
    )


def test_undelivered_order_becomes_overdue_24_hours_after_promised_date(master):
    cases = [
        ("shipped", 9),
        (None, 9 + SECOND_IN_DAYS),
        ("shipped", None),
        ("returned", 0),
        ("unavailable", 0),
    ]
    undelivered = (
        orders(order_status=status, promised=offset) for status, offset in cases
    )
    result_df = fulfilment.undelivered_orders(
        master(*undelivered, orders(bought=10, arrived=11))
    )
    expected = [
        (1, "overdue"),
        (0, "in_time"),
        (None, "no_promise"),
        (10, "date_missing"),
        (10, "closed"),
    ]
    assert_rows(
        result_df.drop("order_status"),
        *((f"o00{i}", *row) for i, row in enumerate(expected)),
    )


def test_repeat_purchase_window_is_180_days_inclusive(master):
    purchases = {
        "in time": (0, 180),
        "too late": (0, 180 + SECOND_IN_DAYS),
        "at once": (0, 0),
        "too new": (20 + SECOND_IN_DAYS, 200),
    }
    groups = [
        orders(customer_unique_id=buyer, bought=offset)
        for buyer, offsets in purchases.items()
        for offset in offsets
    ]
    groups.append(orders(1, 1, customer_unique_id="just old enough", bought=20))
    assert_rows(
        buyers.return_rates(master(*groups)),
        (day(0), 0, 3, 1, 1 / 3),
        (day(0), 1, 1, 0, 0),
    )


@pytest.mark.parametrize("price", [2.0, 1e9])
def test_auc_treats_values_equal_to_six_decimals_as_ties(master, price):
    tied_orders = orders(total_price=price) + orders(1, 1, total_price=price + 3e-7)
    master_df = master(orders(total_price=1.0), tied_orders, orders(1, 1))
    result_df = diagnostics.separating_power(master_df).where("orders > 0")
    assert_rows(result_df, ("total_price", 3, 1, price, (price + 1) / 2, 0.75))


def test_tied_values_share_their_lowest_decile(master):
    priced_orders = (
        orders(3, 1, total_price=1.0)
        + orders(6, total_price=2.0)
        + orders(1, 1, total_price=3.0)
    )
    deciles_df = diagnostics.late_rate_by_decile(master(priced_orders, orders(2, 1)))
    result_df = deciles_df.where("feature = 'total_price'").select(
        "decile", "orders", "late_rate"
    )
    assert_rows(result_df, (0, 2, 0.5), (1, 3, 1 / 3), (4, 6, 0), (10, 1, 1))


def test_rules_alert_only_above_overall_rate_and_ties_select_first_rule(master):
    master_df = master(
        orders(4, 2, purchase_month=1, **AB), orders(6, 1, purchase_month=2, **BA)
    )
    predictive_metrics = (2, 2, 1, 5, 0.5, 2 / 3, 4 / 7, 14.5 / 21)
    no_alert_metrics = (0, 0, 3, 7, 0, 0, 0, 0.5)
    assert_rows(
        compare_rules(master_df),
        ("category", *no_alert_metrics, False),
        ("month", *predictive_metrics, False),
        ("route", *predictive_metrics, True),
    )


def test_centroids_deduplicate_points_and_count_outliers_beyond_one_degree(spark):
    points = [
        (1, lat, 0.0)
        for lat in (-1.0, -0.5, 0.0, 0.5, *[1.001] * 9, float("nan"), None)
    ] + [(None, 0.0, 0.0)]
    result_df = median_centroids(
        make_dataframe(spark, "geolocation", [*points, (2, 1.0, 4.0), (2, 2.0, 3.0)])
    )
    assert_rows(result_df, (1, 5, 0, 0, 1), (2, 2, 1.5, 3.5, 0))


def test_payment_reconciliation_has_one_cent_tolerance(spark):
    payments = {
        "over": 11.02,
        "cent over": 11.01,
        "cent under": 10.99,
        "under": 10.98,
        "blank": None,
    }
    order_ids = [*payments, "unpaid"]
    result_df = reconcile_payments(
        make_dataframe(spark, "market_orders", list(zip([*order_ids, "no lines"]))),
        make_dataframe(
            spark,
            "order_items",
            [(order_id, 1, None, None, 10, 1) for order_id in [*order_ids, "unknown"]],
        ),
        make_dataframe(
            spark,
            "order_payments",
            [(order_id, 1, None, 1, value) for order_id, value in payments.items()],
        ),
    )
    assert_rows(
        result_df.select("order_id", "difference", "finding"),
        ("blank", -11, "underpaid"),
        ("over", Decimal("0.02"), "overpaid"),
        ("under", Decimal("-0.02"), "underpaid"),
        ("unpaid", -11, "unpaid"),
    )


def test_integrity_audit_distinguishes_null_from_unmatched_keys(spark, tmp_path):
    items = [
        ("a", 1, None, "s"),
        ("a", 2, None, None),
        *[("stray", 1, None, "gone")] * 3,
    ]
    data_dir = write_tables(
        tmp_path, market_orders=[("a",), ("b",)], order_items=items, sellers=[("s",)]
    )
    relationships = index_by_key(
        audit_referential_integrity(Tables(spark, data_dir)), "from_table", "to_table"
    )
    assert list(relationships["order_items", "sellers"].values())[2:] == [5, 1, 3, 1, 1]
    assert list(relationships["market_orders", "order_items"].values())[2:] == [
        2,
        0,
        1,
        1,
        2,
    ]


def _make_parsed_requests(spark, *overrides):
    bodies = (json.dumps({**AB, CATEGORY: "toys", **fields}) for fields in overrides)
    return parse_requests(
        make_dataframe(
            spark,
            "risk_requests",
            [(request_id, None, body) for request_id, body in enumerate(bodies)],
        )
    )


def test_drift_ignores_invalid_requests_and_counts_out_of_range_values_as_unseen(
    spark, master
):
    payloads = [{"total_price": price} for price in (1, 2, 0.5, "invalid")] + [
        {"total_price": 2.5, CATEGORY: "kites"}
    ]
    result_df = compute_feature_drift(
        master(orders(5, total_price=1.0), orders(5, total_price=2.0)),
        _make_parsed_requests(spark, *payloads),
    )
    assert_rows(
        result_df.dropna(), (CATEGORY, 10, 4, 0.25, 1), ("total_price", 10, 4, 0.25, 2)
    )


@pytest.fixture
def lookups(spark):
    baselines = (
        dict.fromkeys(FEATURES, 7.0) | AB | {CATEGORY: "toys", "payment_type": "card"}
    )
    distances_df = create_local_dataframe(
        spark,
        [("A", "B", 3.0)],
        f"seller_state string, customer_state string, {DISTANCE} double",
    )
    return Lookups(baselines, distances_df)


def test_request_imputation_preserves_zero_and_does_not_derive_features(spark, lookups):
    imputed_df = impute_valid_requests(
        _make_parsed_requests(
            spark, {DISTANCE: 0, "total_price": 50}, {DISTANCE: None}, BA
        ),
        lookups,
    )
    result_df = imputed_df.select(
        "request_id", DISTANCE, "distance_source", "total_price", "avg_price"
    )
    assert_rows(
        result_df,
        (0, 0, "given", 50, 7),
        (1, 3, "route", 7, 7),
        (2, 7, "baseline", 7, 7),
    )


def test_quote_features_assume_single_item_paid_in_full(spark, lookups):
    quotes = [
        (1, *[None] * 4, float("nan"), 50.0, 0.0, -1.0),
        (2, "B", "A", *[None] * 4, 2.0, 0.0),
    ]
    features_df = complete_quote_features(
        make_dataframe(spark, "risk_quotes", quotes), lookups
    )
    result_df = features_df.select(
        "quote_id",
        DISTANCE,
        "avg_price",
        "avg_freight",
        "payment_value",
        "payment_installments",
    )
    assert_rows(result_df, (1, 3, 50, 0, 50, 0), (2, 7, 7, 2, 9, 0))
