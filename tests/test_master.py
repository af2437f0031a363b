"""Tests for the order master's business rules, each using a handcrafted order, and for its build job."""

import json

import pyarrow.parquet as pq
import pytest

from duewatch.columns import (
    APPROVED_AT,
    CATEGORY,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
)
from duewatch.errors import InputError
from duewatch.orders.labels import label_orders
from duewatch.plans.master import build_master, read_master
from duewatch.sources.schemas import EXPORTS, SCHEMAS
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    make_dataframe,
    read_input,
    records,
    write_tables,
)


@pytest.mark.parametrize(
    ("promised", "delivered", "delay", "late"),
    [
        ("2023-01-10 00:00:00", "2023-01-10 23:59:59", 0, 0),
        ("2023-01-10 00:00:00", "2023-01-11 00:00:00", 1, 1),
        ("2023-01-10 00:00:00", "2023-01-09 23:00:00", -1, 0),
        ("2023-01-10 12:00:00", "2023-01-11 06:00:00", 0, 0),
        ("2023-03-12 00:00:00", "2023-03-13 00:00:00", 1, 1),
        ("2023-01-10 00:00:00", "2023-02-30 00:00:00", None, 0),
        (None, "2023-01-11 00:00:00", None, 0),
    ],
)
def test_order_is_late_when_delayed_at_least_24_hours(
    spark, promised, delivered, delay, late
):
    order = label_orders(
        make_dataframe(
            spark,
            "market_orders",
            [{ESTIMATED_DELIVERY: promised, DELIVERED_AT: delivered}],
        )
    ).first()
    assert (order.dias_retraso, order.entrego_tarde) == (delay, late)


@pytest.fixture(scope="module")
def master(spark, tmp_path_factory):
    monday_timestamps = {
        PURCHASED_AT: "2023-01-02 08:00:00",
        APPROVED_AT: "2023-01-02 09:30:00",
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("cases"),
        market_orders=[{"order_id": "full", "customer_id": "c", **monday_timestamps}]
        + [
            (order_id, "stranger")
            for order_id in ("tie", "priceless", "bare", "vouchers", "no lines")
        ],
        customers=[("c", "buyer", 1, "Town", "AA")],
        sellers=[("near", 1, None, "AA"), ("far", 2, None, "BB")],
        products=[("sofa", "móveis"), ("kite", "pipas"), ("mystery", None)],
        category_translation=[("móveis", "furniture")],
        geolocation=[
            (1, 0.0, 0.0),
            (1, 2.0, 2.0),
            (1, float("nan"), None),
            (2, 4.0, 5.0),
        ],
        order_items=[
            ("full", 1, "kite", "near", 10, 1),
            ("full", 2, "sofa", "far", 30, 2),
            ("tie", 2, "sofa", "far", 30, 0),
            ("tie", 1, "kite", "near", 30, 0),
            ("tie", 0, "sofa", "far", None, 0),
            ("priceless", None, "mystery", None, None, None),
            ("bare", 1, "unlisted", "unlisted", 5, 0),
            ("vouchers", 1, "sofa", "far", 100, 0),
            ("not exported", 1, "sofa", "far", 1, 0),
        ],
        order_payments=[
            ("full", 1, "card", 3, 40),
            ("full", 2, "slip", 1, 3),
            ("vouchers", 1, "voucher", 1, 30),
            ("vouchers", 2, "voucher", 1, 30),
            ("vouchers", 3, "card", 1, 40),
        ],
        order_reviews=[
            ("r1", "full", 3),
            ("r2", "full", 5),
            ("r3", "tie", 1),
            (None, "priceless", 2),
            ("r4", "vouchers", 3),
            ("r5", "no lines", 5),
            ("r6", "not exported", 5),
        ],
    )
    return index_by_key(build_master(spark, data_dir, data_dir), "order_id")


def test_keeps_only_exported_orders_with_items(master):
    assert set(master) == {"full", "tie", "priceless", "bare", "vouchers"}


@pytest.mark.parametrize(
    ("order_id", "expected"),
    [
        (
            "full",
            {
                "item_count": 2,
                "total_price": 40,
                "avg_price": 20,
                "payment_value": 43,
                "review_score": 4,
            },
        ),
        (
            "full",
            {
                "seller_id": "far",
                CATEGORY: "furniture",
                "customer_lat": 1,
                "distancia_aprox": 5,
            },
        ),
        (
            "full",
            {"approval_time_hours": 1.5, "purchase_month": 1, "purchase_dayofweek": 0},
        ),
        (
            "tie",
            {
                "seller_id": "near",
                CATEGORY: "pipas",
                "item_count": 3,
                "total_price": 60,
                "avg_price": 30,
            },
        ),
        ("tie", {"customer_state": None, "seller_lat": 1, "distancia_aprox": None}),
        (
            "priceless",
            {"item_count": 0, "total_price": 0, "avg_price": None, CATEGORY: "unknown"},
        ),
        ("priceless", {"review_score": 2, "review_count": 0}),
        (
            "bare",
            {
                "payment_type": "unknown",
                "payment_value": None,
                "payment_count": None,
                CATEGORY: "unknown",
            },
        ),
        (
            "bare",
            {
                "review_score": 2.5,
                "review_count": 0,
                "seller_id": "unlisted",
                "seller_state": None,
            },
        ),
        (
            "vouchers",
            {"payment_type": "card", "payment_value": 100, "payment_count": 3},
        ),
    ],
)
def test_order_values(master, order_id, expected):
    assert {name: master[order_id][name] for name in expected} == expected


def test_build_overwrites_existing_master_and_reports_class_balance(
    spark, awkward_dir, sample_dir, tmp_path
):
    master_dir = str(tmp_path / "not" / "there" / "yet")
    build_master(spark, sample_dir, master_dir)
    master_df = build_master(spark, awkward_dir, master_dir)
    assert master_df.schema == SCHEMAS["order_master"]
    assert_same_rows(
        read_master(spark, master_dir), run_reference_query(awkward_dir, "order_master")
    )
    with open(f"{master_dir}/order_master_summary.json") as summary_file:
        class_balance = records(run_reference_query(awkward_dir, "target_balance"))[0]
        assert json.load(summary_file) == pytest.approx(
            {"columns": 37, **class_balance}
        )


def test_error_identifies_missing_table_or_column(spark, awkward_dir, tmp_path):
    for name in set(EXPORTS) - {"sellers"}:
        pq.write_table(read_input(awkward_dir, name), tmp_path / f"{name}.parquet")
    with pytest.raises(InputError, match="Table sellers is missing"):
        build_master(spark, str(tmp_path), str(tmp_path / "out"))
    pq.write_table(
        read_input(awkward_dir, "sellers").drop_columns("seller_state"),
        tmp_path / "sellers.parquet",
    )
    with pytest.raises(InputError, match="sellers.*lacks.*seller_state"):
        build_master(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
