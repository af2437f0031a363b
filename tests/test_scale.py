"""Tests for the physical plan properties needed to scale to large, skewed data."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from duewatch.operators import running
from duewatch.operators.joins import join_summary, filter_by_keys
from duewatch.orders.master import join_order_facts
from duewatch.plans.master import StoredMaster
from duewatch.reports import states
from duewatch.reports.queries import state_delay, worst_sellers_by_state
from duewatch.scoring.requests import IS_VALID, parse_requests
from duewatch.session import settings
from duewatch.sources.schemas import EXPORTS
from duewatch.sources.scratch import materialize
from duewatch.sources.tables import Tables
from tests.support import column, write_tables

NUM_ORDERS = 30_000

# Lower Spark's partition split thresholds so that kilobytes of test data trigger the same skew handling as gigabytes.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def _get_final_plan(df, capsys, mode="simple"):
    df.collect()
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory):
    """Write a skewed dataset in which half of all orders share one customer, seller, product and postal prefix."""
    base_dir = tmp_path_factory.mktemp("lopsided")
    keys = [str(i if i % 2 else 0) for i in range(NUM_ORDERS)]
    staging_dir = write_tables(
        base_dir / "single files",
        market_orders=[(f"o{i}", key) for i, key in enumerate(keys)],
        order_items=[(f"o{i}", 1, key, key, i, 1) for i, key in enumerate(keys)],
        customers=[(key, key, int(key)) for key in set(keys)],
        sellers=[(key, int(key)) for key in set(keys)],
        products=[(key, "toys") for key in set(keys)],
        geolocation=[(int(key), 1.0, 2.0) for key in set(keys)],
    )
    repartitioned_tables = Tables(spark, str(base_dir))
    for name in EXPORTS:
        Tables(spark, staging_dir)[name].repartition(8).write.parquet(
            repartitioned_tables.location(name)
        )
    return repartitioned_tables.folder


def test_master_uses_skew_join_for_every_hot_key(spark, lopsided_dir, capsys):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        plan = _get_final_plan(join_order_facts(Tables(spark, lopsided_dir)), capsys)
    skew_join_keys = set(re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)#", plan))
    assert skew_join_keys >= {"customer_id", "seller_id", "product_id"}
    assert skew_join_keys >= {"customer_zip_code_prefix", "seller_zip_code_prefix"}
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast", plan)


def test_join_summary_uses_skew_join_for_hot_key(spark, lopsided_dir, capsys):
    items_df = Tables(spark, lopsided_dir)["order_items"]
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        plan = _get_final_plan(
            join_summary(
                items_df, items_df.groupBy("seller_id").count(), ["seller_id"]
            ),
            capsys,
        )
    assert "skew=true" in plan


def test_filter_by_keys_uses_skew_join_before_aggregation(spark, lopsided_dir, capsys):
    tables = Tables(spark, lopsided_dir)
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        filtered_df = filter_by_keys(
            tables["order_items"], tables["sellers"], "seller_id"
        )
        plan = _get_final_plan(
            filtered_df.groupBy("seller_id").agg({"order_id": "max"}), capsys
        )
    assert "skew=true" in plan


def test_running_totals_split_skewed_group_into_balanced_partitions(
    spark, like_a_cluster, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        running,
        "materialize",
        lambda *args: materialized_dfs.append(materialize(*args))
        or materialized_dfs[0],
    )
    df = spark.range(NUM_ORDERS).selectExpr(
        "if(id % 10 = 0, id, 0) AS seller", "id", "1 AS amount"
    )
    running.with_running_totals(df, ["seller"], ["id"], ["amount"])
    assert (
        materialized_dfs[0]
        .groupBy("slice_id")
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < NUM_ORDERS / 5
    )


def test_report_prunes_unused_columns(spark, sample_dir, capsys, monkeypatch):
    # Ranking materializes its input, which would hide the raw table scans from the plan.
    monkeypatch.setattr(states, "ranked", lambda df, _order_by: df)
    plan = _get_final_plan(state_delay(spark, sample_dir), capsys, "formatted")
    scanned_columns = {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    date_columns = {"order_delivered_customer_date", "order_estimated_delivery_date"}
    assert scanned_columns == {
        "order_id",
        "customer_id",
        "customer_state",
        *date_columns,
    }


def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, capsys):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        _get_final_plan(worst_sellers_by_state(spark, sample_dir), capsys),
    )


def test_filtering_requests_does_not_reparse_json(spark, sample_dir, capsys):
    capsys.readouterr()
    parse_requests(Tables(spark, sample_dir)["risk_requests"]).where(IS_VALID).explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("from_json(StructField(parts") == 1


def test_request_bodies_are_parsed_before_shuffle(spark, sample_dir, capsys):
    capsys.readouterr()
    parse_requests(Tables(spark, sample_dir)["risk_requests"]).explain()
    above_shuffle, _, below_shuffle = capsys.readouterr().out.partition("Exchange")
    assert "from_json" in below_shuffle and "from_json" not in above_shuffle


def test_build_scans_each_raw_table_once(spark, sample_dir, tmp_path, capsys):
    tables = Tables(spark, sample_dir)
    read_counts = Counter()

    def spy_read(name):
        read_counts[name] += 1
        return tables[name]

    StoredMaster(spark, str(tmp_path)).build(
        tables.replacing(**{name: partial(spy_read, name) for name in EXPORTS})
    )
    assert read_counts == Counter(EXPORTS)
    capsys.readouterr()
    join_order_facts(tables).explain("formatted")
    assert Counter(
        re.findall(r"Location: .*/(\w+)\.parquet", capsys.readouterr().out)
    ) <= Counter(EXPORTS)


@pytest.mark.parametrize(("stray_reviews", "writes"), [(0, 1), (5, 3)])
def test_build_rewrites_rows_only_when_median_changes(
    spark, tmp_path, monkeypatch, stray_reviews, writes
):
    ratings = [("a", 5), ("b", 4), ("c", 2), *[("unlisted", 1)] * stray_reviews]
    tables_dir = write_tables(
        tmp_path / "tables",
        market_orders=[(order_id,) for order_id in "abcd"],
        order_items=[(order_id, 1) for order_id in "abcd"],
        order_reviews=[(f"r{i}", *rating) for i, rating in enumerate(ratings)],
    )
    master_write_flags = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        master_write_flags.append("score_imputed" in writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    master = StoredMaster(spark, str(tmp_path))
    master.build(Tables(spark, tables_dir))
    assert column(master.read(), "order_id", "review_score") == {
        "a": 5,
        "b": 4,
        "c": 2,
        "d": 4,
    }
    assert sum(master_write_flags) == writes
