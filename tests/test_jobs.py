"""Tests for the restartable jobs (upsert, refresh, backfill and the full pipeline) and the dashboard."""

import logging
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from duewatch.columns import CATEGORY, PURCHASED_AT
from duewatch.errors import InputError
from duewatch.plans import flow
from duewatch.plans.backfill import MonthlyMaster
from duewatch.plans.dashboard import publish_dashboard
from duewatch.plans.ingest import Exports
from duewatch.plans.master import (
    StoredMaster,
    build_master,
    read_master,
    refresh_master,
)
from duewatch.plans.updates import record_order_history, upsert_orders
from duewatch.plans.workspace import Workspace
from duewatch.sources.csv_files import write_csv
from duewatch.sources.files import StoredPath
from duewatch.sources.periods import PERIOD
from duewatch.sources.schemas import EXPORTS
from duewatch.sources.tables import Tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    index_by_key,
    column,
    split_round_robin,
    run_reference_query,
    make_dataframe,
    read_input,
    records,
    stop,
    write_tables,
)


def _files(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_upsert_tolerates_replays_reordering_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    orders_df = Tables(spark, awkward_dir)["market_orders"]
    first_batch, second_batch, third_batch = (
        make_dataframe(spark, "order_updates", records(part))
        for part in split_round_robin(read_input(awkward_dir, "order_updates"), 3)
    )
    before_crash = upsert_orders(orders_df, [third_batch], str(tmp_path)).toArrow()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredPath, "write_text", stop)
        upsert_orders(orders_df, [second_batch], str(tmp_path))
    assert_same_rows(
        upsert_orders(orders_df, [third_batch], str(tmp_path)), before_crash
    )
    upserted_df = upsert_orders(
        orders_df, [second_batch, first_batch, second_batch], str(tmp_path)
    )
    assert_same_rows(upserted_df, run_reference_query(awkward_dir, "current_orders"))


def test_copied_master_refreshes_without_rebuild(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_dir = str(tmp_path / "original")
    copy_dir = str(tmp_path / "copy")
    build_master(spark, awkward_dir, original_dir)
    base_files = _files(original_dir)
    monkeypatch.setattr(StoredMaster, "build", stop)
    StoredMaster(spark, copy_dir).start_from(StoredMaster(spark, original_dir))
    refreshed_df = refresh_master(
        spark, awkward_dir, Tables(spark, awkward_dir)["order_updates"], copy_dir
    )
    assert_same_rows(
        refreshed_df, run_reference_query(awkward_dir, "refresh_order_master")
    )
    assert _files(original_dir) == base_files


def test_refresh_preserves_existing_files_and_recovers_from_crash(
    spark, sample_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, sample_dir)
    master = StoredMaster(spark, str(tmp_path))
    master.build(tables)
    base_files = _files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredPath, "write_text", stop)
        master.refresh(tables, tables["order_updates"])
    assert_same_rows(master.read(), run_reference_query(sample_dir, "order_master"))

    refresh_master(spark, sample_dir, tables["order_updates"], str(tmp_path))
    refreshed_files = _files(tmp_path)
    assert base_files.items() < refreshed_files.items()
    assert all(
        "changes" in str(path) or "waiting" in path.parts
        for path in refreshed_files.keys() - base_files.keys()
    )
    refresh_master(spark, sample_dir, tables["order_updates"], str(tmp_path))
    assert _files(tmp_path) == refreshed_files
    assert_same_rows(
        read_master(spark, str(tmp_path)),
        run_reference_query(sample_dir, "refresh_order_master"),
    )


def test_median_change_reimputes_unchanged_orders(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        market_orders=[("rated",), ("unrated",)],
        order_items=[("rated",), ("unrated",), ("new",)],
        order_reviews=[("r1", "rated", 1), ("r2", "new", 4), ("r3", "unrated", None)],
    )
    updates_df = make_dataframe(
        spark, "order_updates", [(1, datetime(2024, 1, 1), "new")]
    )
    master_dir = str(tmp_path / "master")
    assert column(
        build_master(spark, data_dir, master_dir), "order_id", "review_score"
    ) == {"rated": 1, "unrated": 1}
    refresh_master(spark, data_dir, updates_df, master_dir)
    assert column(read_master(spark, master_dir), "order_id", "review_score") == {
        "rated": 1,
        "new": 4,
        "unrated": 2.5,
    }


def test_refresh_merges_into_latest_build(spark, tmp_path):
    def write_export(*ids):
        return write_tables(
            tmp_path / ids[-1], market_orders=list(zip(ids)), order_items=list(zip(ids))
        )

    def make_update(update_id, status):
        return make_dataframe(
            spark,
            "order_updates",
            [(update_id, datetime(2024, 1, update_id), "o1", None, status)],
        )

    master_dir = str(tmp_path / "master")
    refresh_master(spark, write_export("o1"), make_update(1, "shipped"), master_dir)
    build_master(spark, latest_data_dir := write_export("o1", "o2", "o3"), master_dir)
    base_files = _files(master_dir)
    refresh_master(spark, latest_data_dir, make_update(2, "delivered"), master_dir)
    statuses = column(read_master(spark, master_dir), "order_id", "order_status")
    assert statuses == {"o1": "delivered", "o2": None, "o3": None}
    assert all(
        "changes" in str(path) for path in _files(master_dir).keys() - base_files.keys()
    )


def test_update_is_deferred_until_order_items_arrive(spark, tmp_path):
    update_df, empty_df = (
        make_dataframe(spark, "order_updates", rows)
        for rows in ([(1, datetime(2024, 1, 1), "new")], [])
    )
    assert refresh_master(
        spark, write_tables(tmp_path / "before"), update_df, str(tmp_path)
    ).isEmpty()
    with_items_dir = write_tables(tmp_path / "after", order_items=[("new",)])
    assert set(
        index_by_key(
            refresh_master(spark, with_items_dir, empty_df, str(tmp_path)), "order_id"
        )
    ) == {"new"}


def test_late_arriving_update_is_inserted_between_identical_states(spark, tmp_path):
    def make_batch(*changes):
        rows = [
            (update_id, datetime(2024, 1, day), "o", None, status)
            for update_id, day, status in changes
        ]
        return make_dataframe(spark, "order_updates", rows)

    def record_versions(*batches):
        history_df = record_order_history(
            make_dataframe(spark, "market_orders", [("o",)]), batches, str(tmp_path)
        )
        versions_df = history_df.selectExpr(
            "version", "order_status", "update_id", "day(valid_from)", "day(valid_to)"
        )
        return sorted(map(tuple, versions_df.collect()))

    first_batch = make_batch(
        (1, 1, None),
        (2, 2, "overruled"),
        (3, 2, "shipped"),
        (4, 9, "shipped"),
        (4, 9, "shipped"),
    )
    assert record_versions(first_batch) == [
        (1, None, None, None, 2),
        (2, "shipped", 3, 2, None),
    ]
    initial_files = _files(tmp_path)
    assert len(record_versions(first_batch)) == 2 and _files(tmp_path) == initial_files
    assert record_versions(make_batch((5, 5, "returned")))[1:] == [
        (2, "shipped", 3, 2, 5),
        (3, "returned", 5, 5, 9),
        (4, "shipped", 4, 9, None),
    ]


def test_order_history_is_independent_of_batching(
    spark, awkward_dir, tmp_path, like_a_cluster
):
    parts = split_round_robin(read_input(awkward_dir, "order_updates"), 3)
    batches = [
        make_dataframe(spark, "order_updates", records(part))
        for part in reversed(parts)
    ]
    history_df = record_order_history(
        Tables(spark, awkward_dir)["market_orders"], batches, str(tmp_path)
    )
    assert_same_rows(history_df, run_reference_query(awkward_dir, "order_versions"))


def test_backfill_resumes_and_overwrites_single_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monthly_master = MonthlyMaster(spark, awkward_dir, str(tmp_path))
    completed_periods = monthly_master.periods[:3]
    pending_periods = monthly_master.periods[3:]
    monthly_master.write(completed_periods)
    initial_files = _files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredPath, "write_text", stop)
        monthly_master.write(pending_periods[:2])

    assert (
        MonthlyMaster(spark, awkward_dir, str(tmp_path)).write(
            only_missing=True, per_job=16
        )
        == pending_periods
    )
    all_files = _files(tmp_path)
    assert initial_files.items() < all_files.items()
    monthly_master.write(["2023-03"])
    assert {
        path.parent.name for path in all_files.keys() ^ _files(tmp_path).keys()
    } == {f"{PERIOD}=2023-03"}
    assert_same_rows(
        monthly_master.read().drop(PERIOD),
        run_reference_query(awkward_dir, "order_master"),
    )
    with pytest.raises(InputError, match="2023-04"):
        monthly_master.write(["../elsewhere"])


def test_order_moved_to_another_partition_is_not_duplicated(spark, tmp_path):
    for month in ("01", "02"):
        order = {"order_id": "o", PURCHASED_AT: f"2023-{month}-15 00:00:00"}
        data_dir = write_tables(
            tmp_path / month, market_orders=[order], order_items=[("o",)]
        )
        monthly_master = MonthlyMaster(spark, data_dir, str(tmp_path))
        monthly_master.write()
    assert column(monthly_master.read(), "order_id", PERIOD) == {"o": "2023-02"}


def test_moved_order_requires_writing_both_partitions_together(spark, tmp_path):
    def make_monthly_master(month):
        order = {"order_id": "o", PURCHASED_AT: f"2023-{month}-15 00:00:00"}
        data_dir = write_tables(
            tmp_path / month, market_orders=[order], order_items=[("o",)]
        )
        return MonthlyMaster(spark, data_dir, str(tmp_path))

    make_monthly_master("01").write()
    corrected_master = make_monthly_master("02")
    for period in ("2023-01", "2023-02"):
        with pytest.raises(InputError, match="together: 2023-01, 2023-02"):
            corrected_master.write([period])
    corrected_master.write(["2023-03"])
    assert column(corrected_master.read(), "order_id", PERIOD) == {"o": "2023-01"}
    corrected_master.write(["2023-02", "2023-01"], per_job=1)
    assert column(corrected_master.read(), "order_id", PERIOD) == {"o": "2023-02"}


def test_flow_reruns_only_incomplete_or_stale_stages(
    spark, awkward_dir, few_trees, tmp_path, monkeypatch, caplog
):
    raw_dir, processed_dir, results_dir = (
        str(tmp_path / name) for name in ("raw", "processed", "results")
    )
    for name in EXPORTS:
        write_csv(Tables(spark, awkward_dir)[name], Exports(raw_dir).location(name))
    shutil.copy(f"{awkward_dir}/risk_requests.parquet", raw_dir)
    caplog.set_level(logging.INFO, flow.log.name)

    def run():
        caplog.clear()
        scores = flow.run_flow(
            spark, Exports(raw_dir), processed_dir, results_dir
        ).toArrow()
        return scores, [
            record.args[0]
            for record in caplog.records
            if record.msg.startswith("Running")
        ]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(flow, "train_model", stop)
        run()
    assert not Path(results_dir).exists()

    scores, stages = run()
    assert stages == ["train", "score"]
    assert (
        index_by_key(scores, "request_id").keys()
        == index_by_key(
            run_reference_query(awkward_dir, "complete_requests"), "request_id"
        ).keys()
    )
    assert run()[1] == []

    next(Path(results_dir, "request_scores").glob("*.parquet")).write_bytes(b"cut off")
    rerun_scores, stages = run()
    assert stages == ["score"]
    assert_same_rows(rerun_scores, scores)

    write_csv(
        Tables(spark, awkward_dir)["sellers"], Exports(raw_dir).location("sellers")
    )
    assert run()[1] == ["ingest", "master", "train", "score"]


def test_changed_input_tables_use_new_workspace(spark, tmp_path):
    original_dir = Workspace(spark, write_tables(tmp_path)).folder
    assert Workspace(spark, str(tmp_path)).folder == original_dir
    assert (
        Workspace(spark, write_tables(tmp_path, sellers=[("s",)])).folder
        != original_dir
    )


def test_dashboard_publishes_tables_and_summary(spark, workspace, sample_dir, tmp_path):
    (summary,) = records(
        publish_dashboard(spark, workspace.folder, workspace.bundle_dir, str(tmp_path))
    )
    states, categories, feature_domains = tables = [
        run_reference_query(sample_dir, name)
        for name in ("state_delay", "lowest_rated_categories", "feature_domains")
    ]
    for name, expected in zip(
        ("state_delay", "lowest_rated_categories", "feature_domains"), tables
    ):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected)
    (class_balance,) = records(run_reference_query(sample_dir, "target_balance"))
    assert summary == {
        "orders": class_balance["orders"],
        "orders_text": f"{class_balance['orders']:,}",
        "late_rate": class_balance["late_rate"],
        "late_rate_text": f"{class_balance['late_rate']:.2%}",
        "state_rows": len(states),
        "category_rows": len(categories),
        "choice_rows": len(feature_domains),
        "worst_state": column(states, "rank", "customer_state")[1],
        "lowest_rated_category": column(categories, "rank", CATEGORY)[1],
        "active_model": workspace.bundle().model.name.replace("_", " ").title(),
    }
