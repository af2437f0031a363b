"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from duewatch.columns import DISTANCE, FEATURES, NUMERIC_FEATURES
from duewatch.scoring.answers import PREDICTION_COLUMNS, predict_requests
from duewatch.scoring.requests import parse_requests, get_invalid_requests
from duewatch.sources.keyed_table import KeyedTable
from duewatch.sources.tables import Tables
from duewatch.sources.versions import SnapshotTable
from duewatch.streaming import centroids, orders, requests, reviews
from duewatch.streaming.arrivals import Pace
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    index_by_key,
    split_round_robin,
    run_reference_query,
    write_stream_input,
    make_dataframe,
    read_input,
    stop,
    write_tables,
)


class StreamHarness:
    """Manage the directories of a stream under test and run it with one file per micro-batch.

    The bucket size is low enough that even small tables are bucketed by key.
    """

    def __init__(self, root):
        self.inbox = root / "inbox"
        self.second_inbox = root / "second inbox"
        self.output = str(root / "output")
        self.progress = root / "progress"

    def run(self, start_query, *args):
        config = Pace(files_per_batch=1, state_partitions=3, bucket_bytes=6_000)
        start_query(*args, self.output, str(self.progress), config).awaitTermination()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.progress / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run_with_a_crash(self, table, start_query, *args):
        """Stream the table in three micro-batches, replaying the second after a restart."""
        first, second, third = split_round_robin(table, 3)
        self.run(start_query, *args, write_stream_input(self.inbox, third, first))
        self.forget_last_commit()
        self.run(start_query, *args, write_stream_input(self.inbox, second))


@pytest.fixture
def stream(tmp_path):
    return StreamHarness(tmp_path)


def test_each_request_is_scored_or_quarantined_exactly_once(
    spark, workspace, awkward_dir, stream
):
    request_log = read_input(awkward_dir, "risk_requests")
    stream.run_with_a_crash(
        request_log, requests.start_request_scoring, spark, workspace.bundle_dir
    )
    parsed_df = parse_requests(Tables(spark, awkward_dir)["risk_requests"])
    expected_df = predict_requests(parsed_df, workspace.bundle()).select(
        "request_id", "requested_at", DISTANCE, *PREDICTION_COLUMNS
    )
    assert_same_rows(requests.read_request_scores(spark, stream.output), expected_df)
    quarantined_df = spark.read.parquet(f"{stream.output}/quarantined_requests").drop(
        "batch"
    )
    assert_same_rows(quarantined_df, get_invalid_requests(parsed_df))


def test_request_health_matches_batch(spark, awkward_dir, stream):
    routes_df = spark.createDataFrame(
        run_reference_query(awkward_dir, "route_distances")
    )
    stream.run_with_a_crash(
        read_input(awkward_dir, "risk_requests"),
        requests.start_request_health,
        spark,
        routes_df,
    )
    assert_same_rows(
        requests.hourly_health_table(spark, stream.output).read(),
        run_reference_query(awkward_dir, "request_health"),
    )


def test_request_health_recovers_from_crash_between_writes(
    spark, awkward_dir, stream, monkeypatch
):
    routes_df = spark.createDataFrame(
        run_reference_query(awkward_dir, "route_distances")
    )
    input_dir = write_stream_input(
        stream.inbox, *split_round_robin(read_input(awkward_dir, "risk_requests"), 2)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(SnapshotTable, "write", stop)
        stream.run(requests.start_request_health, spark, routes_df, input_dir)
    stream.run(requests.start_request_health, spark, routes_df, input_dir)
    assert_same_rows(
        requests.hourly_health_table(spark, stream.output).read(),
        run_reference_query(awkward_dir, "request_health"),
    )


def test_state_delay_matches_batch(spark, awkward_dir, stream):
    stream.run_with_a_crash(
        read_input(awkward_dir, "order_updates"),
        orders.start_state_delay,
        spark,
        awkward_dir,
    )
    assert_same_rows(
        orders.state_report_table(spark, stream.output).read(),
        run_reference_query(awkward_dir, "current_state_delay"),
    )


def test_state_delay_initializes_from_export_and_recovers_from_crash_between_writes(
    spark, awkward_dir, stream, monkeypatch
):
    report_table = orders.state_report_table(spark, stream.output)
    stream.run(
        orders.start_state_delay, spark, awkward_dir, write_stream_input(stream.inbox)
    )
    expected_initial = run_reference_query(awkward_dir, "state_delay").drop_columns(
        "rank"
    )
    assert_same_rows(
        report_table.read().select(expected_initial.column_names), expected_initial
    )

    input_dir = write_stream_input(
        stream.inbox, *split_round_robin(read_input(awkward_dir, "order_updates"), 2)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "merge", stop)
        stream.run(orders.start_state_delay, spark, awkward_dir, input_dir)
    stream.run(orders.start_state_delay, spark, awkward_dir, input_dir)
    assert_same_rows(
        report_table.read(), run_reference_query(awkward_dir, "current_state_delay")
    )


def test_new_order_scores_match_request_scores_for_latest_features(
    spark, workspace, awkward_dir, stream
):
    updates = read_input(awkward_dir, "order_updates")
    stream.run_with_a_crash(
        updates,
        orders.start_new_order_scoring,
        spark,
        workspace.bundle_dir,
        awkward_dir,
    )
    scores = index_by_key(
        orders.new_order_scores_table(spark, stream.output).read(), "order_id"
    )

    exported_orders = index_by_key(read_input(awkward_dir, "market_orders"), "order_id")
    refreshed_orders = index_by_key(
        run_reference_query(awkward_dir, "refresh_order_master"), "order_id"
    )
    latest_orders = index_by_key(
        run_reference_query(awkward_dir, "current_orders"), "order_id"
    )
    new_ids = sorted(refreshed_orders.keys() - exported_orders.keys())
    assert sorted(scores) == new_ids != []

    def build_payload(order):
        non_null_features = {
            name: order[name] for name in FEATURES if order[name] is not None
        }
        return json.dumps(
            {name: "unknown" for name in FEATURES if name not in NUMERIC_FEATURES}
            | non_null_features
        )

    requests_df = make_dataframe(
        spark,
        "risk_requests",
        [
            (n, None, build_payload(refreshed_orders[order_id]))
            for n, order_id in enumerate(new_ids)
        ],
    )
    for request_id, prediction in index_by_key(
        predict_requests(parse_requests(requests_df), workspace.bundle()), "request_id"
    ).items():
        score = scores[new_ids[request_id]]
        assert (
            score["last_update_id"]
            == latest_orders[new_ids[request_id]]["last_update_id"]
        )
        for name in FEATURES + PREDICTION_COLUMNS:
            assert score[name] == pytest.approx(prediction[name])


def test_running_stream_reads_order_items_added_after_start(
    spark, workspace, stream, tmp_path
):
    tables_dir = write_tables(tmp_path / "tables")
    stream_dirs = (
        tables_dir,
        write_stream_input(stream.inbox),
        stream.output,
        str(stream.progress),
    )
    query = orders.start_new_order_scoring(
        spark, workspace.bundle_dir, *stream_dirs, Pace(interval="200 milliseconds")
    )
    try:
        for batch_id, order_id in enumerate(["first", "second"]):
            write_tables(tmp_path / "tables", order_items=[(order_id,)])
            write_stream_input(
                stream.inbox,
                make_arrow_table(
                    "order_updates", [(batch_id, datetime(2024, 1, 1), order_id)]
                ),
            )
            while not (
                stream.progress / "checkpoint" / "commits" / str(batch_id)
            ).exists():
                query.processAllAvailable()
    finally:
        query.stop()
    assert set(
        index_by_key(
            orders.new_order_scores_table(spark, stream.output).read(), "order_id"
        )
    ) == {"first", "second"}


def test_early_update_is_processed_once_order_items_arrive(spark, workspace, tmp_path):
    report_stream = StreamHarness(tmp_path / "counting")
    scoring_stream = StreamHarness(tmp_path / "scoring")
    for update_id, (order_id, ids_with_items) in enumerate(
        [("early", []), ("next", ["early", "next"])]
    ):
        customers = [{"customer_id": "c", "customer_state": "AA"}]
        tables_dir = write_tables(
            tmp_path / "tables",
            order_items=list(zip(ids_with_items)),
            customers=customers,
        )
        update = make_arrow_table(
            "order_updates", [(update_id, datetime(2024, 1, 1), order_id, "c")]
        )
        input_dir = write_stream_input(report_stream.inbox, update)
        report_stream.run(orders.start_state_delay, spark, tables_dir, input_dir)
        scoring_stream.run(
            orders.start_new_order_scoring,
            spark,
            workspace.bundle_dir,
            tables_dir,
            input_dir,
        )
    assert orders.state_report_table(spark, report_stream.output).read().collect() == [
        ("AA", 2, 0, 0)
    ]
    assert set(
        index_by_key(
            orders.new_order_scores_table(spark, scoring_stream.output).read(),
            "order_id",
        )
    ) == {"early", "next"}


def test_centroids_match_batch(spark, awkward_dir, stream):
    stream.run_with_a_crash(
        read_input(awkward_dir, "geolocation"), centroids.start_centroids, spark
    )
    assert_same_rows(
        centroids.live_centroids_table(spark, stream.output).read(),
        run_reference_query(awkward_dir, "postal_centroids"),
    )
    assert len(list(stream.progress.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert "RocksDB" in (stream.progress / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_orders_join_bad_reviews_regardless_of_arrival_order(
    spark, awkward_dir, stream
):
    early_orders, *later_orders = split_round_robin(
        read_input(awkward_dir, "market_orders"), 3
    )
    *early_reviews, later_reviews = split_round_robin(
        read_input(awkward_dir, "order_reviews"), 3
    )
    input_dirs = write_stream_input(stream.inbox, early_orders), write_stream_input(
        stream.second_inbox, *early_reviews
    )
    stream.run(reviews.start_late_bad_reviews, spark, *input_dirs)
    stream.forget_last_commit()
    input_dirs = write_stream_input(stream.inbox, *later_orders), write_stream_input(
        stream.second_inbox, later_reviews
    )
    stream.run(reviews.start_late_bad_reviews, spark, *input_dirs)
    expected = run_reference_query(awkward_dir, "late_bad_reviews")
    assert len(expected) > 0
    assert_same_rows(reviews.read_late_bad_reviews(spark, stream.output), expected)
