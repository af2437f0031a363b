"""Test that all order scoring paths produce consistent results."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from duewatch.columns import DELIVERED_AT, FEATURES, OPEN_STATUSES, PROBABILITY
from duewatch.features.baselines import FEATURE_SCHEMA
from duewatch.plans import queries
from duewatch.plans.scoring import (
    list_follow_ups,
    review_approval_scores,
    score_request_table,
)
from duewatch.scoring.answers import predict_requests
from duewatch.scoring.requests import parse_requests
from duewatch.sources.local import create_local_dataframe
from tests.support import (
    make_arrow_table,
    index_by_key,
    column,
    run_reference_query,
    make_dataframe,
    records,
    write_tables,
)

MINIMAL_REQUEST = {
    "seller_state": "KV",
    "customer_state": "ZL",
    "product_category_name_english": "pots_pans",
}


def _make_requests(bodies):
    return [
        (request_id, datetime(2024, 1, 1), body)
        for request_id, body in enumerate(bodies)
    ]


@pytest.fixture(scope="module")
def bundle(workspace):
    return workspace.bundle()


@pytest.fixture
def as_requests(spark, bundle):
    """Return a function that scores feature dicts as requests, giving (probability, risk level) pairs."""

    def predict(rows):
        bodies = [
            json.dumps({name: row[name] for name in FEATURES if name in row})
            for row in rows
        ]
        parsed_df = parse_requests(
            make_dataframe(spark, "risk_requests", _make_requests(bodies))
        )
        predictions = index_by_key(predict_requests(parsed_df, bundle), "request_id")
        return [
            (
                predictions[request_id][PROBABILITY],
                predictions[request_id]["risk_level"],
            )
            for request_id in range(len(bodies))
        ]

    return predict


@pytest.fixture
def unrounded(spark, bundle):
    """Return a function that computes the unrounded model probability for each complete feature dict."""

    def score(rows):
        indexed_rows = (
            [i, *(row[name] for name in FEATURES)] for i, row in enumerate(rows)
        )
        features_df = create_local_dataframe(
            spark, indexed_rows, f"n int, {FEATURE_SCHEMA}"
        )
        return [
            probability
            for _, probability in sorted(
                column(bundle.model.score(features_df), "n", PROBABILITY).items()
            )
        ]

    return score


def test_request_scores_match_model_output_on_imputed_features(
    spark, sample_dir, bundle, unrounded
):
    imputed = index_by_key(
        run_reference_query(sample_dir, "complete_requests"), "request_id"
    )
    predictions = index_by_key(queries.score_requests(spark, sample_dir), "request_id")
    assert predictions.keys() == imputed.keys()
    for request_id, probability in zip(imputed, unrounded(imputed.values())):
        level = (
            "alto"
            if probability >= 0.61
            else "medio" if probability >= 0.31 else "bajo"
        )
        assert list(predictions[request_id].values()) == [
            request_id,
            round(probability, 4),
            level,
            bundle.model.name,
        ]
    assert {row["risk_level"] for row in predictions.values()} == {
        "bajo",
        "medio",
        "alto",
    }


def test_rescoring_overwrites_scores_and_quarantine(spark, workspace, tmp_path):
    pq.write_table(
        make_arrow_table(
            "risk_requests", _make_requests([json.dumps(MINIMAL_REQUEST), "{"]) * 2
        ),
        tmp_path / "few.parquet",
    )
    for requests_path in (
        workspace.tables.location("risk_requests"),
        f"{tmp_path}/few.parquet",
    ):
        score_request_table(spark, workspace.bundle_dir, requests_path, str(tmp_path))
    assert list(
        index_by_key(spark.read.parquet(f"{tmp_path}/request_scores"), "request_id")
    ) == [0]
    assert list(
        index_by_key(
            spark.read.parquet(f"{tmp_path}/quarantined_requests"), "request_id"
        )
    ) == [1]


def test_unseen_categorical_values_score_identically(as_requests):
    assert (
        len(
            set(
                as_requests(
                    MINIMAL_REQUEST | {"customer_state": state}
                    for state in ("??", "", "zl  ")
                )
            )
        )
        == 1
    )


def test_quote_score_matches_equivalent_request(spark, sample_dir, as_requests):
    imputed = index_by_key(
        run_reference_query(sample_dir, "complete_quotes"), "quote_id"
    )
    predictions = index_by_key(queries.score_quotes(spark, sample_dir), "quote_id")
    assert predictions.keys() == imputed.keys()
    for (quote_id, features), (probability, level) in zip(
        imputed.items(), as_requests(imputed.values())
    ):
        assert (
            predictions[quote_id][PROBABILITY],
            predictions[quote_id]["risk_level"],
        ) == (probability, level.capitalize())
        assert predictions[quote_id]["payment_value"] == pytest.approx(
            features["payment_value"]
        )


def test_open_order_score_matches_equivalent_request(
    spark, workspace, sample_dir, as_requests, tmp_path
):
    master_rows = records(run_reference_query(sample_dir, "order_master"))
    open_order_ids = [
        row["order_id"]
        for row in master_rows
        if row[DELIVERED_AT] is None and row["order_status"] in OPEN_STATUSES
    ]
    features = index_by_key(
        run_reference_query(sample_dir, "model_features"), "order_id"
    )
    scores = index_by_key(
        list_follow_ups(spark, workspace.bundle_dir, workspace.folder, str(tmp_path)),
        "order_id",
    )
    expected = dict(
        zip(
            open_order_ids,
            as_requests(features[order_id] for order_id in open_order_ids),
        )
    )
    assert {
        order_id: (row[PROBABILITY], row["risk_level"])
        for order_id, row in scores.items()
    } == expected
    follow_ups = index_by_key(spark.read.parquet(f"{tmp_path}/follow_ups"), "order_id")
    assert (
        follow_ups
        == {
            order_id: row
            for order_id, row in scores.items()
            if row["action"] != "normal"
        }
        != {}
    )


def test_explanations_match_single_feature_ablation(
    spark, sample_dir, bundle, unrounded
):
    explanations = index_by_key(
        queries.explain_request_scores(spark, sample_dir), "request_id", "rank"
    )
    parsed_df = parse_requests(
        spark.read.parquet(f"{sample_dir}/risk_requests.parquet")
    )
    requests = records(predict_requests(parsed_df, bundle))
    baselines = bundle.lookups.baselines
    scores = iter(
        unrounded(
            row | override
            for row in requests
            for override in [{}, *({f: baselines[f]} for f in FEATURES)]
        )
    )
    assert len(explanations) == 3 * len(requests)
    for request in requests:
        probability = next(scores)
        effects = {name: probability - next(scores) for name in FEATURES}
        for rank, name in enumerate(
            sorted(effects, key=lambda name: (-abs(effects[name]), name))[:3], start=1
        ):
            assert list(explanations[request["request_id"], rank].values())[2:] == [
                name,
                effects[name],
                probability,
            ]


def test_approval_outcome_uses_score_of_first_approved_update(
    spark, workspace, tmp_path
):
    def make_update(
        update_id,
        hour,
        order_id,
        customer="c",
        approved="2024-01-01 00:00:00",
        delivered=None,
    ):
        row = (
            order_id,
            customer,
            None,
            None,
            approved,
            None,
            delivered,
            "2024-01-02 00:00:00",
        )
        return update_id, datetime(2024, 1, 1, hour, 30), *row

    updates = [
        make_update(1, 1, "late", approved="unreadable"),
        make_update(3, 2, "late", customer="moved"),
        *[make_update(2, 2, "late")] * 2,
        make_update(0, 9, "late", customer="moved", delivered="2024-01-03 00:00:00"),
        make_update(4, 1, "on time", delivered="2024-01-02 23:59:59"),
        *(
            make_update(5 + i, 1, order_id)
            for i, order_id in enumerate(["open", "exported", "no lines"])
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        market_orders=[("exported",)],
        customers=[{"customer_id": "c", "customer_state": "KV"}],
        order_items=list(zip(["late", "on time", "open", "exported"])),
        order_updates=updates,
    )
    updates_dir = f"{data_dir}/order_updates.parquet"
    outcomes_df = review_approval_scores(
        spark, workspace.bundle_dir, data_dir, updates_dir, data_dir
    )
    late_order = index_by_key(outcomes_df, "order_id")["late"]
    assert [
        late_order[name]
        for name in ("scored_update_id", "customer_state", "notice_hours")
    ] == [2, "KV", 21.5]
    is_alert = late_order["risk_level"] != "bajo"
    expected = {
        "late": ["missed", "caught"][is_alert],
        "on time": ["quiet", "false_alert"][is_alert],
        "open": "unresolved",
    }
    assert column(outcomes_df, "order_id", "outcome") == expected
    summary = json.loads((tmp_path / "approval_outcomes.json").read_text())
    assert (summary["unresolved"], summary["precision"], summary["recall"]) == (
        1,
        is_alert / 2,
        is_alert,
    )
