"""Boundary tests for the column expressions."""

import math
from datetime import date, datetime

import pytest

from duewatch.functions.dates import (
    hour_start,
    month_label,
    parse_timestamp,
    period_start,
    quarter_label,
)
from duewatch.functions.display import format_count, format_percent, format_title
from duewatch.functions.geo import EARTH_RADIUS_KM, euclidean_distance, great_circle_km
from duewatch.functions.numbers import finite_or_null, round_half_even
from duewatch.functions.risk import follow_up_action, risk_level
from duewatch.sources.local import create_local_dataframe
from tests.awkward import INVALID_TIMESTAMPS
from tests.support import records


@pytest.fixture
def apply(spark):
    """Evaluate an expression over the values of a column ``x``."""

    def evaluate(expression, data_type, *values):
        df = create_local_dataframe(
            spark, [[value] for value in values], f"x {data_type}"
        )
        return [row["y"] for row in records(df.select(expression.alias("y")))]

    return evaluate


def test_parse_timestamp_accepts_only_valid_full_timestamps(apply):
    invalid = [
        *INVALID_TIMESTAMPS,
        "0000-01-01 00:00:00",
        "2023-01-01 23:59:60",
        "2023-02-29 00:00:00",
        None,
    ]
    assert apply(parse_timestamp("x"), "string", *invalid) == [None] * len(invalid)
    assert apply(parse_timestamp("x"), "string", "2024-02-29 23:59:59") == [
        datetime(2024, 2, 29, 23, 59, 59)
    ]


def test_date_functions_ignore_session_dst_transition(apply):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    assert apply(hour_start("x"), "timestamp_ntz", dst_gap_time) == [
        datetime(2023, 3, 12, 2)
    ]
    assert apply(period_start("x", "quarter"), "timestamp_ntz", dst_gap_time) == [
        date(2023, 1, 1)
    ]
    assert apply(
        month_label("x"), "timestamp_ntz", dst_gap_time, datetime(1, 2, 3)
    ) == ["2023-03", "0001-02"]
    assert apply(quarter_label("x"), "timestamp_ntz", dst_gap_time, None) == [
        "2023-Q1",
        None,
    ]


def test_rounds_half_to_even(apply):
    assert apply(round_half_even("x", 4), "double", 1 / 32, 3 / 32) == [0.0312, 0.0938]
    assert apply(round_half_even("x", 2), "double", 4.125) == [4.12]


def test_non_finite_numbers_become_null(apply):
    assert apply(
        finite_or_null("x"), "double", math.nan, math.inf, -math.inf, None, -1.0
    ) == [None] * 4 + [-1.0]


def test_risk_level_lower_thresholds_are_inclusive(apply):
    levels = apply(
        risk_level("x"), "double", 0.0, 0.3099, 0.31, 0.60996, 0.61, 1.0, None
    )
    assert levels == ["bajo", "bajo", "medio", "medio", "alto", "alto", None]
    assert apply(follow_up_action("x"), "string", "bajo", "medio", "alto") == [
        "normal",
        "monitor",
        "prioritize",
    ]


def test_display_formatting(apply):
    assert apply(format_count("x"), "bigint", 0, 1_234_567) == ["0", "1,234,567"]
    assert apply(format_percent("x"), "double", 0.0705, 1 / 32, 1.0, None) == [
        "7.05%",
        "3.12%",
        "100.00%",
        None,
    ]
    assert apply(format_title("x"), "string", "gradient_boosting") == [
        "Gradient Boosting"
    ]


def test_distances(spark):
    coordinates = [
        (1, 1, 4, 5),
        (7, 7, 7, 7),
        (90, 0, -90, 0),
        (0, -180, 0, 90),
        (91, 0, 0, 0),
        (0, None, 0, 0),
    ]
    df = create_local_dataframe(
        spark, coordinates, "a double, b double, c double, d double"
    )
    start, end = ("a", "b"), ("c", "d")
    distances_df = df.select(
        euclidean_distance(start, end),
        great_circle_km(start, end),
        great_circle_km(end, start),
    )
    euclidean, forward_km, reverse_km = zip(*distances_df.collect())
    assert (euclidean[0], euclidean[1], euclidean[5]) == (5, 0, None)
    assert forward_km == reverse_km
    assert forward_km[1:] == (
        0,
        math.pi * EARTH_RADIUS_KM,
        pytest.approx(math.pi * EARTH_RADIUS_KM / 2),
        None,
        None,
    )
