"""Small synthetic test tables that cover a wide range of edge cases.

Values are sampled from short lists, so ties and hot keys are common. Only unique and non-null key constraints hold.
"""

import json
import random
from datetime import datetime, timedelta

from duewatch.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES, OPEN_STATUSES

NAN, INFINITY = float("nan"), float("inf")

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
STATES = (
    ["AA"] * 14
    + ["BB"] * 5
    + [None, "", "aa", "AA ", "unknown", "*", "NA", "o'k\\", "\uff21", "\U0001f4e6"]
)
PAYMENT_TYPES = ["card", "card", "slip", "Card", "", None, "7"]
CATEGORIES = (
    ["móveis"] * 4 + ["brinquedos"] * 3 + ["sem tradução", "nulo", "unknown", "", None]
)
TRANSLATIONS = [
    ("móveis", 'sofas, 12" and up'),
    ("brinquedos", "toys"),
    ("nulo", None),
    ("não usado", "toys"),
]
STATUSES = ["delivered"] * 6 + [
    *OPEN_STATUSES,
    "canceled",
    "unavailable",
    "returned",
    "Shipped",
    None,
]
PREFIXES = [1, 1, 1, 2, 2, 3, 4, 5, 6, -7, 99, None]
AMOUNTS = [10, 10, 30, 30, 19.99, 0.01, 0, -5, 9_999_999_999.99, None]
COMMENTS = [
    None,
    "",
    "NA",
    " spaced ",
    'a "quote", a comma',
    "two\r\nlines\n",
    "back\\slash\\",
    "\r",
    "#\U0001f4e6",
]
INVALID_TIMESTAMPS = [
    "",
    "N/A",
    "2023-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "2023-05-01",
    "2023-05-01T10:00:00",
    "2023-05-01 24:00:00",
    "2023-05-01 10:00:00\n",
    " 2023-05-01 10:00:00",
    "2023-05-01 10:00:00.5",
    "17/08/2023 14:05",
]
_FIELDS = '"seller_state": "AA", "customer_state": "BB", "product_category_name_english": "toys"'
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "7",
    "{}",
    '{"seller_state": "AA"',
    f"[{{{_FIELDS}}}]",
    f"{{{_FIELDS}}} and more",
    f"{{{_FIELDS}}}]",
    f"{{{_FIELDS}}}, {{{_FIELDS}}}",
    f"{{{_FIELDS},}}",
    f"{{{_FIELDS}}}".replace('"', "'"),
    f" \n{{{_FIELDS}}}\t",
    *(
        f"{{{_FIELDS}, {extra}}}"
        for extra in (
            '"total_price": NaN',
            '"total_price": "NaN"',
            '"total_price": "1e999"',
            '"total_price": 01',
            '"total_price": " 1", "avg_price": "1\\n", "item_count": "+1", "payment_value": "1d"',
            '"total_price": true, "payment_type": false',
            '"total_price": "-1.5E2", "avg_price": 1e-3, "item_count": 0, "distancia_aprox": 0',
            '"total_price": "x", "total_price": 2',
            '"total_price": 2, "total_price": null',
            '"seller_state": 41',
            '"seller_state": "41", "payment_type": "{}", "customer_state": "true"',
            '"payment_type": {"a": 1, "a": 2}',
            '"Total_Price": "x", "caller": {"seller_state": 3, "seller_state": [4]}, "seal": "x"',
            '"seller_st\\u0061te": "\\ud83d\\udce6", "customer_state": ""',
            '"note": "a raw\nline break"',
        )
    ),
]


def _order(rng: random.Random, order_id: str) -> tuple:
    # New York DST transitions: the first local time does not exist, and the second is ambiguous.
    base_time = rng.choice([datetime(2023, 3, 12, 2, 30), datetime(2022, 11, 6, 1, 30)])
    purchased_at = base_time + timedelta(
        days=rng.choice([0, 0, -1, -30, -90, -180, -365, rng.randint(-400, 200)])
    )
    approved_at = purchased_at + timedelta(hours=rng.choice([0, 1.5, 1.5, 30, -2]))
    shipped_at = approved_at + timedelta(hours=rng.choice([0, 24, 50, -1]))
    delivered_at = purchased_at + timedelta(
        days=rng.choice([0, 5, 10, 11, 11, 20, -3, -90, -91])
    )
    delivered_at += timedelta(seconds=rng.choice([0, 0, -1]))
    due_at = rng.choice(
        [purchased_at + timedelta(days=10)] * 30
        + [datetime(1, 1, 1), datetime(9999, 12, 31), purchased_at]
    )

    def to_raw_timestamp(timestamp: datetime, null_rate: float) -> str | None:
        draw = rng.random()
        return (
            None
            if draw < null_rate
            else (
                rng.choice(INVALID_TIMESTAMPS)
                if draw > 0.96
                else timestamp.isoformat(" ")
            )
        )

    timestamp_specs = zip(
        (purchased_at, approved_at, shipped_at, delivered_at, due_at),
        (0.03, 0.05, 0.05, 0.2, 0.03),
    )
    customer_id = (
        rng.choice(["c0", f"c{rng.randrange(160)}", f"c{rng.randrange(160)}"])
        if rng.random() < 0.97
        else None
    )
    return (
        order_id,
        customer_id,
        rng.choice(STATUSES),
        *(to_raw_timestamp(*spec) for spec in timestamp_specs),
    )


def _random_request_body(rng: random.Random) -> str:
    categorical_values = (
        rng.choice(STATES),
        rng.choice(STATES),
        rng.choice(["toys", "new", ""]),
        rng.choice(PAYMENT_TYPES),
    )
    numeric_fields = {
        name: rng.choice([0, 1, -3, 10, 1.5, "30", 1e12, None])
        for name in rng.sample(NUMERIC_FEATURES, 4)
    }
    return json.dumps(
        dict(zip(CATEGORICAL_FEATURES, categorical_values)) | numeric_fields,
        ensure_ascii=rng.random() < 0.5,
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_skewed_id(prefix: str, cardinality: int) -> str | None:
        return choice(
            [f"{prefix}0"] * 4 + [f"{prefix}{rng.randrange(cardinality)}"] * 7 + [None]
        )

    def random_order_id() -> str:
        return "o0" if rng.random() < 0.2 else f"o{rng.randrange(440)}"

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5) + rows[:1] * 7

    def random_coordinate(centre: float) -> float | None:
        return choice(
            [centre + rng.randrange(-6, 7) / 4] * 12
            + [None, NAN, INFINITY, -INFINITY, 0.0, -0.0]
        )

    def random_review_time() -> datetime | None:
        offset = timedelta(
            days=choice([-19, 41, 12, rng.randint(-400, 200)]),
            microseconds=choice([0, 0, 1, -1]),
        )
        return datetime(2023, 3, 12, 2, 30) + offset if rng.random() < 0.95 else None

    base_time = datetime(2024, 3, 10, 1, 59, 59)
    quote_values = [None, NAN, INFINITY, 0.0, -2.0, 12.5]
    points = [
        (prefix, random_coordinate((prefix or 0) * 3), random_coordinate(-40))
        for prefix in rng.choices(PREFIXES, k=400)
    ]
    return {
        "market_orders": [_order(rng, f"o{i}") for i in range(400)],
        "customers": [("c0", "b0", 1, "São Cé", "AA")]
        + [
            (
                f"c{i}",
                choice([random_skewed_id("b", 90)] * 20 + [""]),
                choice(PREFIXES),
                "x",
                choice(STATES),
            )
            for i in range(1, 150)
        ],
        "sellers": [("s0", 2, None, "AA")]
        + [(f"s{i}", choice(PREFIXES), "y", choice(STATES)) for i in range(1, 25)],
        "products": [
            (f"p{i}", choice(CATEGORIES), choice([0, 500, None]), 1, 1, 1)
            for i in range(30)
        ],
        "category_translation": TRANSLATIONS,
        "order_items": with_duplicates(
            [
                (
                    random_order_id(),
                    choice([1, 1, 2, 3, None]),
                    random_skewed_id("p", 33),
                    random_skewed_id("s", 27),
                    choice(AMOUNTS),
                    choice(AMOUNTS),
                )
                for _ in range(1_100)
            ]
        ),
        "order_payments": with_duplicates(
            [
                (
                    random_order_id(),
                    choice([1, 1, 2, None]),
                    choice(PAYMENT_TYPES),
                    choice([0, 1, 24, -1, None]),
                    choice(AMOUNTS),
                )
                for _ in range(700)
            ]
        ),
        "order_reviews": with_duplicates(
            [
                (
                    random_skewed_id("r", 300),
                    random_order_id(),
                    choice([1, 1, 2, 3, 4, 5, 5, 0, None]),
                    choice(COMMENTS),
                    random_review_time(),
                )
                for _ in range(600)
            ]
        ),
        "geolocation": with_duplicates(
            [point for point in points if point[0] not in (5, 6)]
            + [(5, None, 1.0), (None, None, None)]
        ),
        "order_updates": with_duplicates(
            [
                (
                    i,
                    base_time + timedelta(seconds=choice([0, 0, 1, -500])),
                    *_order(rng, random_order_id()),
                )
                for i in range(300)
            ]
        ),
        "risk_requests": with_duplicates(
            [
                (
                    i,
                    base_time
                    + timedelta(seconds=choice([0, 1, 1_900, 4_000, -200_000])),
                    body,
                )
                for i, body in enumerate(
                    [_random_request_body(rng) for _ in range(120)] + EDGE_CASE_BODIES
                )
            ]
        ),
        "risk_quotes": [
            (
                i,
                choice(STATES),
                choice(STATES),
                choice(["toys", None]),
                choice(PAYMENT_TYPES),
                *rng.choices(quote_values, k=4),
            )
            for i in range(100)
        ],
    }
