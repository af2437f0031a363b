"""Tests for request body validation. All bodies are synthetic, and many are deliberately malformed."""

import json
import math
import random
import re
from datetime import datetime

from duewatch.columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from duewatch.scoring.queries import validate_requests
from duewatch.scoring.requests import REQUIRED_FIELDS, parse_requests
from tests.support import index_by_key, column, make_dataframe, read_input, records

_UNCLOSED_BODY = json.dumps(dict.fromkeys(REQUIRED_FIELDS, "x"))[:-1]

EXPECTED_ERRORS_BY_BODY = {
    None: "body",
    "": "body",
    "null": "body",
    _UNCLOSED_BODY: "body",
    f"[{_UNCLOSED_BODY}}}]": "body",
    _UNCLOSED_BODY + "} x": "body",
    _UNCLOSED_BODY + '}, {"seal": "0"}]}': "body",
    '],"parts":[' + _UNCLOSED_BODY + "}": "body",
    '{}],"parts":[{},' + _UNCLOSED_BODY + "}": "body",
    _UNCLOSED_BODY + '}],"other":[{}': "body",
    _UNCLOSED_BODY + "}," + _UNCLOSED_BODY + "}": "body",
    _UNCLOSED_BODY + ', "note": Infinity}': "body",
    _UNCLOSED_BODY + ', "note": "' + 'a\\"b' * 300_000 + "}": "body",
    _UNCLOSED_BODY + ', "note": ' + "[" * 5_000 + "]" * 5_000 + "}": "",
    _UNCLOSED_BODY
    + ', "note": '
    + "7" * 1_200
    + ', "total_price": 0.'
    + "7" * 1_200
    + "}": "",
    _UNCLOSED_BODY
    + ', "'
    + "n" * 60_000
    + '": 1, "payment_type": "41", "deep": '
    + "[" * 1_100
    + "]" * 1_100
    + "}": "",
    _UNCLOSED_BODY + ', "' + "n" * 60_000 + '\\x": 1}': "body",
    _UNCLOSED_BODY + ', "payment_type": "never closed\t}': "body",
    "{}": "customer_state,product_category_name_english,seller_state",
    _UNCLOSED_BODY
    + ', "total_price": "12,5", "avg_price": "", "payment_type": 2}': "avg_price,payment_type,total_price",
    _UNCLOSED_BODY
    + ', "total_price": 1e999, "item_count": true}': "item_count,total_price",
    _UNCLOSED_BODY
    + ', "seller_state": 1e999, "payment_type": []}': "payment_type,seller_state",
    _UNCLOSED_BODY + ', "seller_state": null}': "seller_state",
    _UNCLOSED_BODY + ', "seller_state": {"a": {"b": 1, "b": 2}}}': "seller_state",
    _UNCLOSED_BODY
    + ', "seller_state": "", "payment_type": null, "total_price": "12.5"}': "",
    _UNCLOSED_BODY + ', "seller_state": 41, "seller_state": "41"}': "",
    _UNCLOSED_BODY + ', "TOTAL_PRICE": [], "caller": {"seller_state": 1}}': "",
    _UNCLOSED_BODY
    + ', "note": "'
    + 'a\\"b' * 30_000
    + '", "payment_type": "7", "item_count": "x"}': "item_count",
}

_JSON_VALUES = [
    *(
        "1",
        "-0",
        "0.5",
        "1e5",
        "1E+400",
        "1e-400",
        "9" * 30,
        "9" * 400,
        "0." + "1" * 50,
    ),
    *(
        '"1"',
        '"-1.0e3"',
        '"\u0661"',
        '"x"',
        '""',
        '"true"',
        '"[1]"',
        '"\\u00e9\\n"',
        '"\\"q"',
        '"null"',
        '"-"',
    ),
    *("null", "true", "[]", "{}", '[1,{"a":2,"a":3}]', '{"a":{"b":1,"b":1}}'),
]
_CORRUPTION_CHARS = [*"{}[]\",:\\ \n\t\r0.-eE/#'\0\x0c\xa0\ufeff\x7f", ""]


def _parse_bodies(spark, bodies):
    requests = [
        (request_id, datetime(2024, 1, 1), body)
        for request_id, body in enumerate(bodies)
    ]
    return index_by_key(
        parse_requests(make_dataframe(spark, "risk_requests", requests)), "request_id"
    )


def _random_body(rng):
    names = rng.choices(
        [*FEATURES, "other", "seal", "corrupt", "Seller_State", ""], k=rng.randrange(4)
    )
    fields = [f'"{name}": "x"' for name in REQUIRED_FIELDS] + [
        f'"{name}": {rng.choice(_JSON_VALUES)}' for name in names
    ]
    body = "{" + ", ".join(rng.sample(fields, len(fields))) + "}"
    for _ in range(rng.choice([0, 0, 1, 2])):
        position = rng.choice([0, len(body) - 1, len(body), rng.randrange(len(body))])
        body = (
            body[:position]
            + rng.choice(_CORRUPTION_CHARS)
            + body[position + rng.randrange(2) :]
        )
    return body


def _is_number(value):
    text = value if isinstance(value, str) else json.dumps(value)
    return re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII
    ) and math.isfinite(float(text))


def _reference_parse(body):
    """Return the validation errors and provided features, using Python's JSON parser as the reference."""
    try:
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        return "body", None
    if not isinstance(payload, dict):
        return "body", None
    features = {
        name: payload[name] for name in FEATURES if payload.get(name) is not None
    }
    invalid_fields = {name for name in REQUIRED_FIELDS if name not in features}
    invalid_fields |= {
        name
        for name in CATEGORICAL_FEATURES
        if not isinstance(features.get(name, ""), str)
    }
    invalid_fields |= {
        name for name in NUMERIC_FEATURES if not _is_number(features.get(name, 0))
    }
    if invalid_fields:
        return ",".join(sorted(invalid_fields)), None
    return "", {
        name: float(value) if name in NUMERIC_FEATURES else value
        for name, value in features.items()
    }


def test_reports_expected_validation_errors(spark):
    parsed = _parse_bodies(spark, EXPECTED_ERRORS_BY_BODY)
    assert [
        parsed[request_id]["errors"]
        for request_id in range(len(EXPECTED_ERRORS_BY_BODY))
    ] == list(EXPECTED_ERRORS_BY_BODY.values())


def test_parsing_matches_strict_reference_parser_on_fuzzed_bodies(spark):
    rng = random.Random(6)
    bodies = [_random_body(rng) for _ in range(20_000)]
    parsed = _parse_bodies(spark, bodies)
    for request_id, body in enumerate(bodies):
        row = parsed[request_id]
        features = (
            None
            if row["errors"]
            else {name: row[name] for name in FEATURES if row[name] is not None}
        )
        assert (row["errors"], features) == _reference_parse(body), body


def test_invalid_requests_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    errors_by_id = column(
        validate_requests(spark, awkward_dir, str(tmp_path)), "request_id", "errors"
    )
    raw_requests = {
        row["request_id"]: row
        for row in records(read_input(awkward_dir, "risk_requests"))
    }
    quarantined = index_by_key(
        spark.read.parquet(f"{tmp_path}/quarantined_requests"), "request_id"
    )
    assert quarantined == {
        request_id: raw_requests[request_id] | {"errors": errors}
        for request_id, errors in errors_by_id.items()
        if errors
    }
