"""Parsing, validation and imputation of logged JSON delay risk requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duewatch.columns import (
    CATEGORICAL_FEATURES,
    CATEGORY,
    DISTANCE,
    FEATURES,
    NUMERIC_FEATURES,
    ROUTE,
)
from duewatch.features.baselines import fill_nulls
from duewatch.features.lookups import Lookups, with_route_distance
from duewatch.operators.changes import deduplicate_with_counts
from duewatch.sources.scratch import store

REQUIRED_FIELDS = (*ROUTE, CATEGORY)
IS_VALID = "errors = ''"

_UNLIMITED = 2**31 - 1
_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt',
    'maxNestingDepth', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}', 'maxStringLen', '{_UNLIMITED}'
)"""
# The parser's field name length limit is not configurable. The pattern below matches every string and captures
# its content, unless it is a well-formed field name that is far too long to be a known field.
_MAX_FIELD_NAME_LENGTH = 50_000
_NAME_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING_OR_LONG_NAME = (
    rf'(?s)"(?:{_NAME_CHARACTER}{{1000,}}+(?="\s*:)|((?:[^"\\]++|\\.)*+))(?:"|\\?\z)'
)
_SANITIZED_BODY_SQL = f"""if(octet_length(request_body) > {_MAX_FIELD_NAME_LENGTH},
    regexp_replace(request_body, r'{_STRING_OR_LONG_NAME}', '"$1"'), request_body)"""
_JSON_NUMBER = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Matches the start of a non-string JSON value. Includes a quote because Spark quotes numbers that overflow.
_NON_STRING_START = r'\A([-\d\[{"]|true|false)'


def _with_raw_fields(requests: DataFrame) -> DataFrame:
    """Add ``sent``, a struct of the known fields as strings; null unless the body is exactly one JSON object.

    Spark's parser ignores anything after the first value, so the body is wrapped in an array and accepted only if
    it is the sole element between two sentinels. The sentinels hold the body's own MD5 hash, which it cannot contain.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in (*FEATURES, "seal"))
    wrapped_sql = f"""concat('{{"parts":[{{"seal":"', seal, '"}},', {_SANITIZED_BODY_SQL}, ',{{"seal":"', seal, '"}}]}}')"""
    envelope_sql = f"from_json({wrapped_sql}, 'parts array<struct<{fields_ddl}>>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_well_formed_sql = "envelope.corrupt IS NULL AND get(envelope.parts, 0).seal = seal AND get(envelope.parts, 2).seal = seal"
    return (
        requests.selectExpr("*", "md5(request_body) AS seal")
        .selectExpr("*", f"{envelope_sql} AS envelope")
        .selectExpr(
            *requests.columns,
            f"if({is_well_formed_sql}, get(envelope.parts, 1), NULL) AS sent",
        )
    )


def _invalid_string_sql(name: str) -> str:
    """Build a SQL predicate that is true if the field has a non-string value, or is required and missing.

    ``41`` and ``"41"`` are indistinguishable once parsed as text. For these rare ambiguous values, the body is
    parsed again with every JSON string prefixed by ``s``.
    """
    prefixed_body_sql = (
        f"""regexp_replace({_SANITIZED_BODY_SQL}, r'{_JSON_STRING}', '"s$1"')"""
    )
    return f"""
        CASE WHEN sent.{name} IS NULL THEN {name in REQUIRED_FIELDS}
             WHEN sent.{name} NOT RLIKE r'{_NON_STRING_START}' THEN false
             ELSE NOT startswith(from_json({prefixed_body_sql}, 's{name} string', {_STRICT_JSON_OPTIONS}).s{name}, 's') END
    """


def _parse_number_sql(name: str) -> str:
    cast_sql = f"try_cast(sent.{name} AS double)"
    return f"CASE WHEN sent.{name} RLIKE r'{_JSON_NUMBER}' AND abs({cast_sql}) < double('inf') THEN {cast_sql} END"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its provided features, validation ``errors`` and number of ``copies``.

    ``errors`` is empty for a valid request, ``body`` if the body is not a single strictly valid JSON object, and
    otherwise lists the invalid fields. States and category are required strings; payment type is an optional one.
    Numeric fields are optional and may be quoted. Ranges and vocabularies are not validated. Only invalid requests
    retain their body, so deduplication runs after parsing, when the rows are smaller.
    """
    error_conditions = {
        name: _invalid_string_sql(name) for name in CATEGORICAL_FEATURES
    }
    error_conditions |= {
        name: f"sent.{name} IS NOT NULL AND {name} IS NULL" for name in NUMERIC_FEATURES
    }
    invalid_fields_sql = ", ".join(
        f"if({error_conditions[name]}, '{name}', NULL)"
        for name in sorted(error_conditions)
    )
    errors_sql = f"if(sent IS NULL, 'body', concat_ws(',', {invalid_fields_sql}))"
    provided_features = _with_raw_fields(requests).selectExpr(
        "*",
        *(f"sent.{name}" for name in CATEGORICAL_FEATURES),
        *(f"{_parse_number_sql(name)} AS {name}" for name in NUMERIC_FEATURES),
    )
    validated = provided_features.selectExpr(
        *requests.columns, *FEATURES, f"{errors_sql} AS errors"
    )
    pruned = validated.withColumn(
        "request_body", expr(f"if({IS_VALID}, NULL, request_body)")
    )
    return deduplicate_with_counts(pruned, "request_id")


def get_invalid_requests(parsed_requests: DataFrame) -> DataFrame:
    """Return invalid requests with their raw body and validation errors."""
    return parsed_requests.where(f"NOT {IS_VALID}").select(
        "request_id", "requested_at", "request_body", "errors"
    )


def quarantine_requests(parsed_requests: DataFrame, output_dir: str) -> None:
    """Write the invalid requests to ``quarantined_requests``, in place of those of an earlier run."""
    store(get_invalid_requests(parsed_requests), f"{output_dir}/quarantined_requests")


def impute_valid_requests(parsed_requests: DataFrame, lookups: Lookups) -> DataFrame:
    """Impute missing features of valid requests: distance from the route lookup, the rest from the baselines.

    No feature is derived from another. ``distance_source`` is ``given``, ``route`` or ``baseline``.
    """
    distance_source_sql = (
        f"nvl2({DISTANCE}, 'given', nvl2(route_distance, 'route', 'baseline'))"
    )
    with_distance = with_route_distance(
        parsed_requests.where(IS_VALID), lookups.routes
    ).selectExpr(
        "request_id",
        "requested_at",
        *(
            f"nvl({name}, route_distance) AS {name}" if name == DISTANCE else name
            for name in FEATURES
        ),
        f"{distance_source_sql} AS distance_source",
    )
    return fill_nulls(with_distance, lookups.baselines)
