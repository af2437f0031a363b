"""Entry points for the model-independent scoring steps, each reading a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import FEATURES
from duewatch.features.baselines import impute_order_features
from duewatch.features.encoding import Vocabulary
from duewatch.features.lookups import build_lookups
from duewatch.orders.master import build_master_columns, materialize_master_columns
from duewatch.scoring.drift import compute_feature_drift
from duewatch.scoring.quotes import complete_quote_features
from duewatch.scoring.requests import (
    IS_VALID,
    impute_valid_requests,
    parse_requests,
    quarantine_requests,
)
from duewatch.sources.scratch import materialize, new_scratch_path
from duewatch.sources.tables import Tables


def _load_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(Tables(spark, data_dir)["risk_requests"])


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whether each request is valid, and its failing fields. Invalid ones go to ``quarantined_requests``."""
    validated = materialize(
        _load_parsed_requests(spark, data_dir).drop(*FEATURES), "requests"
    )
    quarantine_requests(validated, output_dir or new_scratch_path(spark, "validation"))
    return validated.selectExpr("request_id", f"{IS_VALID} AS is_valid", "errors")


def complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sixteen features for each valid request after imputation, plus the source of its distance."""
    lookups = build_lookups(materialize_master_columns(spark, data_dir, *FEATURES))
    return impute_valid_requests(_load_parsed_requests(spark, data_dir), lookups).drop(
        "requested_at"
    )


def complete_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all sixteen features for each quote."""
    lookups = build_lookups(materialize_master_columns(spark, data_dir, *FEATURES))
    return complete_quote_features(Tables(spark, data_dir)["risk_quotes"], lookups)


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode imputed requests as the model's named feature matrix, using a vocabulary fitted on all past orders."""
    master = materialize_master_columns(spark, data_dir, *FEATURES)
    lookups = build_lookups(master)
    imputed = impute_valid_requests(_load_parsed_requests(spark, data_dir), lookups)
    return Vocabulary.fit(
        impute_order_features(master, lookups.baselines)
    ).nonzero_entries(imputed, "request_id")


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift between historical orders and requests."""
    return compute_feature_drift(
        build_master_columns(spark, data_dir, *FEATURES),
        _load_parsed_requests(spark, data_dir),
    )
