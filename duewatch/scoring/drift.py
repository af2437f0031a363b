"""Feature drift between the training data and scoring requests."""

from pyspark.sql import DataFrame

from duewatch.columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from duewatch.features.diagnostics import ROUNDED_VALUE_SQL
from duewatch.features.values import add_missing_features
from duewatch.functions.expressions import alias_columns
from duewatch.operators.running import with_running_totals
from duewatch.scoring.requests import IS_VALID


def _unpivot_features(
    df: DataFrame, training_flag: int, request_flag: int
) -> DataFrame:
    """Unpivot to one row per non-null feature value, in ``text`` or ``number``, flagged by source dataset."""
    stack_args = [f"'{name}', {name}, NULL" for name in CATEGORICAL_FEATURES]
    stack_args += [f"'{name}', NULL, double({name})" for name in NUMERIC_FEATURES]
    return (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, text, value)"
        )
        .where("text IS NOT NULL OR value IS NOT NULL")
        .selectExpr(
            "feature",
            "text",
            f"{ROUNDED_VALUE_SQL} AS number",
            f"{training_flag} AS learned",
            f"{request_flag} AS sent",
        )
    )


def compute_feature_drift(master: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    """Compute each feature's total variation distance (0 to 1) between historical orders and valid requests.

    Each categorical value has its own bucket, and numeric values are bucketed by the master table's deciles.
    ``unseen_values`` counts request values that are absent from the master table (categorical) or outside its
    range (numeric). Neither dataset is imputed.

    Value counts from both datasets share one sorted table. The cumulative count of smaller master values gives
    each number its decile, which avoids computing bucket boundaries and joining them back.
    """
    feature_values = _unpivot_features(master, 1, 0).union(
        _unpivot_features(parsed_requests.where(IS_VALID), 0, 1)
    )
    value_counts = feature_values.groupBy("feature", "text", "number").agg(
        *alias_columns(learned="sum(learned)", sent="sum(sent)")
    )
    running_totals = with_running_totals(
        value_counts, ["feature"], ["number", "text"], ["learned", "sent"]
    )

    decile_sql = "if(text IS NULL, least(9, 10 * learned_before div nullif(learned_total, 0)), NULL)"
    is_unseen_sql = (
        "learned = 0 AND (text IS NOT NULL OR learned_before IN (0, learned_total))"
    )
    buckets = running_totals.groupBy(
        "feature", "text", *alias_columns(decile=decile_sql)
    ).agg(
        *alias_columns(
            learned="sum(learned)",
            sent="sum(sent)",
            gap="abs(try_divide(sum(learned), max(learned_total)) - try_divide(sum(sent), max(sent_total)))",
            unseen=f"sum(if({is_unseen_sql}, sent, 0))",
        )
    )
    report = buckets.groupBy("feature").agg(
        *alias_columns(
            master_values="sum(learned)",
            request_values="sum(sent)",
            drift="sum(gap) / 2",
            unseen_values="sum(unseen) FILTER (WHERE gap IS NOT NULL)",
        )
    )
    return add_missing_features(report, FEATURES, ["master_values", "request_values"])
