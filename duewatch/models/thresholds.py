"""Tune score thresholds using the labels and predicted probabilities of holdout orders.

A single pass builds a score histogram with one bin per whole percent. Everything else is derived from those 101 rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from duewatch.columns import PROBABILITY
from duewatch.functions.expressions import alias_columns
from duewatch.functions.risk import HIGH, MEDIUM, risk_level
from duewatch.operators.metrics import precision_recall_f1
from duewatch.operators.ranking import mark_best
from duewatch.reports.measures import measure_columns
from duewatch.sources.local import create_local_dataframe

_TEST_TOTALS = (
    "sum(orders) OVER () AS test_rows",
    "sum(late_orders) OVER () AS test_late",
)
_AT_OR_ABOVE_WINDOW = "OVER (ORDER BY percent DESC)"
_UNREACHABLE_THRESHOLD = 101


def floor_percent_sql(probability: str) -> str:
    """Return SQL that rounds a probability down to a whole percent.

    ``floor(p * 100)`` is not sufficient: in floating-point arithmetic 0.29 * 100 is just under 29.
    """
    nearest = f"int(rint({probability} * 100))"
    return f"{nearest} - int({probability} < {nearest} / 100)"


def build_score_histogram(scored: DataFrame) -> DataFrame:
    """Return order count, late count and score sum for each percent bin from 0 to 100, including empty bins."""
    bin_counts = scored.groupBy(
        *alias_columns(percent=floor_percent_sql(PROBABILITY))
    ).agg(*measure_columns("orders", "late_orders", score_sum=f"sum({PROBABILITY})"))
    empty_bins = scored.sparkSession.range(
        0, _UNREACHABLE_THRESHOLD, numPartitions=1
    ).selectExpr("int(id)", "0", "0", "0D")
    sums = alias_columns(
        orders="sum(orders)", late_orders="sum(late_orders)", score_sum="sum(score_sum)"
    )
    return bin_counts.union(empty_bins).groupBy("percent").agg(*sums)


def summarize_risk_levels(scored: DataFrame) -> DataFrame:
    """Return order count, late count, observed late rate and mean probability per risk level."""
    levels = (
        build_score_histogram(scored)
        .groupBy(*alias_columns(risk_level=risk_level("percent / 100")))
        .agg(
            *alias_columns(
                orders="sum(orders)",
                late_orders="sum(late_orders)",
                late_rate="try_divide(sum(late_orders), sum(orders))",
                mean_probability="try_divide(sum(score_sum), sum(orders))",
            )
        )
    )
    return levels.selectExpr("*", *_TEST_TOTALS)


def compute_alert_curve(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per alert threshold; ``is_best`` marks the lowest one with the best F1."""
    curve = build_score_histogram(scored).selectExpr(
        "percent AS threshold_percent",
        *_TEST_TOTALS,
        f"sum(orders) {_AT_OR_ABOVE_WINDOW} AS alerts",
        f"sum(late_orders) {_AT_OR_ABOVE_WINDOW} AS true_positives",
    )
    curve = curve.select(
        "*", *precision_recall_f1("true_positives", "alerts", "test_late")
    )
    return mark_best(curve, ["-f1", "threshold_percent"])


@dataclass(frozen=True)
class FollowUpCosts:
    """Per-order costs of delays and follow-up actions, in any consistent unit. The defaults are illustrative.

    ``*_relief`` is the fraction of the delay cost that the action avoids when the order is actually late.
    """

    delay: float = 40.0
    monitoring: float = 1.0
    monitoring_relief: float = 0.4
    prioritizing: float = 3.0
    prioritizing_relief: float = 0.75


class _PolicyOutcome(NamedTuple):
    """The result of applying a pair of thresholds to the holdout orders."""

    medio_from_percent: int
    alto_from_percent: int
    bajo_orders: int
    medio_orders: int
    alto_orders: int
    missed_delays: int
    needless_follow_ups: int
    total_cost: float


_POLICY_SCHEMA = """
    policy string, medio_from_percent int, alto_from_percent int,
    bajo_orders bigint, medio_orders bigint, alto_orders bigint,
    missed_delays bigint, needless_follow_ups bigint, total_cost double, is_best boolean
"""


def optimize_thresholds(
    scored: DataFrame, costs: FollowUpCosts = FollowUpCosts()
) -> DataFrame:
    """Compare three policies: ``no_follow_up``, the ``current`` thresholds and the ``cheapest`` thresholds.

    A threshold of 101 disables its risk level. Missed delays are late orders classified as low risk (false
    negatives), and needless follow-ups are flagged orders that arrived on time (false positives). Cost ties are
    broken by the higher thresholds, as they trigger fewer follow-ups.
    """
    curve = (
        compute_alert_curve(scored)
        .select("threshold_percent", "alerts", "true_positives")
        .collect()
    )
    counts_at_or_above = {
        percent: (orders, late) for percent, orders, late in curve
    } | {_UNREACHABLE_THRESHOLD: (0, 0)}

    def evaluate_policy(medium_threshold: int, high_threshold: int) -> _PolicyOutcome:
        (orders, late), (flagged, flagged_late) = (
            counts_at_or_above[0],
            counts_at_or_above[medium_threshold],
        )
        high, high_late = counts_at_or_above[high_threshold]
        medium = flagged - high
        medium_late = flagged_late - high_late
        residual_delays = (
            late
            - medium_late * costs.monitoring_relief
            - high_late * costs.prioritizing_relief
        )
        total_cost = (
            residual_delays * costs.delay
            + medium * costs.monitoring
            + high * costs.prioritizing
        )
        false_negatives = late - flagged_late
        false_positives = flagged - flagged_late
        return _PolicyOutcome(
            medium_threshold,
            high_threshold,
            orders - flagged,
            medium,
            high,
            false_negatives,
            false_positives,
            total_cost,
        )

    candidates = (
        evaluate_policy(medium, high)
        for high in range(_UNREACHABLE_THRESHOLD, -1, -1)
        for medium in range(high, -1, -1)
    )
    policies = [
        (
            "no_follow_up",
            *evaluate_policy(_UNREACHABLE_THRESHOLD, _UNREACHABLE_THRESHOLD),
            False,
        ),
        ("current", *evaluate_policy(MEDIUM.from_percent, HIGH.from_percent), False),
        ("cheapest", *min(candidates, key=lambda policy: policy.total_cost), True),
    ]
    return create_local_dataframe(scored.sparkSession, policies, _POLICY_SCHEMA)


def optimize_thresholds_by_scenario(
    scored: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Find the minimum-cost thresholds for each row of ``follow_up_costs``.

    Their cost is reported alongside that of the current thresholds and of no follow-up. Costs are exact, and ties
    are broken by the higher thresholds. A scenario with a null or negative value, or a percentage above 100, has
    ``is_valid`` set to false and null results.
    """
    curve = sorted(
        compute_alert_curve(scored)
        .select("threshold_percent", "alerts", "true_positives")
        .collect()
    )
    alerts_sql, late_sql = (
        f"array({', '.join(f'{row[index]}L' for row in curve)}, 0L)" for index in (1, 2)
    )

    def cost_sql(medium: str | int, high: str | int) -> str:
        avoided = f"{late_sql}[{medium}] * monitor_avoided_percent"
        avoided += f" + {late_sql}[{high}] * (prioritize_avoided_percent - monitor_avoided_percent)"
        action_cost = f"{alerts_sql}[{medium}] * monitor_cost + {alerts_sql}[{high}] * (prioritize_cost - monitor_cost)"
        return f"late_cost * ({late_sql}[0] * 100 - ({avoided})) * 0.01 + {action_cost}"

    checks = [f"{name}_cost >= 0" for name in ("late", "monitor", "prioritize")]
    checks += [
        f"{name}_avoided_percent BETWEEN 0 AND 100"
        for name in ("monitor", "prioritize")
    ]
    candidate = f"struct({cost_sql('medium', 'high')} AS cost, -high AS minus_high, -medium AS minus_medium)"
    best_for_high = f"array_min(transform(sequence(0, high), medium -> {candidate}))"
    best = f"array_min(transform(sequence(0, {_UNREACHABLE_THRESHOLD}), high -> {best_for_high}))"
    return (
        scenarios.selectExpr("*", f"({' AND '.join(checks)}) <=> true AS is_valid")
        .selectExpr("*", f"if(is_valid, {best}, NULL) AS best")
        .selectExpr(
            "scenario_id",
            "is_valid",
            "-best.minus_medium AS medio_from_percent",
            "-best.minus_high AS alto_from_percent",
            "double(best.cost) AS cheapest_cost",
            f"if(is_valid, double({cost_sql(MEDIUM.from_percent, HIGH.from_percent)}), NULL) AS current_cost",
            f"if(is_valid, double({cost_sql(_UNREACHABLE_THRESHOLD, _UNREACHABLE_THRESHOLD)}), NULL) AS no_follow_up_cost",
        )
    )
