"""The three risk levels and their logistics follow-up actions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class RiskLevel(NamedTuple):
    name: str
    from_percent: int
    action: str


# Published risk levels with their minimum scores and follow-up actions. The thresholds assume scores from
# class-balanced models, which are well above the true late rate.
LOW = RiskLevel("bajo", 0, "normal")
MEDIUM = RiskLevel("medio", 31, "monitor")
HIGH = RiskLevel("alto", 61, "prioritize")
RISK_LEVELS = (LOW, MEDIUM, HIGH)


def risk_level(probability_col: str) -> Column:
    """Map an unrounded probability to its risk level name."""
    cases = (
        f"WHEN {probability_col} >= {level.from_percent} / 100 THEN '{level.name}'"
        for level in (HIGH, MEDIUM, LOW)
    )
    return expr(f"CASE {' '.join(cases)} END")


def follow_up_action(level_col: str) -> Column:
    """Map a risk level name to its follow-up action."""
    cases = (f"WHEN '{level.name}' THEN '{level.action}'" for level in RISK_LEVELS)
    return expr(f"CASE {level_col} {' '.join(cases)} END")
