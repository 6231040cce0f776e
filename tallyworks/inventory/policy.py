"""Thresholds, scoring weights and shared tiers for the replenishment and cycle count queues."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

CRITICAL, HIGH, WATCH, ROUTINE = TIERS = ("Critical", "High", "Watch", "Routine")
ACTION_TIERS = (CRITICAL, HIGH)

# Cycle count frequency for each tier, in the same order as TIERS.
COUNT_FREQUENCIES = ("Weekly", "Biweekly", "Monthly", "Quarterly")

# Minimum number of snapshots with nonzero variance for the variance to count as recurring.
MIN_RECURRING_EVENTS = 2

MAX_SCORE = 100

# Scores are rounded to this many decimal places for ranking. Ties are broken by ascending key.
RANKING_DECIMAL_PLACES = 9


@dataclass(frozen=True)
class ReplenishmentPolicy:
    """Thresholds and priority score weights for SKU replenishment.

    A SKU with no demand has 0 days of supply and is therefore treated as a stockout risk. With ``idle_is_unknown``,
    its days of supply are null instead and fire no triggers.
    """

    materiality_percentile: float = 0.75
    critical_lead_time_share: Decimal = Decimal("0.25")
    idle_is_unknown: bool = False
    exposure_weight: float = 45
    trigger_weight: float = 35
    value_weight: float = 20


@dataclass(frozen=True)
class ControlPolicy:
    """Thresholds and priority score weights for cycle counting."""

    critical_variance: int = 2
    critical_recounts: int = 3
    high_recounts: int = 2
    high_share_of_top_exposure: Decimal = Decimal("0.75")
    high_exposure_percentile: float = 0.75
    recurring_pairs_per_location: int = 2
    exposure_weight: float = 45
    recurring_weight: float = 25
    recount_weight: float = 20
    full_recount_fraction: float = 0.5
    volume_weight: float = 10


class TierRule(NamedTuple):
    """A SQL condition with the tier and reason assigned to matching rows."""

    condition: str
    tier: str
    reason: str


def evaluate_tier_rules(rules: Sequence[TierRule]) -> tuple[Column, Column]:
    """Return tier and reason columns for the first matching rule."""
    when_clauses = " ".join(
        f"WHEN {rule.condition} THEN {index}" for index, rule in enumerate(rules)
    )
    rule_index = expr(f"CASE {when_clauses} END")
    return (
        lit([rule.tier for rule in rules])[rule_index],
        lit([rule.reason for rule in rules])[rule_index],
    )


def normalized_score_sql(weight: float, value: str, max_value: str) -> str:
    """Build SQL for the score component ``weight * value / max_value``, which is 0 if ``max_value`` is 0."""
    return f"{weight} * coalesce(try_divide(CAST({value} AS DOUBLE), CAST({max_value} AS DOUBLE)), 0)"
