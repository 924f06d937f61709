"""Gold layer metrics: performance score, per-game rates and market tier."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market tiers and their inclusive lower bounds in euros, highest first.
TIER_THRESHOLDS = (
    ("Classe Mondiale", 100_000_000),
    ("Haut Niveau", 50_000_000),
    ("Standard", 10_000_000),
)
LOWEST_TIER = "Rotation"
TIERS = (*(label for label, _ in TIER_THRESHOLDS), LOWEST_TIER)


def performance_score(goals: str = "goals", assists: str = "assists") -> Column:
    """Return goals plus assists, or null if either is null or the sum overflows."""
    return F.try_add(goals, assists)


def per_game(count: str, games: str = "appearances") -> Column:
    """Return ``count`` per game, rounded half away from zero to two decimal places.

    Zero games are treated as one. Rounding uses integer arithmetic so ties such as 23/40 are exact.
    """
    numerator = F.col(count).cast("bigint")
    divisor = F.when(F.col(games) == 0, 1).otherwise(F.col(games)).cast("bigint")
    rounding_offset = F.when(numerator < 0, -divisor).otherwise(divisor)
    return (
        F.call_function("div", 200 * numerator + rounding_offset, 2 * divisor) / 100.0
    )


def market_tier(
    value: str = "transfer_value_eur",
    thresholds: Sequence[tuple[str, float]] = TIER_THRESHOLDS,
    default_tier: str = LOWEST_TIER,
) -> Column:
    """Return the label of the first threshold that ``value`` meets, or ``default_tier``."""
    tier_matches = [
        F.when(F.col(value) >= threshold, label) for label, threshold in thresholds
    ]
    return F.coalesce(*tier_matches, F.lit(default_tier))
