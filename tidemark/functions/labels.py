"""Bucket labels used by the reports.  The first matching rule wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adoption timeframe by day lag from signup to first use: (upper bound inclusive, label).
# Negative lags land in 'Day 1'; NULL falls through to the last label.
ADOPTION_TIMEFRAMES = [
    (1, "Day 1"),
    (3, "Days 2-3"),
    (7, "Days 4-7"),
    (14, "Days 8-14"),
    (30, "Days 15-30"),
]
ADOPTION_SAME_DAY = "Day 0 - Signup Day"
ADOPTION_LATER = "30+ Days"

# Upgrade timeframe by day lag from signup to the first paid start.
UPGRADE_TIMEFRAMES = [
    (1, "1 - Day 1"),
    (3, "2 - Days 2-3"),
    (7, "3 - Days 4-7"),
    (14, "4 - Day 8-14"),
    (30, "5 - Day 15-30"),
]
UPGRADE_SAME_DAY = "0 - Same Day"
UPGRADE_LATER = "6 - 30+ Days"

# Feature engagement level by distinct days used: (lower bound inclusive, label).
ENGAGEMENT_LEVELS = [
    (10, "Power User"),
    (5, "Regular User"),
    (2, "Occassional User"),
]
ENGAGEMENT_LEVEL_REST = "One-Time User"

# Activation level, tested in this order.
ACTIVATION_PAID = "Full Activated (Paid)"
ACTIVATION_FEATURE = "Feature User"
ACTIVATION_ONBOARDED = "Onboarded"
ACTIVATION_SIGNED_UP = "Signed Up Only"

# Engagement tier by score.
TIER_HIGH, TIER_MEDIUM, TIER_LOW, TIER_DORMANT = (
    "High Engagement",
    "Medium Engagement",
    "Low Engagement",
    "Dormant",
)


def _timeframe(lag: Column, same_day: str, bands, later: str) -> Column:
    expr = F.when(lag == 0, F.lit(same_day))
    for upper, label in bands:
        expr = expr.when(lag <= upper, F.lit(label))
    return expr.otherwise(F.lit(later))


def adoption_timeframe(day_lag: Column) -> Column:
    return _timeframe(day_lag, ADOPTION_SAME_DAY, ADOPTION_TIMEFRAMES, ADOPTION_LATER)


def upgrade_timeframe(day_lag: Column) -> Column:
    return _timeframe(day_lag, UPGRADE_SAME_DAY, UPGRADE_TIMEFRAMES, UPGRADE_LATER)


def engagement_level(days_used: Column) -> Column:
    expr = None
    for lower, label in ENGAGEMENT_LEVELS:
        cond = days_used >= lower
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ENGAGEMENT_LEVEL_REST))


def engagement_tier(score: Column) -> Column:
    return (
        F.when(score >= 70, F.lit(TIER_HIGH))
        .when(score >= 40, F.lit(TIER_MEDIUM))
        .when(score > 0, F.lit(TIER_LOW))
        .otherwise(F.lit(TIER_DORMANT))
    )


def numeric_tier(value: Column, edges: Sequence[int]) -> Column:
    """Lower-inclusive integer bands: 'Below E1', 'A to B', 'L or Above', 'Undefined'."""
    edges = sorted(edges)
    expr = F.when(value.isNull(), F.lit("Undefined")).when(
        value < edges[0], F.lit(f"Below {edges[0]}")
    )
    for low, high in zip(edges, edges[1:]):
        expr = expr.when(value < high, F.lit(f"{low} to {high - 1}"))
    return expr.otherwise(F.lit(f"{edges[-1]} or Above"))


# Reporting bands for a user's event count and account age in days.
EVENT_COUNT_EDGES = (0, 5, 10, 25, 50, 100)
ACCOUNT_AGE_EDGES = (0, 7, 14, 30, 60, 90)
