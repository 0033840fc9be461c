"""Upgrade timing and behaviour before upgrading; early behaviour against paid share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import labels
from tidemark.functions.dates import day_lag, hour_lag
from tidemark.operators.moments import events_around
from tidemark.operators.staging import paid_subscriptions

# Behaviours counted before the first paid start: output stem and event name.
PRE_UPGRADE_BEHAVIOURS = (
    ("onboarding_completed", "onboarding_completed", "completed_onboarding"),
    ("feature_a_used", "feature_a_used", "used_feature_a"),
    ("feature_b_used", "feature_b_used", "used_feature_b"),
)

# Early behaviours compared with the paid share: report label and event name.
EARLY_BEHAVIOURS = (
    ("Onboarding Completed", "onboarding_completed"),
    ("Feature A Used", "feature_a_used"),
    ("Feature B Used", "feature_b_used"),
)


def upgrade_timing(users: DataFrame, subs: DataFrame, chronological_plan: bool = False) -> DataFrame:
    """First non-free start per known user, its plan and the lag from signup.

    ``first_plan`` is the alphabetically smallest paid plan; ``chronological_plan=True``
    takes the plan of the earliest record instead.
    """
    plan = (
        F.min_by("plan", F.struct("subscription_started_at", "subscription_id"))
        if chronological_plan
        else F.min("plan")
    )
    firsts = paid_subscriptions(subs).groupBy("user_id").agg(
        F.min("subscription_started_at").alias("first_paid_at"), plan.alias("first_plan")
    )
    lag = day_lag("signed_up_at", "first_paid_at")
    return users.join(firsts, "user_id").select(
        "user_id",
        "signed_up_at",
        "acquisition_channel",
        "country",
        "first_paid_at",
        "first_plan",
        lag.alias("days_to_upgrade"),
        hour_lag("signed_up_at", "first_paid_at").alias("hours_to_upgrade"),
        labels.upgrade_timeframe(lag).alias("upgrade_timeframe"),
    )


def pre_upgrade_events(events: DataFrame, timing: DataFrame) -> DataFrame:
    """Per upgrading user, counts of each behaviour strictly before the first paid start."""
    names = [name for _, name, _ in PRE_UPGRADE_BEHAVIOURS]
    upgrades = timing.select("user_id", "first_paid_at")
    before = events_around(events.where(F.col("event_name").isin(names)), upgrades, "first_paid_at", before=True)
    return before.groupBy("user_id").agg(
        *[
            F.sum(F.when(F.col("event_name") == name, F.col("n")).otherwise(0)).alias(f"{stem}_before_upgrade")
            for stem, name, _ in PRE_UPGRADE_BEHAVIOURS
        ]
    )


def rpt_upgrade_analysis(
    users: DataFrame, subs: DataFrame, events: DataFrame, chronological_plan: bool = False
) -> DataFrame:
    timing = upgrade_timing(users, subs, chronological_plan)
    counts = pre_upgrade_events(events, timing)
    out = timing.join(counts, "user_id", "left")
    cols = [F.col(c) for c in timing.columns]
    for stem, _, flag in PRE_UPGRADE_BEHAVIOURS:
        cols.append(F.coalesce(f"{stem}_before_upgrade", F.lit(0)).cast("bigint").alias(f"{stem}_before_upgrade"))
    for stem, _, flag in PRE_UPGRADE_BEHAVIOURS:
        cols.append((F.coalesce(f"{stem}_before_upgrade", F.lit(0)) > 0).alias(f"{flag}_before_upgrade"))
    return out.select(*cols)


def early_behavior_flags(users: DataFrame, events: DataFrame, dim: DataFrame, days: int = 7) -> DataFrame:
    """Per user: whether each behaviour happened within ``days`` calendar days of signup.

    Earlier events count (no lower bound).  The earliest event of a name decides, so
    events are first reduced to one row per user and name, map-side.  ``is_paid_user``
    means the current plan is not ``'free'``.
    """
    names = [name for _, name in EARLY_BEHAVIOURS]
    firsts = (
        events.where(F.col("event_name").isin(names) & F.col("event_at").isNotNull())
        .groupBy("user_id")
        .agg(*[F.min(F.when(F.col("event_name") == n, F.col("event_at"))).alias(n) for n in names])
    )
    base = users.select("user_id", "signed_up_at").join(firsts, "user_id", "left").join(
        dim.select("user_id", "current_plan"), "user_id", "left"
    )
    return base.select(
        "user_id",
        *[
            F.coalesce(day_lag("signed_up_at", n) <= days, F.lit(False)).alias(n)
            for n in names
        ],
        F.coalesce(F.col("current_plan") != "free", F.lit(False)).alias("is_paid_user"),
    )


def rpt_event_conversion_correlation(users: DataFrame, events: DataFrame, dim: DataFrame, days: int = 7) -> DataFrame:
    """Paid share of users split by whether each early behaviour happened.

    One scan: the three flags are unpivoted and grouped once.  At most six rows.
    """
    flags = early_behavior_flags(users, events, dim, days)
    stack = ", ".join(f"'{label}', `{name}`" for label, name in EARLY_BEHAVIOURS)
    long = flags.selectExpr(
        "is_paid_user", f"stack({len(EARLY_BEHAVIOURS)}, {stack}) AS (event_type, completed_event)"
    )
    return long.groupBy("event_type", "completed_event").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if("is_paid_user").alias("paid_users"),
    ).withColumn(
        "conversion_rate", F.col("paid_users").cast("double") * 100 / F.col("total_users")
    )
