"""Feature adoption, the activation funnel and the engagement score."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import labels
from tidemark.functions.dates import as_of_date, day_lag, hour_lag, month_start

DEFAULT_AS_OF = "2026-01-01"

# Events that count as using a feature, in report order.
ADOPTION_FEATURES = ("feature_a_used", "feature_b_used", "onboarding_completed")

# Funnel milestones: output prefix and event name.
MILESTONES = (
    ("onboarding", "onboarding_completed"),
    ("feature_a", "feature_a_used"),
    ("feature_b", "feature_b_used"),
    ("upgrade", "upgrade"),
)

# Engagement score weights.
RECENT_WEEK_POINTS, RECENT_MONTH_POINTS = 30, 15
ACTIVE_DAY_POINTS, ACTIVE_DAY_CAP = Decimal("1.33"), 40
DIVERSITY_POINTS, DIVERSITY_CAP = 6, 30
SCORE_CAP = 100


def rpt_feature_adoption(
    users: DataFrame,
    events: DataFrame,
    dim: DataFrame,
    as_of=DEFAULT_AS_OF,
    features=ADOPTION_FEATURES,
) -> DataFrame:
    """Per known user and feature used: first and last use, uses, days used and lags.

    ``total_uses`` counts distinct events (NULL times too) and ``days_used`` distinct
    non-NULL times.  Lifecycle and subscription flag come from the user dimension.
    """
    per_feature = (
        events.where(F.col("event_name").isin(list(features)))
        .groupBy("user_id", F.col("event_name").alias("feature"))
        .agg(
            F.min("event_at").alias("first_used_at"),
            F.max("event_at").alias("last_used_at"),
            F.count(F.lit(1)).alias("total_uses"),
            F.countDistinct("event_at").alias("days_used"),
        )
    )
    profile = users.select(
        "user_id", "signed_up_at", "acquisition_channel"
    ).join(dim.select("user_id", "user_lifecycle_stage", "is_currently_subscribed"), "user_id", "left")
    lag = day_lag("signed_up_at", "first_used_at")
    return per_feature.join(profile, "user_id").select(
        "user_id",
        "signed_up_at",
        month_start("signed_up_at").alias("cohort_month"),
        "acquisition_channel",
        "user_lifecycle_stage",
        "is_currently_subscribed",
        "feature",
        "first_used_at",
        "last_used_at",
        "total_uses",
        "days_used",
        lag.alias("days_to_first_use"),
        hour_lag("signed_up_at", "first_used_at").alias("hours_to_first_use"),
        labels.adoption_timeframe(lag).alias("adoption_timeframe"),
        labels.engagement_level(F.col("days_used")).alias("engagement_level"),
        day_lag("last_used_at", as_of_date(as_of)).alias("days_since_last_use"),
    )


def user_milestones(events: DataFrame, milestones=MILESTONES) -> DataFrame:
    """Per user with any event: a flag and earliest time for each milestone.

    Step order is not enforced and NULL times still set the flag.
    """
    aggs = [F.lit(True).alias("completed_signup")]
    for prefix, name in milestones:
        hit = F.col("event_name") == name
        aggs.append(F.max(hit).alias(f"_{prefix}_done"))
        aggs.append(F.min(F.when(hit, F.col("event_at"))).alias(f"_{prefix}_at"))
    return events.groupBy("user_id").agg(*aggs)


def rpt_activation_funnel(users: DataFrame, events: DataFrame, dim: DataFrame) -> DataFrame:
    """All users with their milestones, days to each, an activation level and a 0-5 score.

    ``completed_signup`` is NULL for a user without events; the other flags are false.
    """
    m = users.select("user_id", "signed_up_at", "acquisition_channel").join(
        user_milestones(events), "user_id", "left"
    ).join(dim.select("user_id", "is_currently_subscribed"), "user_id", "left")
    flag = {p: F.coalesce(F.col(f"_{p}_done"), F.lit(False)) for p, _ in MILESTONES}
    level = (
        F.when(flag["upgrade"], F.lit(labels.ACTIVATION_PAID))
        .when(flag["feature_a"] | flag["feature_b"], F.lit(labels.ACTIVATION_FEATURE))
        .when(flag["onboarding"], F.lit(labels.ACTIVATION_ONBOARDED))
        .otherwise(F.lit(labels.ACTIVATION_SIGNED_UP))
    )
    score = F.coalesce(F.col("completed_signup").cast("bigint"), F.lit(0))
    for p, _ in MILESTONES:
        score = score + flag[p].cast("bigint")
    return m.select(
        "user_id",
        "signed_up_at",
        month_start("signed_up_at").alias("cohort_month"),
        "acquisition_channel",
        "is_currently_subscribed",
        "completed_signup",
        flag["onboarding"].alias("completed_onboarding"),
        flag["feature_a"].alias("used_feature_a"),
        flag["feature_b"].alias("used_feature_b"),
        flag["upgrade"].alias("upgraded"),
        F.col("_onboarding_at").alias("onboarding_completed_at"),
        F.col("_feature_a_at").alias("feature_a_first_used_at"),
        F.col("_feature_b_at").alias("feature_b_first_used_at"),
        F.col("_upgrade_at").alias("upgrade_at"),
        day_lag("signed_up_at", "_onboarding_at").alias("days_to_onboarding"),
        day_lag("signed_up_at", "_feature_a_at").alias("days_to_feature_a"),
        day_lag("signed_up_at", "_feature_b_at").alias("days_to_feature_b"),
        day_lag("signed_up_at", "_upgrade_at").alias("days_to_upgrade"),
        level.alias("activation_level"),
        score.cast("bigint").alias("activation_score"),
    )


def _window_start(latest: Column, days: int) -> Column:
    return latest - F.expr(f"INTERVAL {days} DAYS")


def trailing_activity(activity: DataFrame, latest: Column, windows=(7, 30)) -> DataFrame:
    """Per user: active times overall and in trailing windows ending at the latest activity.

    Windows include both ends and are anchored on ``latest``, the latest activity of all users.  Activity rows are already distinct, so counts need no distinct.
    """
    t = F.col("user_activity_date")
    aggs = [F.count(F.lit(1)).alias("total_active_days")]
    for days in windows:
        aggs.append(F.count_if(t >= _window_start(latest, days)).alias(f"active_days_l{days}d"))
    aggs += [F.min(t).alias("first_active_date"), F.max(t).alias("last_active_date")]
    return activity.groupBy("user_id").agg(*aggs)


def event_diversity(events: DataFrame, latest: Column, days: int = 30, count_recent_events: bool = False) -> DataFrame:
    """Per user, over timed events: distinct names and counts, all time and recent.

    ``total_events_l30d`` is 1 when any event falls in the window and 0 otherwise; pass
    ``count_recent_events=True`` to count them instead.
    """
    recent = F.col("event_at") >= _window_start(latest, days)
    # One row per user and name first (combined map-side), so the distinct name counts
    # are plain counts and the events are never expanded.
    per_name = (
        events.where(F.col("event_at").isNotNull())
        .groupBy("user_id", "event_name")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(recent).alias("_recent"))
    )
    recent_total = F.sum("_recent") if count_recent_events else F.max(F.col("_recent") > 0).cast("bigint")
    return per_name.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("unique_events_all_time"),
        F.sum("_n").cast("bigint").alias("total_events_all_time"),
        F.count_if(F.col("_recent") > 0).alias("unique_events_l30d"),
        recent_total.cast("bigint").alias("total_events_l30d"),
    )


def engagement_score(l7: Column, l30: Column, unique_l30: Column) -> Column:
    recency = (
        F.when(l7 >= 1, F.lit(RECENT_WEEK_POINTS))
        .when(l30 >= 1, F.lit(RECENT_MONTH_POINTS))
        .otherwise(F.lit(0))
    )
    days_part = F.least(F.lit(ACTIVE_DAY_POINTS) * l30, F.lit(Decimal(ACTIVE_DAY_CAP)))
    diversity = F.least(F.lit(DIVERSITY_POINTS) * unique_l30, F.lit(DIVERSITY_CAP))
    return F.least(recency + days_part + diversity, F.lit(Decimal(SCORE_CAP))).cast("double")


def rpt_user_engagement_score(
    users: DataFrame,
    activity: DataFrame,
    events: DataFrame,
    dim: DataFrame,
    as_of=DEFAULT_AS_OF,
    count_recent_events: bool = False,
) -> DataFrame:
    """Per user: active days overall and in 7- and 30-day windows, diversity, a 0-100
    score, tier and status.  Missing counts are 0."""
    # The dimension holds each known user's last event, one row per user.
    latest = dim.agg(F.max("last_event_at")).scalar()
    trailing = trailing_activity(activity, latest)
    diversity = event_diversity(events, latest, count_recent_events=count_recent_events)
    base = (
        users.select("user_id", "signed_up_at", "acquisition_channel")
        .join(dim.select("user_id", "is_currently_subscribed", "user_lifecycle_stage"), "user_id", "left")
        .join(trailing, "user_id", "left")
        .join(diversity, "user_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    counts = {
        c: F.coalesce(F.col(c), zero)
        for c in (
            "total_active_days",
            "active_days_l30d",
            "active_days_l7d",
            "unique_events_all_time",
            "total_events_all_time",
            "unique_events_l30d",
            "total_events_l30d",
        )
    }
    l7, l30 = counts["active_days_l7d"], counts["active_days_l30d"]
    score = engagement_score(l7, l30, counts["unique_events_l30d"])
    status = F.when(l7 >= 1, F.lit("WAU")).when(l30 >= 1, F.lit("MAU")).otherwise(F.lit("Dormant"))
    return base.select(
        "user_id",
        "signed_up_at",
        "acquisition_channel",
        "is_currently_subscribed",
        "user_lifecycle_stage",
        counts["total_active_days"].alias("total_active_days"),
        l30.alias("active_days_l30d"),
        l7.alias("active_days_l7d"),
        (l30.cast("double") / 30 * 7).alias("avg_days_per_week_l30d"),
        "first_active_date",
        "last_active_date",
        (day_lag("first_active_date", "last_active_date") + 1).alias("activity_span_days"),
        counts["unique_events_all_time"].alias("unique_events_all_time"),
        counts["total_events_all_time"].alias("total_events_all_time"),
        counts["unique_events_l30d"].alias("unique_events_l30d"),
        counts["total_events_l30d"].alias("total_events_l30d"),
        status.alias("activity_status"),
        score.alias("engagement_score"),
        labels.engagement_tier(score).alias("engagement_tier"),
        day_lag("last_active_date", as_of_date(as_of)).alias("days_since_last_active"),
    )
