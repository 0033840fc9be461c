"""The user dimension and the enriched event fact.

All joins are on ``user_id``.  Per-user aggregates run before any join, so Spark combines
rows map-side and a heavy user shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import as_of_date, day_lag, epoch_micros

DEFAULT_AS_OF = "2026-01-01"


def user_event_summary(events: DataFrame) -> DataFrame:
    """Per user, over events with a time: first and last time, count and distinct names."""
    return (
        events.where(F.col("event_at").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_at").alias("first_event_at"),
            F.max("event_at").alias("last_event_at"),
            F.count(F.lit(1)).alias("total_events"),
            F.countDistinct("event_name").alias("unique_event_types"),
        )
    )


CURRENT_COLUMNS = (
    ("subscription_id", "current_subscription_id"),
    ("plan", "current_plan"),
    ("subscription_status", "current_subscription_status"),
    ("subscription_started_at", "current_subscription_started_at"),
    ("subscription_ended_at", "current_subscription_ended_at"),
    ("monthly_revenue_usd", "current_monthly_revenue_usd"),
)


def _current_order() -> F.Column:
    """Sort key whose minimum is the current record: open first, latest start, smallest id.

    Start times are compared as negated microseconds, so the latest sorts first.
    """
    return F.struct(
        F.col("subscription_ended_at").isNotNull(),
        -epoch_micros("subscription_started_at"),
        F.col("subscription_id"),
    )


def subscription_facts(subs: DataFrame) -> DataFrame:
    """Per user, in one aggregate: the current record and the lifetime history.

    The current record is ``min_by`` over a sort key, an ordinary aggregate that Spark
    combines map-side, so a user with many records never lands whole in one task.
    """
    payload = F.struct(*[F.col(c).alias(alias) for c, alias in CURRENT_COLUMNS])
    return (
        subs.groupBy("user_id")
        .agg(
            F.min_by(payload, _current_order()).alias("_current"),
            F.count(F.lit(1)).alias("total_subscriptions"),
            F.sum("monthly_revenue_usd").cast("decimal(38,2)").alias("lifetime_revenue_usd"),
            F.max("subscription_ended_at").alias("last_churn_date"),
            F.count("subscription_ended_at").alias("total_churns"),
        )
        .select(
            "user_id",
            *[F.col(f"_current.{alias}").alias(alias) for _, alias in CURRENT_COLUMNS],
            F.col("_current.current_subscription_ended_at").isNull().alias("is_currently_subscribed"),
            "total_subscriptions",
            "lifetime_revenue_usd",
            "last_churn_date",
            "total_churns",
        )
    )


def current_subscription(subs: DataFrame) -> DataFrame:
    """One record per user, free plans included: open first, then latest start, then id."""
    return subscription_facts(subs).select(
        "user_id", *[alias for _, alias in CURRENT_COLUMNS], "is_currently_subscribed"
    )


def subscription_history(subs: DataFrame) -> DataFrame:
    """Per user: record count, summed monthly prices, latest end and ended-record count."""
    return subscription_facts(subs).select(
        "user_id", "total_subscriptions", "lifetime_revenue_usd", "last_churn_date", "total_churns"
    )


def lifecycle_stage(label_never_subscribed: bool = False):
    stage = F.when(F.col("is_currently_subscribed"), F.lit("active")).when(
        F.col("total_churns") > 0, F.lit("churned")
    )
    if label_never_subscribed:
        stage = stage.when(F.col("total_subscriptions") == 0, F.lit("never_subscribed"))
    return stage.otherwise(F.lit("other"))


def dim_users(
    users: DataFrame,
    events: DataFrame,
    subs: DataFrame,
    as_of=DEFAULT_AS_OF,
    label_never_subscribed: bool = False,
) -> DataFrame:
    """One row per user with activity, current and lifetime subscription facts and stage.

    Inputs are staged and free of repeats.  Orphan events and subscriptions drop out of
    the left joins.  Users without subscriptions have stage ``'other'``; pass
    ``label_never_subscribed=True`` to call them ``'never_subscribed'`` instead.
    """
    return dim_users_from_summary(users, user_event_summary(events), subs, as_of, label_never_subscribed)


def dim_users_from_summary(
    users: DataFrame, summary: DataFrame, subs: DataFrame, as_of=DEFAULT_AS_OF, label_never_subscribed: bool = False
) -> DataFrame:
    """The same from events already summed per user, as :func:`user_event_summary` gives them."""
    joined = (
        users.join(summary, "user_id", "left")
        .join(subscription_facts(subs), "user_id", "left")
        .withColumn("total_subscriptions", F.coalesce("total_subscriptions", F.lit(0)).cast("bigint"))
        .withColumn(
            "lifetime_revenue_usd",
            F.coalesce("lifetime_revenue_usd", F.lit(0).cast("decimal(38,2)")),
        )
        .withColumn("total_churns", F.coalesce("total_churns", F.lit(0)).cast("bigint"))
    )
    return joined.select(
        "user_id",
        "signed_up_at",
        "acquisition_channel",
        "country",
        "first_event_at",
        "last_event_at",
        "total_events",
        "unique_event_types",
        "current_subscription_id",
        "current_plan",
        "current_subscription_status",
        "current_subscription_started_at",
        "current_subscription_ended_at",
        "current_monthly_revenue_usd",
        "is_currently_subscribed",
        "total_subscriptions",
        "lifetime_revenue_usd",
        "last_churn_date",
        "total_churns",
        lifecycle_stage(label_never_subscribed).alias("user_lifecycle_stage"),
        *recency(as_of),
    )


def recency(as_of=DEFAULT_AS_OF) -> list[Column]:
    """The columns of the user dimension that change from day to day without new rows."""
    today = as_of_date(as_of)
    return [
        day_lag("signed_up_at", today).alias("days_since_signup"),
        day_lag("last_event_at", today).alias("days_since_last_event"),
    ]


FCT_EVENTS_COLUMNS = [
    "event_id",
    "user_id",
    "event_at",
    "event_name",
    "device_type",
    "plan_type",
    "experiment_variant",
    "event_properties",
    "signed_up_at",
    "acquisition_channel",
    "country",
    "subscription_id",
    "subscription_plan",
    "subscription_status",
    "subscription_started_at",
    "subscription_ended_at",
    "monthly_revenue_usd",
    "days_since_signup",
]


# A user's events are spread over one join partition per this many events.  Only users with
# more are listed, and never more than MAX_HOT_USERS of them, so the list can be broadcast.
HOT_USER_EVENTS = 1_000_000
MAX_HOT_USERS = 10_000


def hot_users(events: DataFrame, share: int = HOT_USER_EVENTS) -> DataFrame:
    """Users with more than ``share`` events and the number of partitions their events go to.

    At most one user in ``MAX_HOT_USERS`` can hold more than that part of all events, which
    bounds the list whatever the size of the data.  Events without a user match no user's
    rows, so they are left out of the list and of the total, which then share one count.
    """
    counts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    limit = F.greatest(F.lit(share), total / MAX_HOT_USERS)
    return (
        counts.where(F.col("_n") > limit)
        .select("user_id", F.ceil(F.col("_n") / share).cast("int").alias("_salts"))
    )


def _salted(df: DataFrame, hot: DataFrame, key: str, spread: str | None = None) -> DataFrame:
    """Tag rows of hot users with a salt: dealt by the column ``spread``, or replicated without one."""
    tagged = df.join(F.broadcast(hot.withColumnRenamed("user_id", key)), key, "left")
    salts = F.coalesce("_salts", F.lit(1))
    if spread:
        salt = F.pmod(F.xxhash64(spread), salts).cast("int")
    else:
        salt = F.explode(F.sequence(F.lit(0), salts - 1))
    return tagged.withColumn("_salt", salt).drop("_salts")


def join_users(rows: DataFrame, users: DataFrame, hot: DataFrame, spread: str, how: str = "inner") -> DataFrame:
    """Join many rows per user with ``users``, those of ``hot`` users dealt by the column ``spread``."""
    return _salted(rows, hot, "user_id", spread).join(_salted(users, hot, "user_id"), ["user_id", "_salt"], how).drop("_salt")


def events_with_users(events: DataFrame, users: DataFrame, hot_user_events: int = HOT_USER_EVENTS) -> DataFrame:
    """Every event once, with the calendar days since its user's signup (NULL for unknown users)."""
    joined = join_users(events, users.select("user_id", "signed_up_at"), hot_users(events, hot_user_events), "event_id", "left")
    return joined.withColumn("days_since_signup", day_lag("signed_up_at", "event_at"))


def fct_events(
    events: DataFrame,
    users: DataFrame,
    subs: DataFrame,
    on_overlap: str = "all",
    hot_user_events: int = HOT_USER_EVENTS,
) -> DataFrame:
    """Every event with its user's context and the subscription in force when it fired.

    Point-in-time join: a subscription matches when ``start <= event_at`` and either
    ``event_at < end`` or the end is NULL.  An event inside two overlapping subscriptions
    yields two rows (``on_overlap="all"``); ``on_overlap="latest"`` keeps only the one
    that started last.  Events matching none, NULL times included, keep one row with NULL
    subscription columns.  Both joins are equi-joins on ``(user_id, salt)`` with the range
    as a join condition, so they plan as sort-merge or hash joins, never a nested loop.
    A user with more than ``hot_user_events`` events is split over partitions of about that
    size instead of landing in one task; everyone else has salt 0 and no replicated rows.
    """
    hot = hot_users(events, hot_user_events)
    e = _salted(events, hot, "user_id", spread="event_id")
    u = _salted(users.select("user_id", "signed_up_at", "acquisition_channel", "country"), hot, "user_id")
    s = _salted(
        subs.select(
            F.col("user_id").alias("_s_user_id"),
            "subscription_id",
            F.col("plan").alias("subscription_plan"),
            "subscription_status",
            "subscription_started_at",
            "subscription_ended_at",
            "monthly_revenue_usd",
        ),
        hot,
        "_s_user_id",
    ).withColumnRenamed("_salt", "_s_salt")
    e = e.join(u, ["user_id", "_salt"], "left")
    cond = (
        (e["user_id"] == s["_s_user_id"])
        & (e["_salt"] == s["_s_salt"])
        & (s["subscription_started_at"] <= e["event_at"])
        & (s["subscription_ended_at"].isNull() | (e["event_at"] < s["subscription_ended_at"]))
    )
    out = e.join(s, cond, "left").withColumn(
        "days_since_signup", day_lag("signed_up_at", "event_at")
    )
    if on_overlap == "latest":
        # An event's rows lie together after the join, which needs no further shuffle.
        w = Window.partitionBy(e["user_id"], e["_salt"], "event_id").orderBy(
            F.col("subscription_started_at").desc_nulls_last(), F.col("subscription_id").asc()
        )
        out = out.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    elif on_overlap != "all":
        raise ValueError(f"on_overlap must be 'all' or 'latest', not {on_overlap!r}")
    return out.select(*FCT_EVENTS_COLUMNS)
