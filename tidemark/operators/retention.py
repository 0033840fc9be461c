"""Activity by time and weekly cohort retention.

Activity rows are distinct (user, time) pairs; their shuffle key includes the time, so a
user with a large share of all events still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import day_lag, month_lag, month_start, week_start
from tidemark.operators.users import HOT_USER_EVENTS, hot_users, join_users

RETENTION_WEEKS = 12


def fct_user_activity_by_date(
    users: DataFrame, events: DataFrame, calendar_days: bool = False, hot_user_events: int = HOT_USER_EVENTS
) -> DataFrame:
    """Distinct activity times of known users with cohort keys and offsets.

    ``user_activity_date`` is the event time itself, so two events at different times of
    one day are two rows.  ``calendar_days=True`` collapses activity to calendar dates
    (kept as midnight timestamps).  Week offsets compare the Mondays of the two weeks.
    """
    when = F.col("event_at")
    if calendar_days:
        when = F.to_date(when).cast("timestamp_ntz")
    activity = (
        events.where(F.col("event_at").isNotNull())
        .select("user_id", when.alias("user_activity_date"))
        .distinct()
    )
    cohort_week = week_start("signed_up_at")
    attributes = users.select("user_id", "signed_up_at", "acquisition_channel", "country")
    # Heavy users are counted on the rows that are joined, which are shuffled for the distinct anyway.
    return join_users(activity, attributes, hot_users(activity, hot_user_events), "user_activity_date").select(
        "user_id",
        "user_activity_date",
        cohort_week.alias("cohort_week"),
        month_start("signed_up_at").alias("cohort_month"),
        "acquisition_channel",
        "country",
        "signed_up_at",
        day_lag("signed_up_at", "user_activity_date").alias("days_since_signup"),
        (F.datediff(week_start("user_activity_date"), cohort_week) / 7)
        .cast("bigint")
        .alias("weeks_since_cohort"),
        month_lag("signed_up_at", "user_activity_date").alias("months_since_cohort"),
    )


def cohort_sizes(activity: DataFrame, users: DataFrame | None = None, denominator: str = "active") -> DataFrame:
    """Users per weekly cohort: those active in week 0 (default) or all signups.

    ``denominator="signups"`` (or ``"users"``) counts every user who signed up in the week
    and needs ``users``.
    """
    if denominator == "active":
        return (
            activity.where(F.col("weeks_since_cohort") == 0)
            .groupBy("cohort_week")
            .agg(F.countDistinct("user_id").alias("cohort_size"))
        )
    if denominator in ("signups", "users"):
        if users is None:
            raise ValueError("denominator='signups' needs the users table")
        return users.groupBy(week_start("signed_up_at").alias("cohort_week")).agg(
            F.count(F.lit(1)).alias("cohort_size")
        )
    raise ValueError(f"unknown denominator {denominator!r}")


def rpt_retention_curves(
    activity: DataFrame, users: DataFrame | None = None, denominator: str = "active"
) -> DataFrame:
    """Active users per cohort and week offset as a count, rate and percentage.

    Offsets are unbounded (negative ones included); weeks with no activity have no row
    and cohorts of size 0 vanish.  The rate may exceed 1 under the default denominator.
    """
    sizes = cohort_sizes(activity, users, denominator).where(F.col("cohort_size") > 0)
    active = activity.groupBy("cohort_week", "weeks_since_cohort").agg(
        F.countDistinct("user_id").alias("active_users")
    )
    rate = F.col("active_users").cast("double") / F.col("cohort_size")
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "weeks_since_cohort",
        "cohort_size",
        "active_users",
        rate.alias("retention_rate"),
        (rate * 100).alias("retention_pct"),
        F.concat(F.date_format("cohort_week", "yyyy-MM-dd"), F.lit(" Cohort")).alias("cohort_label"),
    )


def rpt_retention_cohorts(curves: DataFrame, weeks: int = RETENTION_WEEKS) -> DataFrame:
    """Curves pivoted to ``week_0_pct`` .. ``week_<weeks>_pct``; empty cells are NULL.

    The pivot lists its values, so no discovery pass runs.
    """
    offset = F.col("weeks_since_cohort")
    cells = [
        F.max(F.when(offset == n, F.col("retention_pct"))).alias(f"week_{n}_pct")
        for n in range(weeks + 1)
    ]
    return curves.groupBy("cohort_week", "cohort_size").agg(*cells)
