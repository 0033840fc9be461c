"""Analyst questions answered from the marts, and analyses described only in prose.

Each function takes mart DataFrames and returns a small report.  Sorting and limits are
applied only where ordering is the point of the report (top-k and plotting queries).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import labels
from tidemark.functions.dates import month_lag, month_start, week_start
from tidemark.functions.stats import Z_95, Z_POWER_80
from tidemark.operators.staging import paid_subscriptions

MONEY = "decimal(38,2)"


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double") * 100, whole.cast("double"))


# --- Analyst queries ------------------------------------------------------------------


def retention_cliff(activity: DataFrame, events: DataFrame, users: DataFrame, dim: DataFrame, day: int = 14) -> DataFrame:
    """Users still active after ``day`` against those who are not.

    Feature uses are first counted per user, name and calendar date (combined map-side,
    so a heavy user shrinks before the shuffle), then joined to signups.  Feature means
    cover only users with some timed event by ``day``.
    """
    per_user = activity.groupBy("user_id").agg(
        F.max(F.col("days_since_signup") > day).cast("bigint").alias("active_past_day_14"),
        F.count_if(F.col("days_since_signup") <= day).alias("_early_days"),
    )
    daily = (
        events.where(F.col("event_at").isNotNull())
        .groupBy("user_id", "event_name", F.to_date("event_at").alias("_d"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    early = (
        daily.join(users.select("user_id", "signed_up_at"), "user_id")
        .where(F.datediff("_d", "signed_up_at") <= day)
        .groupBy("user_id")
        .agg(
            F.sum(F.when(F.col("event_name") == "feature_a_used", F.col("_n")).otherwise(0)).alias("_fa"),
            F.sum(F.when(F.col("event_name") == "feature_b_used", F.col("_n")).otherwise(0)).alias("_fb"),
        )
    )
    joined = per_user.join(early, "user_id", "left").join(
        dim.select("user_id", "is_currently_subscribed"), "user_id", "left"
    )
    return joined.groupBy("active_past_day_14").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("_early_days").alias("avg_active_days_first_14"),
        F.avg("_fa").cast("double").alias("avg_feature_a_uses"),
        F.avg("_fb").cast("double").alias("avg_feature_b_uses"),
        _pct(F.count_if(F.col("is_currently_subscribed")), F.count(F.lit(1))).alias("pct_paid"),
    )


def experiment_segment_lookup(by_channel: DataFrame, goal: str = "upgrade", channel: str = "paid_search") -> DataFrame:
    return by_channel.where(
        (F.col("conversion_event") == goal) & (F.col("acquisition_channel") == channel)
    ).select(
        "acquisition_channel",
        "a_total_users",
        "b_total_users",
        "relative_lift_pct",
        "z_score",
        "is_statistically_significant",
    )


def assignment_balance(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("acquisition_channel", "experiment_variant").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("assigned_at").alias("first_assignment"),
        F.max("assigned_at").alias("last_assignment"),
    )


def channel_value(dim: DataFrame) -> DataFrame:
    return dim.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("user_lifecycle_stage") == "active").alias("active_users"),
        F.avg(F.coalesce("lifetime_revenue_usd", F.lit(0)).cast("double")).alias("avg_ltv"),
    )


def early_event_reach(events: DataFrame, days: int = 7) -> DataFrame:
    """Users and events per name within ``days`` of signup; ``events`` holds each event once."""
    early = events.where(F.col("days_since_signup") <= days)
    per_user = early.groupBy("event_name", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("unique_users"),
        F.sum("n").alias("total_events"),
    )


def recent_mrr(movements: DataFrame, n: int = 6) -> DataFrame:
    return (
        movements.orderBy(F.col("month_date").desc())
        .limit(n)
        .select(
            "month_date",
            "total_mrr",
            "new_mrr",
            "churned_mrr",
            "net_mrr_change",
            "mrr_growth_rate",
            "churn_rate",
        )
    )


def ltv_by_channel(ltv: DataFrame) -> DataFrame:
    return ltv.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("ltv").cast("double")).alias("avg_ltv"),
        F.avg("arpu").alias("avg_arpu"),
        F.avg("lifetime_months").cast("double").alias("avg_lifetime"),
        F.sum("ltv").cast(MONEY).alias("total_ltv"),
    )


def adoption_timing_summary(adoption: DataFrame) -> DataFrame:
    return adoption.groupBy("feature", "adoption_timeframe").agg(
        F.count(F.lit(1)).alias("users"), F.avg("total_uses").alias("avg_uses")
    )


def _level_summary(df: DataFrame, level: str, score: str) -> DataFrame:
    return df.groupBy(level).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(score).cast("double").alias("avg_score"),
        _pct(F.count_if(F.col("is_currently_subscribed")), F.count(F.lit(1))).alias("pct_paid"),
    )


def activation_summary(funnel: DataFrame) -> DataFrame:
    return _level_summary(funnel, "activation_level", "activation_score")


def engagement_summary(engagement: DataFrame) -> DataFrame:
    return _level_summary(engagement, "engagement_tier", "engagement_score")


def recent_cohorts(cohorts: DataFrame, n: int = 10, weeks=(0, 1, 4, 8, 12)) -> DataFrame:
    return (
        cohorts.orderBy(F.col("cohort_week").desc())
        .limit(n)
        .select("cohort_week", "cohort_size", *[f"week_{w}_pct" for w in weeks])
    )


def retention_since(curves: DataFrame, start="2024-01-01") -> DataFrame:
    return (
        curves.where(F.col("cohort_week") >= F.to_date(F.lit(str(start))))
        .select("cohort_week", "cohort_label", "weeks_since_cohort", "retention_pct")
        .orderBy("cohort_week", "weeks_since_cohort")
    )


def experiment_readout(results: DataFrame) -> DataFrame:
    return results.select(
        "conversion_event",
        "a_conversion_rate",
        "b_conversion_rate",
        "relative_lift_pct",
        "z_score",
        "is_statistically_significant",
        "winner",
    ).orderBy("conversion_event")


def segments_by_lift(by_channel: DataFrame, goal: str = "upgrade") -> DataFrame:
    return (
        by_channel.where(F.col("conversion_event") == goal)
        .select(
            "acquisition_channel",
            "conversion_event",
            "relative_lift_pct",
            "is_statistically_significant",
            "winner",
        )
        .orderBy(F.abs("relative_lift_pct").desc_nulls_last(), F.col("acquisition_channel").asc_nulls_last())
    )


def feature_conversion(adoption: DataFrame, dim: DataFrame) -> DataFrame:
    pairs = adoption.select("user_id", "feature", "engagement_level").distinct()
    joined = pairs.join(dim.select("user_id", "is_currently_subscribed"), "user_id", "left")
    return joined.groupBy("feature", "engagement_level").agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct(F.when(F.col("is_currently_subscribed"), F.col("user_id"))).alias("paid"),
    ).withColumn("conversion_rate", _pct(F.col("paid"), F.col("users")))


AT_RISK_TIERS = (labels.TIER_LOW, labels.TIER_DORMANT)


def churn_risk(engagement: DataFrame, dim: DataFrame) -> DataFrame:
    """Subscribers paying now whose engagement is low or dormant, biggest revenue first."""
    d = dim.select("user_id", "current_monthly_revenue_usd", F.col("is_currently_subscribed").alias("_sub"))
    return (
        engagement.join(d, "user_id")
        .where(
            F.col("_sub")
            & (F.col("current_monthly_revenue_usd") > 0)
            & F.col("engagement_tier").isin(list(AT_RISK_TIERS))
        )
        .select(
            "user_id",
            "current_monthly_revenue_usd",
            "engagement_score",
            "engagement_tier",
            "days_since_last_active",
            "active_days_l30d",
            "acquisition_channel",
        )
        .orderBy(
            F.col("current_monthly_revenue_usd").desc_nulls_last(),
            F.col("days_since_last_active").desc_nulls_last(),
            F.col("user_id"),
        )
    )


# --- Analyses described in prose ------------------------------------------------------


def _activity_days(activity: DataFrame) -> DataFrame:
    return activity.select("user_id", F.to_date("user_activity_date").alias("d")).distinct()


def _calendar(days: DataFrame, column: str = "d") -> DataFrame:
    """Every date from the first to the last; bounded by the span of the data."""
    span = days.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    return span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("activity_date")
    )


def active_user_trends(activity: DataFrame) -> DataFrame:
    """DAU, WAU and MAU for every date of the span, exact.

    A user counts on date ``t`` for a window of ``L`` days when some active date falls
    in ``[t - L + 1, t]``.  Each active date ``d`` opens coverage at ``d`` and closes it at
    ``min(d + L, next active date)``, so the user's coverage intervals are disjoint; the
    open and close markers are summed per date and accumulated along the calendar.  The
    work is linear in user-days instead of ``L`` times larger.
    """
    days = _activity_days(activity)
    nxt = F.col("_next")

    def close(length: int) -> Column:
        end = F.date_add("d", length)
        return F.when(nxt.isNull(), end).otherwise(F.least(end, nxt))

    marker = "struct<activity_date:date,_dau:int,_w:int,_m:int>"
    markers = (
        days.withColumn("_next", F.lead("d").over(Window.partitionBy("user_id").orderBy("d")))
        .select(
            F.inline(
                F.array(
                    F.struct(F.col("d"), F.lit(1), F.lit(1), F.lit(1)).cast(marker),
                    F.struct(close(7), F.lit(0), F.lit(-1), F.lit(0)).cast(marker),
                    F.struct(close(30), F.lit(0), F.lit(0), F.lit(-1)).cast(marker),
                )
            )
        )
        .groupBy("activity_date")
        .agg(F.sum("_dau").alias("_dau"), F.sum("_w").alias("_w"), F.sum("_m").alias("_m"))
    )
    running = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    active_dates = markers.where(F.col("_dau") > 0).select(F.col("activity_date").alias("d"))
    return (
        _calendar(active_dates)
        .join(markers, "activity_date", "left")
        .select(
            "activity_date",
            F.coalesce("_dau", F.lit(0)).cast("bigint").alias("dau"),
            F.sum(F.coalesce("_w", F.lit(0))).over(running).cast("bigint").alias("wau"),
            F.sum(F.coalesce("_m", F.lit(0))).over(running).cast("bigint").alias("mau"),
        )
    )


def approx_active_user_trends(activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """DAU, WAU and MAU from HyperLogLog sketches, one per date.

    Sketches are built map-side without a distinct shuffle; each date's sketch is then
    replicated to the 30 dates whose windows contain it and unioned there.  With
    ``lg_config_k=14`` the relative standard error is about 0.8%.
    """
    sketches = activity.groupBy(F.to_date("user_activity_date").alias("d")).agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("_sk")
    )
    spread = sketches.select(
        "d", "_sk", F.explode(F.sequence(F.lit(0), F.lit(29))).alias("_off")
    ).withColumn("activity_date", F.date_add("d", F.col("_off")))

    def estimate(max_offset: int) -> Column:
        sk = F.hll_union_agg(F.when(F.col("_off") <= max_offset, F.col("_sk")))
        return F.coalesce(F.hll_sketch_estimate(sk), F.lit(0)).cast("double")

    windows = spread.groupBy("activity_date").agg(
        estimate(0).alias("dau"), estimate(6).alias("wau"), estimate(29).alias("mau")
    )
    return _calendar(sketches).join(windows, "activity_date", "left").select(
        "activity_date",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("dau", "wau", "mau")],
    )


FUNNEL_STEPS = (
    (1, "signup", "completed_signup"),
    (2, "onboarding", "completed_onboarding"),
    (3, "feature", None),
    (4, "upgrade", "upgraded"),
)


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Users who did each step and all earlier ones, and the loss from the step before."""
    held = F.lit(True)
    counts = []
    for order, step, flag in FUNNEL_STEPS:
        cond = (F.col("used_feature_a") | F.col("used_feature_b")) if flag is None else F.col(flag)
        held = held & F.coalesce(cond, F.lit(False))
        counts.append(F.count_if(held).alias(f"s{order}"))
    totals = funnel.agg(*counts)
    stack = ", ".join(f"{o}, '{s}', s{o}" for o, s, _ in FUNNEL_STEPS)
    long = totals.selectExpr(f"stack({len(FUNNEL_STEPS)}, {stack}) AS (step_order, step, users)")
    prev = F.lag("users").over(Window.orderBy("step_order"))
    return long.select(
        F.col("step_order").cast("int").alias("step_order"),
        "step",
        F.col("users").cast("bigint").alias("users"),
        (prev - F.col("users")).cast("bigint").alias("dropped"),
        _pct(prev - F.col("users"), prev).alias("dropped_pct"),
    )


def mrr_waterfall(movements: DataFrame) -> DataFrame:
    """Five signed steps per month from prior MRR to the month's total, with a balance."""
    prior, new = F.col("prior_month_mrr"), F.col("new_mrr")
    exp, con, churn = F.col("expansion_mrr"), F.col("contraction_mrr"), F.col("churned_mrr")
    steps = [
        (1, "prior", prior, prior),
        (2, "new", new, prior + new),
        (3, "expansion", exp, prior + new + exp),
        (4, "contraction", -con, prior + new + exp - con),
        (5, "churn", -churn, prior + new + exp - con - churn),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(o).cast("int").alias("step_order"),
                F.lit(m).alias("movement"),
                a.cast(MONEY).alias("amount"),
                b.cast(MONEY).alias("running_balance"),
            )
            for o, m, a, b in steps
        ]
    )
    return movements.select("month_date", F.inline(rows))


def feature_adoption_rates(adoption: DataFrame, dim: DataFrame) -> DataFrame:
    total = dim.agg(F.count(F.lit(1))).scalar()
    return adoption.groupBy("feature").agg(F.countDistinct("user_id").alias("adopters")).select(
        "feature",
        "adopters",
        total.cast("bigint").alias("total_users"),
        _pct(F.col("adopters"), total).alias("adoption_pct"),
    )


def metric_histogram(df: DataFrame, column: str = "engagement_score", width: float = 10) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy((F.floor(F.col(column) / width) * width).cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


MILESTONE_DAYS = (
    ("onboarding", "days_to_onboarding"),
    ("feature_a", "days_to_feature_a"),
    ("feature_b", "days_to_feature_b"),
    ("upgrade", "days_to_upgrade"),
)


def _milestone_values(funnel: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{m}', `{c}`" for m, c in MILESTONE_DAYS)
    return funnel.selectExpr(f"stack({len(MILESTONE_DAYS)}, {stack}) AS (milestone, days)")


def milestone_quantiles(funnel: DataFrame) -> DataFrame:
    """Exact minimum, quartiles and maximum of days to each milestone.

    Spark's exact percentile keeps one count per distinct value, and day lags take few
    distinct values, so no group ever holds its rows in memory.
    """
    q = F.percentile("days", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        _milestone_values(funnel)
        .groupBy("milestone")
        .agg(
            F.count("days").alias("users"),
            F.min("days").cast("double").alias("min_days"),
            q.alias("_q"),
            F.max("days").cast("double").alias("max_days"),
        )
        .select(
            "milestone",
            "users",
            "min_days",
            F.col("_q")[0].alias("p25_days"),
            F.col("_q")[1].alias("median_days"),
            F.col("_q")[2].alias("p75_days"),
            "max_days",
        )
    )


def approx_milestone_quantiles(funnel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles within ``1 / accuracy`` rank error; users, minimum and maximum exact."""
    q = F.percentile_approx("days", [0.25, 0.5, 0.75], accuracy)
    return (
        _milestone_values(funnel)
        .groupBy("milestone")
        .agg(
            F.count("days").alias("users"),
            F.min("days").cast("double").alias("min_days"),
            q.alias("_q"),
            F.max("days").cast("double").alias("max_days"),
        )
        .select(
            "milestone",
            "users",
            "min_days",
            F.col("_q")[0].cast("double").alias("p25_days"),
            F.col("_q")[1].cast("double").alias("median_days"),
            F.col("_q")[2].cast("double").alias("p75_days"),
            "max_days",
        )
    )


def daily_retention(activity: DataFrame) -> DataFrame:
    return activity.groupBy("days_since_signup").agg(F.countDistinct("user_id").alias("active_users"))


def user_segments(users: DataFrame, subs: DataFrame) -> DataFrame:
    """'paid' for users with any non-free subscription record, else 'free'."""
    payers = paid_subscriptions(subs).select("user_id").distinct().withColumn("_paid", F.lit(True))
    return users.select("user_id").join(payers, "user_id", "left").select(
        "user_id", F.when(F.col("_paid"), F.lit("paid")).otherwise(F.lit("free")).alias("segment")
    )


def retention_by_segment(activity: DataFrame, users: DataFrame, subs: DataFrame) -> DataFrame:
    segments = user_segments(users, subs)
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_users"))
    # One row per user and week before the join, so a heavy user is at most one row a week.
    active = (
        activity.where(F.col("weeks_since_cohort") >= 0)
        .select("user_id", "weeks_since_cohort")
        .distinct()
        .join(segments, "user_id")
        .groupBy("segment", "weeks_since_cohort")
        .agg(F.countDistinct("user_id").alias("active_users"))
    )
    return active.join(sizes, "segment").select(
        "segment",
        "weeks_since_cohort",
        "segment_users",
        "active_users",
        _pct(F.col("active_users"), F.col("segment_users")).alias("retention_pct"),
    )


def sample_size_progress(results: DataFrame, z_alpha: float = Z_95, z_power: float = Z_POWER_80) -> DataFrame:
    """Users needed per arm for the observed difference at the given power, and progress."""
    pa, pb = F.col("a_conversion_rate"), F.col("b_conversion_rate")
    d = pb - pa
    variance = pa * (F.lit(1.0) - pa) + pb * (F.lit(1.0) - pb)
    required = F.when(d != 0, F.ceil(F.lit((z_alpha + z_power) ** 2) * variance / (d * d))).cast("bigint")
    smaller = F.least("a_total_users", "b_total_users")
    return results.select(
        "conversion_event",
        "a_total_users",
        "b_total_users",
        required.alias("required_per_arm"),
        _pct(smaller, required).alias("progress_pct"),
    )


def row_count_drift(
    current: Mapping[str, DataFrame], previous_rows: DataFrame, max_drop_pct: float = 10
) -> DataFrame:
    """Flag tables whose row count fell by more than ``max_drop_pct`` percent.

    ``current`` maps table names to their new contents; ``previous_rows`` holds
    ``table_name`` and ``previous_rows``.  Counts are taken by Spark, never by listing.
    """
    counts = None
    for name, df in current.items():
        one = df.agg(F.count(F.lit(1)).alias("current_rows")).select(
            F.lit(name).alias("table_name"), "current_rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    prev = previous_rows.select("table_name", F.col("previous_rows").cast("bigint"))
    drop = F.when(
        F.col("previous_rows") != 0,
        (F.col("previous_rows") - F.col("current_rows")).cast("double") * 100 / F.col("previous_rows"),
    )
    return counts.join(prev, "table_name", "left").select(
        "table_name",
        F.coalesce("previous_rows", F.lit(0)).cast("bigint").alias("previous_rows"),
        "current_rows",
        drop.alias("drop_pct"),
        F.coalesce(drop > max_drop_pct, F.lit(False)).alias("flagged"),
    )


def top_events(events: DataFrame) -> DataFrame:
    """Event names by the number of users who ever fired them; equal counts share a rank."""
    per_user = events.groupBy("event_name", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_user.groupBy("event_name").agg(
        F.count("user_id").alias("unique_users"), F.sum("_n").alias("total_events")
    )
    rank = F.rank().over(Window.orderBy(F.desc("unique_users"))).cast("bigint")
    return totals.select("event_name", rank.alias("user_rank"), "unique_users", "total_events")


def signup_trends(users: DataFrame) -> DataFrame:
    """Signups per week (from Monday) and channel, with the week's total on each row."""
    weekly = users.groupBy(
        week_start("signed_up_at").alias("signup_week"), "acquisition_channel"
    ).agg(F.count(F.lit(1)).alias("signups"))
    return weekly.withColumn("week_signups", F.sum("signups").over(Window.partitionBy("signup_week")))


def milestone_histogram(funnel: DataFrame) -> DataFrame:
    """Users per number of days from signup to onboarding (activation) and to upgrade (conversion)."""
    lags = F.create_map(
        F.lit("activation"), F.col("days_to_onboarding"), F.lit("conversion"), F.col("days_to_upgrade")
    )
    return (
        funnel.select(F.explode(lags).alias("milestone", "days"))
        .where(F.col("days").isNotNull())
        .groupBy("milestone", F.col("days").cast("bigint").alias("days"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def ltv_by_cohort(ltv: DataFrame) -> DataFrame:
    """Lifetime value per signup month and channel."""
    return ltv.groupBy("cohort_month", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("ltv").cast("double")).alias("avg_ltv"),
        F.coalesce(F.sum("ltv"), F.lit(0)).cast(MONEY).alias("total_ltv"),
    )


def cohort_revenue_curve(users: DataFrame, mrr: DataFrame) -> DataFrame:
    """Revenue of each signup month's users by months since, up to the last month with revenue data.

    Revenue from before the signup month counts in month 0; months without revenue have 0.
    """
    cohort = month_start("signed_up_at").alias("cohort_month")
    sizes = users.groupBy(cohort).agg(F.count(F.lit(1)).alias("cohort_users"))
    last = mrr.agg(F.max("month_date")).scalar()
    months = F.sequence(F.lit(0).cast("bigint"), month_lag("cohort_month", last))
    grid = sizes.where(F.col("cohort_month") <= last).withColumn("months_since_signup", F.explode(months))
    since = F.greatest(month_lag("cohort_month", "month_date"), F.lit(0).cast("bigint"))
    monthly = (
        mrr.select("user_id", "month_date", "mrr")
        .join(users.select("user_id", cohort), "user_id")
        .groupBy("cohort_month", since.alias("months_since_signup"))
        .agg(F.sum("mrr").alias("_mrr"))
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_signup")
    return (
        grid.join(monthly, ["cohort_month", "months_since_signup"], "left")
        .withColumn("mrr", F.coalesce("_mrr", F.lit(0)).cast(MONEY))
        .withColumn("cumulative_revenue", F.sum("mrr").over(so_far).cast(MONEY))
        .select(
            "cohort_month",
            "months_since_signup",
            "cohort_users",
            "mrr",
            "cumulative_revenue",
            (F.col("cumulative_revenue").cast("double") / F.col("cohort_users")).alias("revenue_per_user"),
        )
    )


def device_mix(events: DataFrame) -> DataFrame:
    """Events and users per month and device type, the account with the most events apart."""
    per_user = events.groupBy(month_start("event_at").alias("event_month"), "device_type", "user_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = per_user.groupBy("user_id").agg(F.sum("_n").alias("_total"))
    largest = totals.orderBy(F.desc("_total"), "user_id").limit(1).select("user_id").scalar()
    return per_user.groupBy("event_month", "device_type", (F.col("user_id") == largest).alias("is_integration")).agg(
        F.sum("_n").alias("events"), F.count("user_id").alias("active_users")
    )


#: Percentage that each metric should reach; churn should stay below its own.
BENCHMARKS = {"mrr_growth_rate": 10, "churn_rate": 5, "week_1_retention": 40, "week_4_retention": 20, "activation_rate": 70}


def key_metrics_review(movements: DataFrame, cohorts: DataFrame, funnel: DataFrame) -> DataFrame:
    """Growth, churn, early retention, activation and conversion per period, beside the value before and the benchmark."""
    monthly = funnel.groupBy("cohort_month").agg(
        _pct(F.count_if("completed_onboarding"), F.count("*")).alias("activation_rate"),
        _pct(F.count_if("upgraded"), F.count("*")).alias("conversion_rate"),
    )
    renamed = cohorts.withColumnsRenamed({"week_1_pct": "week_1_retention", "week_4_pct": "week_4_retention"})
    parts = [
        (movements, "month_date", ["mrr_growth_rate", "churn_rate"]),
        (renamed, "cohort_week", ["week_1_retention", "week_4_retention"]),
        (monthly, "cohort_month", ["activation_rate", "conversion_rate"]),
    ]
    rows = None
    for source, period, names in parts:
        values = source.select(F.col(period).alias("period"), *[F.col(n).cast("double").alias(n) for n in names])
        part = values.unpivot("period", names, "metric", "value").where("value is not null")
        rows = part if rows is None else rows.unionByName(part)
    limit = F.create_map(*[F.lit(x) for pair in BENCHMARKS.items() for x in pair])[F.col("metric")]
    return rows.select(
        "metric",
        "period",
        "value",
        F.lag("value").over(Window.partitionBy("metric").orderBy("period")).alias("previous_value"),
        F.when(F.col("metric") == "churn_rate", F.col("value") < limit).otherwise(F.col("value") >= limit).alias("meets_benchmark"),
    )
