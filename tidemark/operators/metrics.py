"""Named measures over the marts, grouped by any list of columns or expressions.

Callers filter the input themselves.  ``by`` may hold column names or Columns, such as
the calendar frames and tiers defined here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import labels
from tidemark.functions.dates import month_start, quarter_start, week_start

MONEY = "decimal(38,2)"

# Event names with a per-name count measure: measure name and event name.
EVENT_COUNTS = (
    ("signups", "signup"),
    ("onboarding_completions", "onboarding_completed"),
    ("feature_a_uses", "feature_a_used"),
    ("feature_b_uses", "feature_b_used"),
    ("upgrades", "upgrade"),
    ("cancellations", "cancel"),
)

# Known event names, each with an ``is_<name>`` flag.
EVENT_NAMES = ("signup", "onboarding_completed", "feature_a_used", "feature_b_used", "upgrade", "cancel")


def _ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def user_metrics(dim: DataFrame, by: Sequence = ("acquisition_channel",)) -> DataFrame:
    stage = F.col("user_lifecycle_stage")
    return dim.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(stage == "active").alias("count_active"),
        F.count_if(stage == "churned").alias("count_churned"),
        F.count_if(stage == "never_subscribed").alias("count_never_subscribed"),
        F.sum("current_monthly_revenue_usd").cast(MONEY).alias("total_mrr"),
        F.avg(F.col("current_monthly_revenue_usd").cast("double")).alias("average_mrr_per_user"),
        F.sum("lifetime_revenue_usd").cast(MONEY).alias("total_lifetime_revenue"),
        F.avg(F.col("lifetime_revenue_usd").cast("double")).alias("avg_lifetime_revenue"),
        _ratio(F.count_if(stage == "active"), F.count(F.lit(1))).alias("conversion_rate"),
    )


def _per_user_and_name(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Events summed per user, name and group, combined map-side, so the events are never expanded."""
    return events.groupBy(*by, "user_id", "event_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("days_since_signup").alias("_days"),
        F.count("days_since_signup").alias("_timed"),
    )


def _event_measures(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    name = F.col("event_name")
    return sums.groupBy(*by).agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("event_name").alias("unique_event_types"),
        *[F.sum(F.when(name == n, F.col("_n")).otherwise(0)).cast("bigint").alias(m) for m, n in EVENT_COUNTS],
        F.try_divide(F.sum("_days").cast("double"), F.sum("_timed")).alias("avg_days_since_signup"),
    )


def event_metrics(events: DataFrame, by: Sequence[str] = ("event_month",)) -> DataFrame:
    """Event measures per group of column names (``event_month`` by default; add other
    derived columns, such as the frames of :func:`time_frames`, before calling).

    ``events`` holds each event once with its ``days_since_signup``.
    """
    if "event_month" in by and "event_month" not in events.columns:
        events = events.withColumn("event_month", month_start("event_at"))
    return _event_measures(_per_user_and_name(events, by), by)


def event_metrics_by_user(events: DataFrame, dim: DataFrame, by: Sequence[str] = ("acquisition_channel",)) -> DataFrame:
    """Event measures grouped by attributes of the firing user; orphan events stay in the
    NULL group.  A user's events are summed before they meet the user's row."""
    return _event_measures(_per_user_and_name(events).join(dim.select("user_id", *by), "user_id", "left"), by)


def user_event_metrics(dim: DataFrame, events: DataFrame, by: Sequence[str] = ("acquisition_channel",)) -> DataFrame:
    """User and event measures side by side without fan-out.

    Each side is aggregated at its own grain and the two are joined on the group keys
    with NULL-safe equality, so a user's sums count once however many events they have.
    """
    by = list(by)
    users = dim.groupBy(*by).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(F.col("user_lifecycle_stage") == "active").alias("count_active"),
        F.sum("current_monthly_revenue_usd").cast(MONEY).alias("total_mrr"),
        F.sum("lifetime_revenue_usd").cast(MONEY).alias("total_lifetime_revenue"),
    )
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_if(F.col("event_name") == "upgrade").alias("upgrades")
    )
    events = (
        per_user.join(dim.select("user_id", *by), "user_id")
        .groupBy(*by)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count(F.lit(1)).alias("unique_users"),
            F.sum("upgrades").alias("upgrades"),
        )
    )
    e = events.select(*[F.col(c).alias(f"_e_{c}") for c in by], "event_count", "unique_users", "upgrades")
    cond = None
    for c in by:
        term = users[c].eqNullSafe(e[f"_e_{c}"])
        cond = term if cond is None else cond & term
    out = users.join(e, cond, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *by,
        "user_count",
        "count_active",
        "total_mrr",
        "total_lifetime_revenue",
        F.coalesce("event_count", zero).alias("event_count"),
        F.coalesce("unique_users", zero).alias("unique_users"),
        F.coalesce("upgrades", zero).alias("upgrades"),
    )


def mrr_metrics(movements: DataFrame, by: Sequence | None = None) -> DataFrame:
    """``latest_mrr`` is the largest monthly total in the group; ``closing_mrr`` the last."""
    by = list(by) if by is not None else [F.year("month_date").alias("year")]
    return movements.groupBy(*by).agg(
        F.sum("new_customers").cast("bigint").alias("total_new_customers"),
        F.sum("churned_customers").cast("bigint").alias("total_churned_customers"),
        F.sum("new_mrr").cast(MONEY).alias("sum_new_mrr"),
        F.sum("churned_mrr").cast(MONEY).alias("sum_churned_mrr"),
        F.sum("expansion_mrr").cast(MONEY).alias("sum_expansion_mrr"),
        F.sum("contraction_mrr").cast(MONEY).alias("sum_contraction_mrr"),
        F.avg("mrr_growth_rate").alias("avg_mrr_growth_rate"),
        F.avg("churn_rate").alias("avg_churn_rate"),
        F.max("total_mrr").cast(MONEY).alias("latest_mrr"),
    )


def closing_mrr(movements: DataFrame, by: Sequence | None = None) -> DataFrame:
    """Total MRR of the last month in each group (per calendar year by default)."""
    by = list(by) if by is not None else [F.year("month_date").alias("year")]
    return movements.groupBy(*by).agg(
        F.max("month_date").alias("closing_month"),
        F.max_by("total_mrr", "month_date").cast(MONEY).alias("closing_mrr"),
    )


def mrr_by_plan(mrr: DataFrame) -> DataFrame:
    """Monthly recurring revenue split by plan: records, paying users and MRR."""
    return mrr.groupBy("month_date", "plan").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.countDistinct("user_id").alias("users"),
        F.sum(F.coalesce("mrr", F.lit(0))).cast(MONEY).alias("mrr"),
    )


def ltv_metrics(ltv: DataFrame, by: Sequence = ("country",)) -> DataFrame:
    return ltv.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("ltv").cast(MONEY).alias("total_ltv"),
        F.avg(F.col("ltv").cast("double")).alias("avg_ltv"),
        F.avg("arpu").alias("avg_arpu"),
        F.avg("lifetime_months").cast("double").alias("avg_lifetime_months"),
    )


def cohort_metrics(cohorts: DataFrame, by: Sequence | None = None) -> DataFrame:
    by = list(by) if by is not None else [F.trunc("cohort_week", "month").alias("cohort_month")]
    return cohorts.groupBy(*by).agg(
        F.sum("cohort_size").cast("bigint").alias("total_cohort_users"),
        *[F.avg(f"week_{n}_pct").alias(f"avg_week_{n}_retention") for n in (1, 4, 8, 12)],
    )


def curve_metrics(curves: DataFrame, by: Sequence = ("weeks_since_cohort",)) -> DataFrame:
    return curves.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cohorts"), F.avg("retention_pct").alias("avg_retention")
    )


def experiment_metrics(results: DataFrame, by: Sequence = ("winner",)) -> DataFrame:
    return results.groupBy(*by).agg(
        F.count_if(F.col("is_statistically_significant")).alias("count_significant_results"),
        F.avg("relative_lift_pct").alias("avg_lift"),
    )


def segment_experiment_metrics(
    by_channel: DataFrame, by: Sequence = ("acquisition_channel", "is_statistically_significant")
) -> DataFrame:
    return by_channel.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def adoption_metrics(adoption: DataFrame, by: Sequence = ("feature", "engagement_level")) -> DataFrame:
    return adoption.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("days_to_first_use").alias("avg_days_to_first_use"),
        F.avg("total_uses").alias("avg_total_uses"),
    )


def funnel_metrics(funnel: DataFrame, by: Sequence = ("acquisition_channel",)) -> DataFrame:
    """``conversion_rate`` counts upgrade events, not current plans."""
    n = F.count(F.lit(1))
    return funnel.groupBy(*by).agg(
        n.alias("count"),
        _ratio(F.count_if(F.col("completed_onboarding")), n).alias("onboarding_completion_rate"),
        _ratio(F.count_if(F.col("upgraded")), n).alias("conversion_rate"),
        F.avg("days_to_upgrade").alias("avg_days_to_upgrade"),
    )


def engagement_metrics(engagement: DataFrame, by: Sequence = ("activity_status",)) -> DataFrame:
    return engagement.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"), F.avg("engagement_score").alias("avg_engagement_score")
    )


def time_frames(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Add raw, time, date, week, month, quarter, year, hour-of-day and day-of-week
    frames of a timestamp column; NULL gives NULL in every frame."""
    c = F.col(column)
    return df.withColumns(
        {
            f"{prefix}_raw": c,
            f"{prefix}_time": c,
            f"{prefix}_date": F.to_date(c),
            f"{prefix}_week": week_start(c),
            f"{prefix}_month": month_start(c),
            f"{prefix}_quarter": quarter_start(c),
            f"{prefix}_year": F.year(c),
            f"{prefix}_hour_of_day": F.hour(c),
            f"{prefix}_day_of_week": F.date_format(c, "EEEE"),
        }
    )


def numeric_tiers(df: DataFrame, tiers: dict[str, Sequence[int]]) -> DataFrame:
    """Add a ``<column>_tier`` band for each column and its edges."""
    return df.withColumns({f"{c}_tier": labels.numeric_tier(F.col(c), edges) for c, edges in tiers.items()})


def event_flags(events: DataFrame, names: Sequence[str] = EVENT_NAMES) -> DataFrame:
    """Add one ``is_<name>`` boolean per known event name (names already normalised)."""
    return events.withColumns({f"is_{n}": F.coalesce(F.col("event_name") == n, F.lit(False)) for n in names})


def drill_down(df: DataFrame, cell: dict, fields: Sequence) -> DataFrame:
    """The detail rows behind one aggregate cell; a NULL cell value matches NULL."""
    cond = F.lit(True)
    for column, value in cell.items():
        cond = cond & F.col(column).eqNullSafe(F.lit(value))
    return df.where(cond).select(*fields)
