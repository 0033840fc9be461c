"""Recurring revenue: monthly snapshot, per-user movements, the movement report and LTV.

Plan notes
- The month spine and the month list are bounded by the number of calendar months the
  data spans (a few hundred at most), so they are broadcast and their single-partition
  window is cheap.  Everything that grows with users or subscriptions stays distributed.
- ``fct_mrr_by_month`` explodes each subscription over its own months instead of joining
  subscriptions to a month grid.
- ``rpt_mrr_movements`` never materialises the user-by-month grid: each user-month's MRR
  is emitted as "this month" at its index and as "last month" at the next index, and the
  two are summed per user and index.  Cost follows paying months, not users x months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import as_of_date, day_lag, month_lag, month_start
from tidemark.operators.staging import paid_subscriptions

DEFAULT_AS_OF = "2026-01-01"
MONEY = "decimal(38,2)"


def month_spine(subs: DataFrame) -> DataFrame:
    """Distinct first days of months in which any subscription starts or ends."""
    starts = subs.select(month_start("subscription_started_at").alias("month_date"))
    ends = subs.where(F.col("subscription_ended_at").isNotNull()).select(
        month_start("subscription_ended_at").alias("month_date")
    )
    return starts.union(ends).distinct()


def fct_mrr_by_month(subs: DataFrame, dense_months: bool = False) -> DataFrame:
    """One row per non-free subscription and month in ``[start month, end month)``.

    Months come from the spine of months seen in the data; open subscriptions run to the
    last spine month.  With ``dense_months=True`` months missing from the spine are kept.
    A record starting and ending in one month, or ending before it starts, has no rows.
    """
    spine = month_spine(subs)
    last_month = spine.agg(F.max("month_date")).scalar()
    start_month = month_start("subscription_started_at")
    upper = F.when(F.col("subscription_ended_at").isNull(), last_month).otherwise(
        F.add_months(month_start("subscription_ended_at"), -1)
    )
    candidates = (
        paid_subscriptions(subs)
        .select(
            "user_id",
            "subscription_id",
            "plan",
            F.col("monthly_revenue_usd").alias("mrr"),
            F.col("subscription_ended_at").isNull().alias("is_active_subscription"),
            start_month.alias("_start_month"),
            upper.alias("_upper"),
        )
        .where(F.col("_start_month") <= F.col("_upper"))
    )
    inside = lambda month: (month >= F.col("_start_month")) & (month <= F.col("_upper"))
    if dense_months:
        covered = F.sequence("_start_month", "_upper", F.expr("INTERVAL 1 MONTH"))
    else:
        candidates = candidates.withColumn("_spine", spine.agg(F.collect_set("month_date")).scalar())
        covered = F.filter("_spine", inside)
    months = candidates.withColumn("month_date", F.explode(covered))
    return months.select(
        "month_date",
        "user_id",
        "subscription_id",
        "plan",
        "mrr",
        month_lag("_start_month", "month_date").alias("subscription_age_months"),
        (F.col("month_date") == F.col("_start_month")).alias("is_first_month"),
        "is_active_subscription",
    )


def snapshot_months(mrr: DataFrame) -> DataFrame:
    """Months present in the snapshot with the previous and next present month.

    Bounded by the number of calendar months the data spans, so the single-partition
    window is cheap and the result is broadcast.
    """
    order = Window.orderBy("month_date")
    return (
        mrr.select("month_date")
        .distinct()
        .select(
            "month_date",
            F.lag("month_date").over(order).alias("prev_month_date"),
            F.lead("month_date").over(order).alias("next_month_date"),
        )
    )


def _user_month_mrr(mrr: DataFrame) -> DataFrame:
    return mrr.groupBy("user_id", "month_date").agg(
        F.sum(F.coalesce("mrr", F.lit(0))).cast(MONEY).alias("mrr")
    )


def _this_and_last(user_months: DataFrame, months: DataFrame) -> DataFrame:
    """Each user-month's MRR as "this month" there and as "last month" at the next month."""
    zero = F.lit(0).cast(MONEY)
    this = user_months.select("user_id", "month_date", F.col("mrr").alias("_this"), zero.alias("_last"))
    last = (
        user_months.join(F.broadcast(months.select("month_date", "next_month_date")), "month_date")
        .where(F.col("next_month_date").isNotNull())
        .select(
            "user_id", F.col("next_month_date").alias("month_date"), zero.alias("_this"), F.col("mrr").alias("_last")
        )
    )
    return this.unionByName(last)


def movement_type(this: Column, last: Column) -> Column:
    return (
        F.when((last == 0) & (this > 0), F.lit("new"))
        .when((last > 0) & (this == 0), F.lit("churn"))
        .when((last > 0) & (this > last), F.lit("expansion"))
        .when((this > 0) & (this < last), F.lit("contraction"))
        .when((this == last) & (last > 0), F.lit("retained"))
        .otherwise(F.lit("inactive"))
    )


def _summed(parts: DataFrame, months: DataFrame, strict_reactivation: bool) -> DataFrame:
    summed = (
        parts.groupBy("user_id", "month_date")
        .agg(
            F.sum("_this").cast(MONEY).alias("mrr_this_month"),
            F.sum("_last").cast(MONEY).alias("mrr_last_month"),
        )
        .join(F.broadcast(months.select("month_date", "prev_month_date")), "month_date")
        .where(F.col("prev_month_date").isNotNull())
    )
    if strict_reactivation:
        # Revenue in any earlier month shows on an earlier row, as this or last month's.
        w = Window.partitionBy("user_id").orderBy("month_date").rowsBetween(Window.unboundedPreceding, -1)
        paid = (F.col("mrr_this_month") > 0) | (F.col("mrr_last_month") > 0)
        summed = summed.withColumn("_paid_before", F.coalesce(F.max(paid).over(w), F.lit(False)))
    return summed


def _classify(summed: DataFrame, strict_reactivation: bool) -> DataFrame:
    this, last = F.col("mrr_this_month"), F.col("mrr_last_month")
    reactivation = (
        (last == 0)
        & (this > 0)
        & (F.col("prev_month_date") == F.add_months(F.col("month_date"), -1))
    )
    if strict_reactivation:
        reactivation = reactivation & F.col("_paid_before")
    return summed.select(
        "month_date",
        "user_id",
        "mrr_this_month",
        "mrr_last_month",
        (this - last).cast(MONEY).alias("mrr_change"),
        movement_type(this, last).alias("movement_type"),
        F.coalesce(reactivation, F.lit(False)).alias("is_reactivation"),
    )


def mrr_user_movements(mrr: DataFrame, strict_reactivation: bool = False) -> DataFrame:
    """Per user and month of the grid (all users x all snapshot months but the first).

    ``mrr_last_month`` is the user's MRR at the previous grid month.  ``is_reactivation``
    marks a start from zero when the previous grid month is the previous calendar month,
    so a first payment can count; ``strict_reactivation=True`` also requires earlier MRR.
    The grid is the documented output of this operator and grows as users x months; the
    movement report below does not need it.  Each user's paying months are gathered into one
    map, never longer than the list of months, and the grid cells are read from it one after
    the other, so no cell is shuffled, sorted or held in memory.
    """
    months = snapshot_months(mrr).where(F.col("prev_month_date").isNotNull())
    month_list = months.agg(F.collect_list(F.struct("month_date", "prev_month_date"))).scalar()
    entry = F.when(F.col("month_date").isNotNull(), F.struct("month_date", "mrr"))
    mrr_in = lambda month: F.coalesce(F.try_element_at("_paid", F.col(month)), F.lit(0)).cast(MONEY)
    grid = (
        _user_month_mrr(mrr)
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("_paid"),
            F.min(F.when(F.col("mrr") > 0, F.col("month_date"))).alias("_first_paid"),
        )
        .withColumn("_months", month_list)
        .select("user_id", "_paid", "_first_paid", F.inline("_months"))
        .withColumn("mrr_this_month", mrr_in("month_date"))
        .withColumn("mrr_last_month", mrr_in("prev_month_date"))
        .withColumn("_paid_before", F.coalesce(F.col("_first_paid") < F.col("month_date"), F.lit(False)))
    )
    return _classify(grid, strict_reactivation)


def active_mrr_movements(mrr: DataFrame, strict_reactivation: bool = False) -> DataFrame:
    """The non-``inactive`` rows of :func:`mrr_user_movements`, without building the grid."""
    months = snapshot_months(mrr)
    parts = _this_and_last(_user_month_mrr(mrr), months)
    return _classify(_summed(parts, months, strict_reactivation), strict_reactivation).where(
        F.col("movement_type") != "inactive"
    )


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast(MONEY)


def rpt_mrr_movements(mrr: DataFrame, strict_reactivation: bool = False) -> DataFrame:
    """Monthly MRR movements: customers and revenue by movement type, totals and rates.

    Losses are positive amounts; ``net = new + expansion - contraction - churned`` and
    ``total_mrr = prior_month_mrr + net_mrr_change``.  Rates are percentages of prior MRR,
    NULL when it is 0.  Months with no movement (the first, or no payer in either month)
    have no row.
    """
    moves = active_mrr_movements(mrr, strict_reactivation)
    t = F.col("movement_type")
    this, last, change = F.col("mrr_this_month"), F.col("mrr_last_month"), F.col("mrr_change")
    monthly = moves.groupBy("month_date").agg(
        F.count_if(t == "new").alias("new_customers"),
        F.count_if(t == "expansion").alias("expansion_customers"),
        F.count_if(t == "contraction").alias("contraction_customers"),
        F.count_if(t == "churn").alias("churned_customers"),
        F.count_if(t == "retained").alias("retained_customers"),
        F.count_if(F.col("is_reactivation")).alias("reactivated_customers"),
        _sum_if(t == "new", this).alias("new_mrr"),
        _sum_if(t == "expansion", change).alias("expansion_mrr"),
        _sum_if(t == "contraction", F.abs(change)).alias("contraction_mrr"),
        _sum_if(t == "churn", last).alias("churned_mrr"),
        _sum_if(t == "retained", this).alias("retained_mrr"),
        _sum_if(this > 0, this).alias("total_mrr"),
        _sum_if(last > 0, last).alias("prior_month_mrr"),
    )
    net = (
        F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    ).cast(MONEY)
    prior = F.col("prior_month_mrr").cast("double")
    return monthly.select(
        "month_date",
        "new_customers",
        "expansion_customers",
        "contraction_customers",
        "churned_customers",
        "retained_customers",
        "reactivated_customers",
        (
            F.col("new_customers")
            + F.col("expansion_customers")
            + F.col("contraction_customers")
            + F.col("churned_customers")
            + F.col("retained_customers")
        ).alias("total_customers"),
        "new_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "churned_mrr",
        "retained_mrr",
        "total_mrr",
        "prior_month_mrr",
        net.alias("net_mrr_change"),
        F.when(prior > 0, net.cast("double") / prior * 100).alias("mrr_growth_rate"),
        F.when(prior > 0, F.col("churned_mrr").cast("double") / prior * 100).alias("churn_rate"),
    )


def rpt_customer_ltv(
    users: DataFrame, subs: DataFrame, as_of=DEFAULT_AS_OF, mrr: DataFrame | None = None
) -> DataFrame:
    """Lifetime value per user with a non-free subscription.

    ``ltv`` adds each record's monthly price once, whatever its duration.  Pass the
    monthly snapshot as ``mrr`` to accrue revenue per month instead.  Lifetime runs from
    the first start to ``as_of`` while any record is open, else to the latest end.
    """
    today = as_of_date(as_of)
    per_user = paid_subscriptions(subs).groupBy("user_id").agg(
        F.min("subscription_started_at").alias("first_subscription_date"),
        F.max("subscription_ended_at").alias("last_subscription_end_date"),
        F.count(F.lit(1)).alias("total_subscriptions"),
        F.sum("monthly_revenue_usd").cast(MONEY).alias("total_revenue"),
        F.avg(F.col("monthly_revenue_usd").cast("double")).alias("avg_monthly_revenue"),
        F.bool_or(F.col("subscription_ended_at").isNull()).alias("is_currently_active"),
        F.bool_or(F.col("subscription_ended_at").isNotNull()).alias("has_churned"),
    )
    if mrr is not None:
        accrued = mrr.groupBy("user_id").agg(F.sum("mrr").cast(MONEY).alias("_accrued"))
        per_user = per_user.join(accrued, "user_id", "left").withColumn(
            "total_revenue", F.coalesce("_accrued", F.lit(0).cast(MONEY))
        )
    lifetime_end = F.when(F.col("is_currently_active"), today).otherwise(
        F.col("last_subscription_end_date")
    )
    lifetime = month_lag("first_subscription_date", lifetime_end)
    return (
        users.join(per_user, "user_id")
        .withColumn("lifetime_months", lifetime)
        .select(
            "user_id",
            "signed_up_at",
            month_start("signed_up_at").alias("cohort_month"),
            "acquisition_channel",
            "country",
            "first_subscription_date",
            "last_subscription_end_date",
            "lifetime_months",
            "total_subscriptions",
            "total_revenue",
            "avg_monthly_revenue",
            F.col("total_revenue").alias("ltv"),
            F.when(
                F.col("lifetime_months") > 0,
                F.col("total_revenue").cast("double") / F.col("lifetime_months"),
            )
            .otherwise(F.col("total_revenue").cast("double"))
            .alias("arpu"),
            "is_currently_active",
            "has_churned",
            day_lag("signed_up_at", "first_subscription_date").alias("days_to_first_subscription"),
        )
    )
