"""A/B test: assignments, conversions, per-arm rates and two-proportion results.

There is one implicit experiment; a user's arm is the variant on their earliest event
that carries both a variant and a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import day_lag, hour_lag
from tidemark.functions.stats import Z_95, arm_standard_error, two_proportion_columns
from tidemark.operators.moments import events_around

# Goal events whose first occurrence after assignment counts as a conversion.
GOALS = ("onboarding_completed", "feature_a_used", "feature_b_used", "upgrade", "cancel")


def first_assignments(events: DataFrame) -> DataFrame:
    """Per user with a variant: the variant and time of the earliest (time, variant) pair.

    ``min(struct(time, variant))`` is an ordinary aggregate, combined map-side before the
    shuffle, and breaks time ties by the smaller variant text.  Orphan ids are kept.
    """
    return (
        events.where(F.col("experiment_variant").isNotNull() & F.col("event_at").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("event_at", "experiment_variant")).alias("_first"))
        .select(
            "user_id",
            F.col("_first.experiment_variant").alias("experiment_variant"),
            F.col("_first.event_at").alias("assigned_at"),
        )
    )


def fct_experiments_assignments(events: DataFrame, dim: DataFrame) -> DataFrame:
    """One assignment per user with the user's attributes from the dimension."""
    first = first_assignments(events)
    attrs = dim.select("user_id", "signed_up_at", "acquisition_channel", "country", "user_lifecycle_stage")
    return first.join(attrs, "user_id", "left").select(
        "user_id",
        "experiment_variant",
        "assigned_at",
        "signed_up_at",
        "acquisition_channel",
        "country",
        "user_lifecycle_stage",
        (F.col("assigned_at") == F.col("signed_up_at")).alias("assigned_at_signup"),
    )


def fct_experiment_conversions(assignments: DataFrame, events: DataFrame, goals=GOALS) -> DataFrame:
    """First goal event at or after assignment per assigned user and goal.

    The assignment event itself can count.  The variant written on the goal event is
    ignored; the assignment's is copied.
    """
    assigned = assignments.select("user_id", "experiment_variant", "assigned_at")
    hits = events_around(events.where(F.col("event_name").isin(list(goals))), assigned, "assigned_at")
    return (
        hits.groupBy("user_id", "experiment_variant", "assigned_at", F.col("event_name").alias("conversion_event"))
        .agg(F.min("first_at").alias("converted_at"))
        .select(
            "user_id",
            "experiment_variant",
            "assigned_at",
            "conversion_event",
            "converted_at",
            day_lag("assigned_at", "converted_at").alias("days_to_conversion"),
            hour_lag("assigned_at", "converted_at").alias("hours_to_conversion"),
        )
    )


def _with_goals(arms: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per arm row and goal seen in ``conversions``; goals are few, so they fit one array."""
    goals = conversions.agg(F.collect_set("conversion_event")).scalar()
    return arms.withColumn("conversion_event", F.explode(goals))


def variant_conversion_rates(
    assignments: DataFrame, conversions: DataFrame, fill_empty_arms: bool = True
) -> DataFrame:
    """Per variant in assignments and goal seen in conversions: users, conversions, rate,
    mean and exact median days.  A goal without conversions in an arm still has a row.
    With ``fill_empty_arms=False`` such a row carries a NULL goal instead, as models
    that take the goal from the conversion side of the join produce.

    The median is exact: Spark keeps a count per distinct value, and day lags take few
    distinct values, so the aggregate stays small whatever the row count.
    """
    totals = assignments.groupBy("experiment_variant").agg(F.count(F.lit(1)).alias("total_users"))
    grid = _with_goals(totals, conversions)
    stats = conversions.groupBy("experiment_variant", "conversion_event").agg(
        F.countDistinct("user_id").alias("converted_users"),
        F.avg("days_to_conversion").alias("avg_days_to_conversion"),
        F.median("days_to_conversion").cast("double").alias("median_days_to_conversion"),
    )
    goal = F.col("conversion_event")
    if not fill_empty_arms:
        goal = F.when(F.col("converted_users").isNotNull(), goal)
    return grid.join(stats, ["experiment_variant", "conversion_event"], "left").select(
        "experiment_variant",
        goal.alias("conversion_event"),
        "total_users",
        F.coalesce("converted_users", F.lit(0)).cast("bigint").alias("converted_users"),
        (F.coalesce("converted_users", F.lit(0)).cast("double") / F.col("total_users")).alias("conversion_rate"),
        "avg_days_to_conversion",
        "median_days_to_conversion",
    )


def two_proportion_test(arms: DataFrame, z: float = Z_95) -> DataFrame:
    """Add lift, errors, z-score, interval, significance and winner to a frame holding
    ``a_conversion_rate``, ``a_total_users``, ``b_conversion_rate``, ``b_total_users``."""
    pa, na = F.col("a_conversion_rate"), F.col("a_total_users")
    pb, nb = F.col("b_conversion_rate"), F.col("b_total_users")
    cols = two_proportion_columns(pa, na, pb, nb, z)
    return arms.withColumns(
        {
            **cols,
            "a_standard_error": arm_standard_error(pa, na),
            "b_standard_error": arm_standard_error(pb, nb),
        }
    )


RESULT_COLUMNS = [
    "conversion_event",
    "a_total_users",
    "a_converted_users",
    "a_conversion_rate",
    "a_avg_days_to_conversion",
    "b_total_users",
    "b_converted_users",
    "b_conversion_rate",
    "b_avg_days_to_conversion",
    "absolute_lift",
    "relative_lift_pct",
    "a_standard_error",
    "b_standard_error",
    "pooled_standard_error",
    "z_score",
    "ci_lower",
    "ci_upper",
    "is_statistically_significant",
    "winner",
]


def rpt_experiment_results(rates: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Per goal, control figures as ``a_*`` and treatment as ``b_*``, then the test.

    Other variants are ignored; a missing arm gives NULLs and winner ``'Tie'``.
    """
    v = F.col("experiment_variant")
    measures = ("total_users", "converted_users", "conversion_rate", "avg_days_to_conversion")
    arms = rates.groupBy("conversion_event").agg(
        *[F.max(F.when(v == control, F.col(m))).alias(f"a_{m}") for m in measures],
        *[F.max(F.when(v == treatment, F.col(m))).alias(f"b_{m}") for m in measures],
    )
    return two_proportion_test(arms).select(*RESULT_COLUMNS)


BY_SEGMENT_COLUMNS = [
    "conversion_event",
    "a_total_users",
    "b_total_users",
    "total_users",
    "a_conversion_rate",
    "b_conversion_rate",
    "absolute_lift",
    "relative_lift_pct",
    "z_score",
    "ci_lower",
    "ci_upper",
    "is_statistically_significant",
    "winner",
]


def rpt_experiment_results_by_channel(
    assignments: DataFrame,
    conversions: DataFrame,
    segment: str = "acquisition_channel",
    min_n: int = 30,
    control: str = "A",
    treatment: str = "B",
) -> DataFrame:
    """The test per non-NULL segment and goal, kept when both arms have ``min_n`` users."""
    v = F.col("experiment_variant")
    assigned = assignments.where(F.col(segment).isNotNull())
    sizes = assigned.groupBy(segment).agg(
        F.count_if(v == control).alias("a_total_users"),
        F.count_if(v == treatment).alias("b_total_users"),
    )
    converted = (
        conversions.select("user_id", "conversion_event")
        .join(assigned.select("user_id", segment, "experiment_variant"), "user_id")
        .groupBy(segment, "conversion_event")
        .agg(
            F.count_if(v == control).alias("_a_conv"),
            F.count_if(v == treatment).alias("_b_conv"),
        )
    )
    grid = _with_goals(
        sizes.where((F.col("a_total_users") >= min_n) & (F.col("b_total_users") >= min_n)), conversions
    )
    arms = grid.join(converted, [segment, "conversion_event"], "left").select(
        segment,
        "conversion_event",
        "a_total_users",
        "b_total_users",
        (F.col("a_total_users") + F.col("b_total_users")).alias("total_users"),
        (F.coalesce("_a_conv", F.lit(0)).cast("double") / F.col("a_total_users")).alias("a_conversion_rate"),
        (F.coalesce("_b_conv", F.lit(0)).cast("double") / F.col("b_total_users")).alias("b_conversion_rate"),
    )
    return two_proportion_test(arms).select(segment, *BY_SEGMENT_COLUMNS)
