"""Data-quality checks: each returns the offending rows or values, and a report counts them.

Severity is ``error`` unless a check is declared as a warning.  Not-NULL checks on one
relation share a single aggregate; unique, accepted-values and relationship checks each
need one shuffle on the checked column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL, unchanged."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the list, with counts; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).cast("string").alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent; one row per child row.

    Each reference is looked up once, however many rows hold it; rows are fetched for the
    missing ones alone.
    """
    parents = parent.select(F.col(key).alias("from_field"))
    rows = child.select(F.col(column).alias("from_field")).where(F.col("from_field").isNotNull())
    return rows.join(rows.distinct().join(parents, "from_field", "left_anti"), "from_field")


@dataclass(frozen=True)
class Check:
    test: str  # unique, not_null, accepted_values or relationships
    relation: str
    column: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    severity: str = "error"

    @property
    def name(self) -> str:
        return f"{self.test}_{self.relation}_{self.column}"


def _failures(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    df = tables[check.relation]
    if check.test == "unique":
        failing = check_unique(df, check.column)
    elif check.test == "accepted_values":
        failing = check_accepted_values(df, check.column, check.values)
    elif check.test == "relationships":
        failing = check_relationships(df, check.column, tables[check.parent], check.parent_column)
    else:
        raise ValueError(f"unknown test {check.test!r}")
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.name).alias("check_name"), "failures", F.lit(check.severity).alias("_severity")
    )


def _relation_checks(df: DataFrame, unique: Check | None, not_null: list[Check]) -> DataFrame:
    """One relation's uniqueness and not-NULL checks in a single pass.

    With a uniqueness check the rows are grouped by its column once; the not-NULL counts
    ride along as per-group sums.  The result is one row per check.
    """
    nulls = [F.count_if(F.col(c.column).isNull()).alias(f"_n{i}") for i, c in enumerate(not_null)]
    if unique is None:
        totals = df.agg(*nulls)
        names = []
    else:
        key = F.col(unique.column)
        per_key = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), *nulls)
        totals = per_key.agg(
            F.count_if(F.col("_key").isNotNull() & (F.col("_rows") > 1)).alias("_u"),
            *[F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(not_null))],
        )
        names = [(unique, "_u")]
    names += [(c, f"_n{i}") for i, c in enumerate(not_null)]
    stack = ", ".join(f"'{c.name}', `{col}`, '{c.severity}'" for c, col in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) AS (check_name, failures, _severity)")


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failure count and outcome per check: ``pass``, else the check's severity.

    Unique and accepted-values checks count offending values; not-NULL and relationship
    checks count offending rows.  Each relation's first uniqueness check and its
    not-NULL checks share one pass over the relation.
    """
    parts = []
    grouped: dict[str, dict] = {}
    for check in checks:
        entry = grouped.setdefault(check.relation, {"unique": None, "not_null": []})
        if check.test == "not_null":
            entry["not_null"].append(check)
        elif check.test == "unique" and entry["unique"] is None:
            entry["unique"] = check
        else:
            parts.append(_failures(check, tables))
    for relation, entry in grouped.items():
        if entry["unique"] is not None or entry["not_null"]:
            parts.append(_relation_checks(tables[relation], entry["unique"], entry["not_null"]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("_severity")).alias("status"),
    )


def _nn(relation: str, *columns: str, severity: str = "error") -> list[Check]:
    return [Check("not_null", relation, c, severity=severity) for c in columns]


SUBSCRIPTION_STATUSES = ("active", "canceled")
LIFECYCLE_STAGES = ("active", "churned", "never_subscribed", "other")
VARIANTS = ("A", "B")
CONVERSION_GOALS = ("onboarding_completed", "feature_a_used", "feature_b_used", "upgrade", "cancel")

# The declared checks on the staging views; a NULL event time is only a warning.
STAGING_CHECKS = [
    Check("unique", "stg_users", "user_id"),
    *_nn("stg_users", "user_id", "signed_up_at"),
    Check("unique", "stg_events", "event_id"),
    *_nn("stg_events", "event_id", "user_id"),
    *_nn("stg_events", "event_at", severity="warn"),
    *_nn("stg_events", "event_name"),
    Check("relationships", "stg_events", "user_id", parent="stg_users", parent_column="user_id"),
    Check("unique", "stg_subscriptions", "subscription_id"),
    *_nn("stg_subscriptions", "subscription_id", "user_id", "subscription_started_at", "plan", "subscription_status"),
    Check("relationships", "stg_subscriptions", "user_id", parent="stg_users", parent_column="user_id"),
    Check("accepted_values", "stg_subscriptions", "subscription_status", values=SUBSCRIPTION_STATUSES),
]

# The declared checks on the mart tables.
MART_CHECKS = [
    Check("unique", "fct_events", "event_id"),
    *_nn("fct_events", "event_id", "user_id", "event_name"),
    Check("unique", "dim_users", "user_id"),
    *_nn("dim_users", "user_id", "signed_up_at", "user_lifecycle_stage"),
    Check("accepted_values", "dim_users", "user_lifecycle_stage", values=LIFECYCLE_STAGES),
    *_nn("fct_mrr_by_month", "month_date", "user_id", "subscription_id", "mrr"),
    Check("unique", "rpt_mrr_movements", "month_date"),
    *_nn("rpt_mrr_movements", "month_date"),
    Check("unique", "rpt_customer_ltv", "user_id"),
    *_nn("rpt_customer_ltv", "user_id"),
    *_nn("fct_user_activity_by_date", "user_id", "user_activity_date", "cohort_week", "cohort_month"),
    Check("unique", "rpt_retention_cohorts", "cohort_week"),
    *_nn("rpt_retention_cohorts", "cohort_week"),
    *_nn("rpt_retention_curves", "cohort_week", "weeks_since_cohort"),
    *_nn("rpt_feature_adoption", "user_id", "feature"),
    Check("unique", "rpt_user_engagement_score", "user_id"),
    *_nn("rpt_user_engagement_score", "user_id"),
    Check("unique", "rpt_activation_funnel", "user_id"),
    *_nn("rpt_activation_funnel", "user_id"),
    Check("unique", "rpt_upgrade_analysis", "user_id"),
    *_nn("rpt_upgrade_analysis", "user_id", "first_paid_at"),
    Check("unique", "fct_experiments_assignments", "user_id"),
    *_nn("fct_experiments_assignments", "user_id", "experiment_variant", "assigned_at"),
    Check("accepted_values", "fct_experiments_assignments", "experiment_variant", values=VARIANTS),
    *_nn("fct_experiment_conversions", "user_id", "experiment_variant", "conversion_event", "converted_at"),
    Check("accepted_values", "fct_experiment_conversions", "conversion_event", values=CONVERSION_GOALS),
    Check("unique", "rpt_experiment_results", "conversion_event"),
    *_nn("rpt_experiment_results", "conversion_event"),
    *_nn("rpt_experiment_results_by_channel", "acquisition_channel", "conversion_event"),
]
