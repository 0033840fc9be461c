"""The mart graph: staging views and marts built lazily from the raw tables.

Each attribute is a DataFrame planned on first use and shared by everything downstream,
so one job reads each raw table once and Catalyst prunes what a report does not need.
``refresh`` stores every mart in dependency order and rebinds the graph to the stored
tables, so later marts read written rows instead of recomputing their lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import (
    analyses,
    conversion,
    experiments,
    product,
    retention,
    revenue,
    staging,
    users,
)
from tidemark.operators.quality import MART_CHECKS, STAGING_CHECKS, quality_report
from tidemark.sources import publish_table, publish_view
from tidemark.sources.raw import RawTables, read_raw_tables

DEFAULT_AS_OF = "2026-01-01"

STAGING_VIEWS = ("stg_users", "stg_events", "stg_subscriptions")

# Staged inputs with exact repeats removed, as every mart reads them.
DISTINCT_INPUTS = ("users", "events_full", "subscriptions")

# Stored marts in dependency order.
MART_TABLES = (
    "dim_users",
    "fct_events",
    "fct_mrr_by_month",
    "rpt_mrr_movements",
    "rpt_customer_ltv",
    "fct_user_activity_by_date",
    "rpt_retention_curves",
    "rpt_retention_cohorts",
    "rpt_feature_adoption",
    "rpt_activation_funnel",
    "rpt_user_engagement_score",
    "rpt_upgrade_analysis",
    "rpt_event_conversion_correlation",
    "fct_experiments_assignments",
    "fct_experiment_conversions",
    "rpt_experiment_results",
    "rpt_experiment_results_by_channel",
)


class Marts:
    """Staging views and marts over one set of raw tables.

    ``users``, ``events`` and ``subscriptions`` are the staged inputs with exact repeats
    removed, which is what every mart reads.
    """

    def __init__(self, raw: RawTables, as_of=DEFAULT_AS_OF):
        self.raw = raw
        self.as_of = as_of

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, fmt: str = "parquet") -> "Marts":
        return cls(read_raw_tables(spark, data_dir, fmt), as_of)

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw.users)

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw.events)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(self.raw.subscriptions)

    @cached_property
    def users(self) -> DataFrame:
        return staging.distinct_users(self.stg_users)

    @cached_property
    def events_full(self) -> DataFrame:
        """Every staged event column, repeats removed; read by the enriched event fact."""
        return staging.distinct_events(self.stg_events)

    @cached_property
    def events(self) -> DataFrame:
        """The event columns the other marts read, repeats removed."""
        if "events_full" in self.__dict__:
            return self.events_full.select(*staging.CORE_EVENT_COLUMNS)
        return staging.distinct_core_events(self.stg_events)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return staging.distinct_subscriptions(self.stg_subscriptions)

    # users and events
    @cached_property
    def dim_users(self) -> DataFrame:
        return users.dim_users(self.users, self.events, self.subscriptions, self.as_of)

    @cached_property
    def events_with_users(self) -> DataFrame:
        return users.events_with_users(self.events, self.users)

    @cached_property
    def fct_events(self) -> DataFrame:
        return users.fct_events(self.events_full, self.users, self.subscriptions)

    # revenue
    @cached_property
    def fct_mrr_by_month(self) -> DataFrame:
        return revenue.fct_mrr_by_month(self.subscriptions)

    @cached_property
    def mrr_user_movements(self) -> DataFrame:
        return revenue.mrr_user_movements(self.fct_mrr_by_month)

    @cached_property
    def rpt_mrr_movements(self) -> DataFrame:
        return revenue.rpt_mrr_movements(self.fct_mrr_by_month)

    @cached_property
    def rpt_customer_ltv(self) -> DataFrame:
        return revenue.rpt_customer_ltv(self.users, self.subscriptions, self.as_of)

    # retention
    @cached_property
    def fct_user_activity_by_date(self) -> DataFrame:
        return retention.fct_user_activity_by_date(self.users, self.events)

    @cached_property
    def rpt_retention_curves(self) -> DataFrame:
        return retention.rpt_retention_curves(self.fct_user_activity_by_date)

    @cached_property
    def rpt_retention_cohorts(self) -> DataFrame:
        return retention.rpt_retention_cohorts(self.rpt_retention_curves)

    # product
    @cached_property
    def rpt_feature_adoption(self) -> DataFrame:
        return product.rpt_feature_adoption(self.users, self.events, self.dim_users, self.as_of)

    @cached_property
    def rpt_activation_funnel(self) -> DataFrame:
        return product.rpt_activation_funnel(self.users, self.events, self.dim_users)

    @cached_property
    def rpt_user_engagement_score(self) -> DataFrame:
        return product.rpt_user_engagement_score(
            self.users, self.fct_user_activity_by_date, self.events, self.dim_users, self.as_of
        )

    # conversion
    @cached_property
    def rpt_upgrade_analysis(self) -> DataFrame:
        return conversion.rpt_upgrade_analysis(self.users, self.subscriptions, self.events)

    @cached_property
    def rpt_event_conversion_correlation(self) -> DataFrame:
        return conversion.rpt_event_conversion_correlation(self.users, self.events, self.dim_users)

    # experiments
    @cached_property
    def fct_experiments_assignments(self) -> DataFrame:
        return experiments.fct_experiments_assignments(self.events, self.dim_users)

    @cached_property
    def assignments(self) -> DataFrame:
        """Assignments without user attributes, for reports that need only the arm."""
        if "fct_experiments_assignments" in self.__dict__:
            return self.fct_experiments_assignments.select("user_id", "experiment_variant", "assigned_at")
        return experiments.first_assignments(self.events)

    @cached_property
    def fct_experiment_conversions(self) -> DataFrame:
        return experiments.fct_experiment_conversions(self.assignments, self.events)

    @cached_property
    def variant_conversion_rates(self) -> DataFrame:
        return experiments.variant_conversion_rates(self.assignments, self.fct_experiment_conversions)

    @cached_property
    def rpt_experiment_results(self) -> DataFrame:
        return experiments.rpt_experiment_results(self.variant_conversion_rates)

    @cached_property
    def rpt_experiment_results_by_channel(self) -> DataFrame:
        with_channel = self.assignments.join(self.users.select("user_id", "acquisition_channel"), "user_id", "left")
        return experiments.rpt_experiment_results_by_channel(with_channel, self.fct_experiment_conversions)

    @cached_property
    def user_segments(self) -> DataFrame:
        return analyses.user_segments(self.users, self.subscriptions)

    # publishing
    def publish(self, name: str, root: str | None = None) -> DataFrame:
        """Store one mart and rebind the graph to the stored table."""
        stored = publish_table(getattr(self, name), name, root)
        self.__dict__[name] = stored
        return stored

    def publish_staging(self) -> dict[str, DataFrame]:
        views = {}
        for name in STAGING_VIEWS:
            views[name] = publish_view(getattr(self, name), name)
        return views

    def refresh(self, root: str | None = None) -> dict[str, DataFrame]:
        """Publish the staging views and store every mart in dependency order.

        The staged inputs without repeats are stored first, so the marts read them
        instead of each removing repeats from the raw tables again.
        """
        published = self.publish_staging()
        for name in DISTINCT_INPUTS:
            self.__dict__[name] = publish_table(getattr(self, name), f"distinct_{name}", root)
        self.__dict__.pop("events", None)
        for name in MART_TABLES:
            published[name] = self.publish(name, root)
        return published

    def staging_quality_report(self) -> DataFrame:
        tables = {name: getattr(self, name) for name in STAGING_VIEWS}
        return quality_report(tables, STAGING_CHECKS)

    def mart_quality_report(self) -> DataFrame:
        tables = {name: getattr(self, name) for name in MART_TABLES}
        return quality_report(tables, MART_CHECKS)
