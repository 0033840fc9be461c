"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job builds what it needs from the raw tables, stores the mart it is named for when
that mart is a published table, and returns the result as a DataFrame.  Reports derived
from a mart recompute it in the same plan, so each job's work grows with the raw data
and Catalyst prunes whatever the report does not use.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.errors import AnalysisException

from tidemark.functions import labels
from tidemark.operators import analyses, behaviour, event_details, metrics, payments, quality, subscribers
from tidemark.operators import users as user_ops
from tidemark.plans.marts import DEFAULT_AS_OF, Marts
from tidemark.session import configure
from tidemark.sources import (
    RAW_SCHEMAS,
    create_if_absent,
    publish_table,
    publish_view,
    read_raw,
    warehouse_root,
)
from tidemark.sources import audited_append as _audited_append
from tidemark.sources import csv_export as _csv_export
from tidemark.sources.paths import full_path
from tidemark.sources.raw import csv_ingest, table_path
from tidemark.sources.schemas import REASON_CODES
from tidemark.sources.sinks import new_version

log = logging.getLogger(__name__)

#: Start of the half year that the revenue forecast covers.
FORECAST_AS_OF = "2025-07-01"


def _marts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> Marts:
    configure(spark)
    return Marts.from_dir(spark, data_dir, as_of)


def source_namespace(spark: SparkSession, data_dir: str) -> str:
    """A short stable tag for one input folder, so loads of different sources never mix."""
    return hashlib.sha1(full_path(spark, data_dir).encode()).hexdigest()[:12]


def _record_load(spark: SparkSession, root: str, rows: dict[str, int]) -> None:
    """Append the row count of each loaded table to the load log under ``root``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = [(name, now, count) for name, count in rows.items()]
    schema = "table_name string, loaded_at timestamp_ntz, row_count bigint"
    spark.createDataFrame(entries, schema).coalesce(1).write.mode("append").parquet(f"{root}/load_log")
    log.info("loaded %s", rows)


def last_load_counts(spark: SparkSession, root: str) -> dict[str, int]:
    """Rows per table in the latest load recorded under ``root``; empty before the first."""
    try:
        entries = spark.read.parquet(f"{root}/load_log")
    except AnalysisException:  # nothing recorded yet
        return {}
    last = entries.groupBy("table_name").agg(F.max_by("row_count", "loaded_at").alias("row_count"))
    return {row["table_name"]: row["row_count"] for row in last.collect()}


def _stored_mart(spark: SparkSession, data_dir: str, name: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return publish_table(getattr(_marts(spark, data_dir, as_of), name), name)


# --- loading and export -----------------------------------------------------------------


def raw_ingest(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Store each raw input with its declared schema, only if it is not stored yet.

    A rerun stores nothing new and reports the rows already stored.  The row counts of the
    inputs are recorded at each run, for :func:`row_count_drift`.
    """
    configure(spark)
    root = target_root or f"{warehouse_root(spark)}/raw_{source_namespace(spark, data_dir)}"
    report = None
    inputs = {name: read_raw(spark, data_dir, name) for name in RAW_SCHEMAS}
    _record_load(spark, root, {name: df.count() for name, df in inputs.items()})
    for name, df in inputs.items():
        stored = create_if_absent(df, f"{root}/{name}")
        row = stored.agg(F.count(F.lit(1)).alias("rows_stored")).select(
            F.lit(name).alias("table_name"), "rows_stored"
        )
        report = row if report is None else report.unionByName(row)
    return report


def audited_append(
    spark: SparkSession,
    data_dir: str,
    loaded_at: str = "2026-01-02 00:00:00",
    target: str | None = None,
) -> DataFrame:
    """Append raw events to the warehouse events table, stamped with one load time.

    Returns the appended rows; their number is logged and recorded in ``<target>_log``.
    """
    configure(spark)
    target = target or f"{warehouse_root(spark)}/raw_events_loaded_{source_namespace(spark, data_dir)}"
    batch, rows = _audited_append(read_raw(spark, data_dir, "raw_events"), target, loaded_at)
    _record_load(spark, f"{target.rstrip('/')}_log", {"raw_events": rows})
    return batch


def csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export raw events as headed CSV and read the export back with the declared schema."""
    configure(spark)
    path = path or f"{warehouse_root(spark)}/exports/raw_events_csv/{new_version()}"
    _csv_export(read_raw(spark, data_dir, "raw_events"), path)
    return csv_ingest(spark, path, RAW_SCHEMAS["raw_events"])


def row_count_drift(
    spark: SparkSession,
    data_dir: str,
    stored_root: str | None = None,
    max_drop_pct: float = 10,
    previous_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Compare each raw input's rows with those of the previous load.

    ``previous_rows`` gives them by table name; by default they are the counts that the
    latest ``raw_ingest`` recorded.  A table never loaded has 0 and is not flagged.
    """
    configure(spark)
    root = stored_root or f"{warehouse_root(spark)}/raw_{source_namespace(spark, data_dir)}"
    known = last_load_counts(spark, root) if previous_rows is None else previous_rows
    current = {name: read_raw(spark, data_dir, name) for name in RAW_SCHEMAS}
    previous = spark.createDataFrame(
        [(name, known.get(name, 0)) for name in RAW_SCHEMAS], "table_name string, previous_rows bigint"
    )
    return analyses.row_count_drift(current, previous, max_drop_pct)


def mart_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the staging views, rebuild and store every mart, then run all checks."""
    marts = _marts(spark, data_dir, as_of)
    marts.refresh()
    return marts.staging_quality_report().unionByName(marts.mart_quality_report())


# --- staging views ----------------------------------------------------------------------


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(_marts(spark, data_dir).stg_users, "stg_users")


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(_marts(spark, data_dir).stg_events, "stg_events")


def stg_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(_marts(spark, data_dir).stg_subscriptions, "stg_subscriptions")


# --- stored marts -----------------------------------------------------------------------


def dim_users(spark, data_dir):
    return _stored_mart(spark, data_dir, "dim_users")


def fct_events(spark, data_dir):
    return _stored_mart(spark, data_dir, "fct_events")


def fct_mrr_by_month(spark, data_dir):
    return _stored_mart(spark, data_dir, "fct_mrr_by_month")


def mrr_user_movements(spark, data_dir):
    return _marts(spark, data_dir).mrr_user_movements


def rpt_mrr_movements(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_mrr_movements")


def rpt_customer_ltv(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_customer_ltv")


def fct_user_activity_by_date(spark, data_dir):
    return _stored_mart(spark, data_dir, "fct_user_activity_by_date")


def rpt_retention_curves(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_retention_curves")


def rpt_retention_cohorts(spark, data_dir):
    marts = _marts(spark, data_dir)
    ordered = marts.rpt_retention_cohorts.orderBy(F.col("cohort_week").desc())
    return publish_table(ordered, "rpt_retention_cohorts")


def rpt_feature_adoption(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_feature_adoption")


def rpt_activation_funnel(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_activation_funnel")


def rpt_user_engagement_score(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_user_engagement_score")


def rpt_upgrade_analysis(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_upgrade_analysis")


def rpt_event_conversion_correlation(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_event_conversion_correlation")


def fct_experiments_assignments(spark, data_dir):
    return _stored_mart(spark, data_dir, "fct_experiments_assignments")


def fct_experiment_conversions(spark, data_dir):
    return _stored_mart(spark, data_dir, "fct_experiment_conversions")


def variant_conversion_rates(spark, data_dir):
    return _marts(spark, data_dir).variant_conversion_rates


def rpt_experiment_results(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_experiment_results")


def rpt_experiment_results_by_channel(spark, data_dir):
    return _stored_mart(spark, data_dir, "rpt_experiment_results_by_channel")


# --- analyst queries --------------------------------------------------------------------


def retention_cliff(spark, data_dir):
    m = _marts(spark, data_dir)
    return analyses.retention_cliff(m.fct_user_activity_by_date, m.events, m.users, m.dim_users)


def experiment_segment_lookup(spark, data_dir, goal="upgrade", channel="paid_search"):
    return analyses.experiment_segment_lookup(_marts(spark, data_dir).rpt_experiment_results_by_channel, goal, channel)


def assignment_balance(spark, data_dir):
    return analyses.assignment_balance(_marts(spark, data_dir).fct_experiments_assignments)


def channel_value(spark, data_dir):
    return analyses.channel_value(_marts(spark, data_dir).dim_users)


def early_event_reach(spark, data_dir, days=7):
    return analyses.early_event_reach(_marts(spark, data_dir).events_with_users, days)


def recent_mrr(spark, data_dir, n=6):
    return analyses.recent_mrr(_marts(spark, data_dir).rpt_mrr_movements, n)


def ltv_by_channel(spark, data_dir):
    return analyses.ltv_by_channel(_marts(spark, data_dir).rpt_customer_ltv)


def adoption_timing_summary(spark, data_dir):
    return analyses.adoption_timing_summary(_marts(spark, data_dir).rpt_feature_adoption)


def activation_summary(spark, data_dir):
    return analyses.activation_summary(_marts(spark, data_dir).rpt_activation_funnel)


def engagement_summary(spark, data_dir):
    return analyses.engagement_summary(_marts(spark, data_dir).rpt_user_engagement_score)


def recent_cohorts(spark, data_dir, n=10):
    return analyses.recent_cohorts(_marts(spark, data_dir).rpt_retention_cohorts, n)


def retention_since(spark, data_dir, start="2024-01-01"):
    return analyses.retention_since(_marts(spark, data_dir).rpt_retention_curves, start)


def experiment_readout(spark, data_dir):
    return analyses.experiment_readout(_marts(spark, data_dir).rpt_experiment_results)


def segments_by_lift(spark, data_dir, goal="upgrade"):
    return analyses.segments_by_lift(_marts(spark, data_dir).rpt_experiment_results_by_channel, goal)


def feature_conversion(spark, data_dir):
    m = _marts(spark, data_dir)
    return analyses.feature_conversion(m.rpt_feature_adoption, m.dim_users)


def churn_risk(spark, data_dir):
    m = _marts(spark, data_dir)
    return analyses.churn_risk(m.rpt_user_engagement_score, m.dim_users)


# --- metric rollups ---------------------------------------------------------------------


def user_metrics(spark, data_dir):
    return metrics.user_metrics(_marts(spark, data_dir).dim_users)


def event_metrics(spark, data_dir):
    return metrics.event_metrics(_marts(spark, data_dir).events_with_users)


def mrr_metrics(spark, data_dir):
    return metrics.mrr_metrics(_marts(spark, data_dir).rpt_mrr_movements)


def ltv_metrics(spark, data_dir):
    return metrics.ltv_metrics(_marts(spark, data_dir).rpt_customer_ltv)


def cohort_metrics(spark, data_dir):
    return metrics.cohort_metrics(_marts(spark, data_dir).rpt_retention_cohorts)


def curve_metrics(spark, data_dir):
    return metrics.curve_metrics(_marts(spark, data_dir).rpt_retention_curves)


def experiment_metrics(spark, data_dir):
    return metrics.experiment_metrics(_marts(spark, data_dir).rpt_experiment_results)


def segment_experiment_metrics(spark, data_dir):
    return metrics.segment_experiment_metrics(_marts(spark, data_dir).rpt_experiment_results_by_channel)


def adoption_metrics(spark, data_dir):
    return metrics.adoption_metrics(_marts(spark, data_dir).rpt_feature_adoption)


def funnel_metrics(spark, data_dir):
    return metrics.funnel_metrics(_marts(spark, data_dir).rpt_activation_funnel)


def engagement_metrics(spark, data_dir):
    return metrics.engagement_metrics(_marts(spark, data_dir).rpt_user_engagement_score)


def closing_mrr(spark, data_dir):
    """Year-end recurring revenue: the last reported month's total in each year."""
    return metrics.closing_mrr(_marts(spark, data_dir).rpt_mrr_movements)


def mrr_by_plan(spark, data_dir):
    """Recurring revenue per month and plan."""
    return metrics.mrr_by_plan(_marts(spark, data_dir).fct_mrr_by_month)


def fct_events_latest(spark, data_dir):
    """The enriched events with one subscription per event: the latest started wins."""
    m = _marts(spark, data_dir)
    return user_ops.fct_events(m.events_full, m.users, m.subscriptions, on_overlap="latest")


def time_frames(spark, data_dir):
    events = _marts(spark, data_dir).raw.events.dropDuplicates(["event_id"])
    framed = metrics.time_frames(events, "event_timestamp", "event")
    return framed.select(
        "event_id",
        "event_raw",
        "event_time",
        "event_date",
        "event_week",
        "event_month",
        "event_quarter",
        "event_year",
        "event_hour_of_day",
        "event_day_of_week",
    )


def numeric_tiers(spark, data_dir):
    tiers = {"total_events": labels.EVENT_COUNT_EDGES, "days_since_signup": labels.ACCOUNT_AGE_EDGES}
    banded = metrics.numeric_tiers(_marts(spark, data_dir).dim_users, tiers)
    return banded.select("user_id", "total_events", "total_events_tier", "days_since_signup", "days_since_signup_tier")


def event_flags(spark, data_dir):
    flagged = metrics.event_flags(_marts(spark, data_dir).events)
    return flagged.select("event_id", *[f"is_{n}" for n in metrics.EVENT_NAMES])


def user_event_metrics(spark, data_dir):
    m = _marts(spark, data_dir)
    return metrics.user_event_metrics(m.dim_users, m.events)


def event_metrics_by_user(spark, data_dir):
    m = _marts(spark, data_dir)
    return metrics.event_metrics_by_user(m.events_with_users, m.dim_users)


def drill_down(spark, data_dir, channel="paid_search"):
    fields = [
        "user_id",
        F.to_date("signed_up_at").alias("signed_up_date"),
        "acquisition_channel",
        "user_lifecycle_stage",
    ]
    return metrics.drill_down(_marts(spark, data_dir).dim_users, {"acquisition_channel": channel}, fields)


# --- data-quality checks ----------------------------------------------------------------


def check_unique(spark, data_dir):
    return quality.check_unique(_marts(spark, data_dir).stg_events, "event_id")


def check_not_null(spark, data_dir):
    return quality.check_not_null(_marts(spark, data_dir).stg_events, "event_at")


def check_accepted_values(spark, data_dir):
    return quality.check_accepted_values(
        _marts(spark, data_dir).stg_subscriptions, "subscription_status", quality.SUBSCRIPTION_STATUSES
    )


def check_relationships(spark, data_dir):
    m = _marts(spark, data_dir)
    return quality.check_relationships(m.stg_events, "user_id", m.stg_users, "user_id")


def staging_quality_report(spark, data_dir):
    return _marts(spark, data_dir).staging_quality_report()


def mart_quality_report(spark, data_dir):
    """Store every mart once, then check the stored tables."""
    marts = _marts(spark, data_dir)
    marts.refresh()
    return marts.mart_quality_report()


# --- analyses described in prose --------------------------------------------------------


def active_user_trends(spark, data_dir):
    return analyses.active_user_trends(_marts(spark, data_dir).fct_user_activity_by_date)


def approx_active_user_trends(spark, data_dir):
    return analyses.approx_active_user_trends(_marts(spark, data_dir).fct_user_activity_by_date)


def funnel_dropoff(spark, data_dir):
    return analyses.funnel_dropoff(_marts(spark, data_dir).rpt_activation_funnel)


def mrr_waterfall(spark, data_dir):
    return analyses.mrr_waterfall(_marts(spark, data_dir).rpt_mrr_movements)


def feature_adoption_rates(spark, data_dir):
    m = _marts(spark, data_dir)
    return analyses.feature_adoption_rates(m.rpt_feature_adoption, m.dim_users)


def metric_histogram(spark, data_dir, width=10):
    return analyses.metric_histogram(_marts(spark, data_dir).rpt_user_engagement_score, "engagement_score", width)


def milestone_quantiles(spark, data_dir):
    return analyses.milestone_quantiles(_marts(spark, data_dir).rpt_activation_funnel)


def approx_milestone_quantiles(spark, data_dir):
    return analyses.approx_milestone_quantiles(_marts(spark, data_dir).rpt_activation_funnel)


def daily_retention(spark, data_dir):
    return analyses.daily_retention(_marts(spark, data_dir).fct_user_activity_by_date)


def retention_by_segment(spark, data_dir):
    m = _marts(spark, data_dir)
    return analyses.retention_by_segment(m.fct_user_activity_by_date, m.users, m.subscriptions)


def sample_size_progress(spark, data_dir):
    return analyses.sample_size_progress(_marts(spark, data_dir).rpt_experiment_results)


# --- trends and cohorts -----------------------------------------------------------------


def top_events(spark, data_dir):
    return analyses.top_events(_marts(spark, data_dir).events)


def signup_trends(spark, data_dir):
    return analyses.signup_trends(_marts(spark, data_dir).users)


def milestone_histogram(spark, data_dir):
    return analyses.milestone_histogram(_marts(spark, data_dir).rpt_activation_funnel)


def ltv_by_cohort(spark, data_dir):
    return analyses.ltv_by_cohort(_marts(spark, data_dir).rpt_customer_ltv)


def cohort_revenue_curve(spark, data_dir):
    m = _marts(spark, data_dir)
    return analyses.cohort_revenue_curve(m.users, m.fct_mrr_by_month)


def device_mix(spark, data_dir):
    return analyses.device_mix(_marts(spark, data_dir).events_full)


def key_metrics_review(spark, data_dir):
    m = _marts(spark, data_dir)
    return analyses.key_metrics_review(m.rpt_mrr_movements, m.rpt_retention_cohorts, m.rpt_activation_funnel)


# --- single events and paying customers ---------------------------------------------------


def typed_event_properties(spark, data_dir):
    """Events with their JSON properties as columns; unreadable ones go to ``unreadable_events``."""
    events = _marts(spark, data_dir).events_full
    publish_table(event_details.unreadable_events(events), "unreadable_events")
    return event_details.typed_event_properties(events)


def user_sessions(spark, data_dir):
    return event_details.user_sessions(_marts(spark, data_dir).events)


def churn_reasons(spark, data_dir):
    codes = spark.read.schema(REASON_CODES).parquet(table_path(data_dir, "raw_reason_codes"))
    return event_details.churn_reasons(_marts(spark, data_dir).events_full, codes)


def net_revenue_retention(spark, data_dir):
    return subscribers.net_revenue_retention(_marts(spark, data_dir).fct_mrr_by_month)


def subscription_overlaps(spark, data_dir):
    return subscribers.subscription_overlaps(_marts(spark, data_dir).subscriptions)


def churn_prediction(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Paying users with their chance to leave; the model's quality goes to ``churn_model_quality``."""
    m = _marts(spark, data_dir, as_of)
    day = dt.date.fromisoformat(str(as_of))
    snapshots = subscribers.paying_snapshots(m.subscriptions, m.events, m.users, subscribers.churn_dates(day))
    found, quality = subscribers.churn_prediction(publish_table(snapshots, "paying_snapshots"), day)
    log.info("churn model: area under the ROC curve %s on the latest past date", quality)
    publish_table(spark.createDataFrame([(day, quality)], "as_of date, area_under_roc double"), "churn_model_quality")
    return found


# --- behaviour and payments ---------------------------------------------------------------


def early_habits(spark, data_dir):
    m = _marts(spark, data_dir)
    return behaviour.early_habits(m.users, m.events, m.dim_users)


def paths_to_upgrade(spark, data_dir):
    m = _marts(spark, data_dir)
    return behaviour.paths_to_upgrade(m.users, m.events)


def behaviour_segments(spark, data_dir):
    """Users in five segments; their counts are stored as ``usage_counts``."""
    m = _marts(spark, data_dir)
    return behaviour.behaviour_segments(publish_table(behaviour.usage_counts(m.users, m.events), "usage_counts"))


def billing_reconciliation(spark, data_dir):
    m = _marts(spark, data_dir)
    return payments.billing_reconciliation(m.subscriptions, m.events)


def customer_survival(spark, data_dir, as_of=DEFAULT_AS_OF):
    m = _marts(spark, data_dir)
    return payments.customer_survival(m.users, m.subscriptions, as_of)


def experiment_revenue_impact(spark, data_dir):
    m = _marts(spark, data_dir)
    return payments.experiment_revenue_impact(m.fct_experiments_assignments, m.fct_mrr_by_month)


def mrr_forecast(spark, data_dir, as_of=FORECAST_AS_OF):
    return payments.mrr_forecast(_marts(spark, data_dir).subscriptions, as_of)
