"""Staging: rename raw columns and normalise categorical text, keeping every row.

The ``distinct_*`` helpers remove exact repeats of a raw row.  Rows that share a key are
copies of one another, so keeping one row per key is the same as a full-row distinct and
needs only the key in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import normalise


def stg_users(raw: DataFrame) -> DataFrame:
    return raw.select(
        "user_id",
        F.col("signup_timestamp").alias("signed_up_at"),
        normalise("acquisition_channel").alias("acquisition_channel"),
        normalise("country").alias("country"),
    )


def stg_events(raw: DataFrame) -> DataFrame:
    return raw.select(
        "event_id",
        "user_id",
        F.col("event_timestamp").alias("event_at"),
        normalise("event_name").alias("event_name"),
        normalise("device_type").alias("device_type"),
        normalise("plan_type").alias("plan_type"),
        "experiment_variant",
        "event_properties",
    )


def stg_subscriptions(raw: DataFrame) -> DataFrame:
    """``is_active`` means the end is NULL, whatever the status text says."""
    return raw.select(
        "subscription_id",
        "user_id",
        F.col("start_date").alias("subscription_started_at"),
        F.col("end_date").alias("subscription_ended_at"),
        normalise("plan").alias("plan"),
        normalise("status").alias("subscription_status"),
        F.col("monthly_revenue").alias("monthly_revenue_usd"),
        F.col("end_date").isNull().alias("is_active"),
        F.col("end_date").isNotNull().alias("is_churned"),
    )


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.dropDuplicates([key])


def distinct_users(staged: DataFrame) -> DataFrame:
    return distinct_by_key(staged, "user_id")


def distinct_events(staged: DataFrame) -> DataFrame:
    return distinct_by_key(staged, "event_id")


# The event columns every mart but the enriched event fact needs.
CORE_EVENT_COLUMNS = ("event_id", "user_id", "event_at", "event_name", "experiment_variant")


def distinct_core_events(staged: DataFrame) -> DataFrame:
    """Staged events without repeats, narrowed to the columns the marts read.

    Rows equal in ``event_id`` are copies, so a distinct over these columns keeps one
    row per event.  It plans as a hash aggregate and leaves the JSON properties out of
    the shuffle.
    """
    return staged.select(*CORE_EVENT_COLUMNS).distinct()


def distinct_subscriptions(staged: DataFrame) -> DataFrame:
    return distinct_by_key(staged, "subscription_id")


def paid_subscriptions(subs: DataFrame) -> DataFrame:
    """Records whose normalised plan is not exactly ``'free'``."""
    return subs.where(F.col("plan") != F.lit("free"))
