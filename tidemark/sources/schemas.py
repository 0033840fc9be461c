"""Declared schemas of the three raw inputs, as they land before any cleaning."""

from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_USERS = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("signup_timestamp", TimestampNTZType(), True),
        StructField("acquisition_channel", StringType(), True),
        StructField("country", StringType(), True),
    ]
)

RAW_EVENTS = StructType(
    [
        StructField("event_id", StringType(), True),
        StructField("user_id", StringType(), True),
        StructField("event_name", StringType(), True),
        StructField("device_type", StringType(), True),
        StructField("plan_type", StringType(), True),
        StructField("experiment_variant", StringType(), True),
        StructField("event_properties", StringType(), True),
        StructField("event_timestamp", TimestampNTZType(), True),
    ]
)

RAW_SUBSCRIPTIONS = StructType(
    [
        StructField("subscription_id", StringType(), True),
        StructField("user_id", StringType(), True),
        StructField("plan", StringType(), True),
        StructField("start_date", TimestampNTZType(), True),
        StructField("end_date", TimestampNTZType(), True),
        StructField("monthly_revenue", DecimalType(18, 2), True),
        StructField("status", StringType(), True),
    ]
)

REASON_CODES = StructType(
    [
        StructField("reason_text", StringType(), True),
        StructField("language", StringType(), True),
        StructField("reason_code", StringType(), True),
    ]
)

RAW_SCHEMAS = {
    "raw_users": RAW_USERS,
    "raw_events": RAW_EVENTS,
    "raw_subscriptions": RAW_SUBSCRIPTIONS,
}
