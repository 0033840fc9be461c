"""Column expressions: normalisation, calendar lags and labels, on odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import labels
from tidemark.functions.dates import day_lag, epoch_micros, hour_lag, month_lag, week_start
from tidemark.functions.text import normalise


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize(
    "raw, expected",
    [(" Organic ", "organic"), ("PAID_SEARCH", "paid_search"), ("organic\t", "organic\t"),
     (" us ", "us"), ("in ner", "in ner"), (None, None), ("", "")],
)
def test_normalise(spark, raw, expected):
    assert one(spark, normalise("s"), "s string", (raw,)) == expected


def test_lags_count_boundaries_crossed(spark):
    schema = "a timestamp_ntz, b timestamp_ntz"
    row = (dt.datetime(2024, 1, 31, 23, 50), dt.datetime(2024, 2, 1, 0, 10))
    assert one(spark, day_lag("a", "b"), schema, row) == 1
    assert one(spark, hour_lag("a", "b"), schema, row) == 1
    assert one(spark, month_lag("a", "b"), schema, row) == 1
    back = (dt.datetime(2024, 3, 2, 10), dt.datetime(2024, 2, 28, 9))
    assert one(spark, day_lag("a", "b"), schema, back) == -3
    assert one(spark, hour_lag("a", "b"), schema, back) == -73
    assert one(spark, day_lag("a", "b"), schema, (None, row[1])) is None


def test_week_starts_on_monday(spark):
    assert one(spark, week_start("a"), "a timestamp_ntz", (dt.datetime(2024, 1, 7, 23, 59),)) == dt.date(2024, 1, 1)
    assert one(spark, week_start("a"), "a timestamp_ntz", (dt.datetime(2024, 1, 8),)) == dt.date(2024, 1, 8)


def test_epoch_micros_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        schema = "a timestamp_ntz"
        gap = one(spark, epoch_micros("a"), schema, (dt.datetime(2024, 3, 10, 2, 30, 0, 123456),))
        after = one(spark, epoch_micros("a"), schema, (dt.datetime(2024, 3, 10, 3, 30),))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert gap == 1710037800123456 and after - gap == 3_600_000_000 - 123456


@pytest.mark.parametrize(
    "lag, adoption, upgrade",
    [(0, "Day 0 - Signup Day", "0 - Same Day"), (-2, "Day 1", "1 - Day 1"), (1, "Day 1", "1 - Day 1"),
     (3, "Days 2-3", "2 - Days 2-3"), (7, "Days 4-7", "3 - Days 4-7"), (14, "Days 8-14", "4 - Day 8-14"),
     (30, "Days 15-30", "5 - Day 15-30"), (31, "30+ Days", "6 - 30+ Days"), (None, "30+ Days", "6 - 30+ Days")],
)
def test_timeframes(spark, lag, adoption, upgrade):
    assert one(spark, labels.adoption_timeframe(F.col("x")), "x long", (lag,)) == adoption
    assert one(spark, labels.upgrade_timeframe(F.col("x")), "x long", (lag,)) == upgrade


@pytest.mark.parametrize(
    "days, level", [(10, "Power User"), (5, "Regular User"), (2, "Occassional User"), (1, "One-Time User"), (0, "One-Time User")]
)
def test_engagement_levels(spark, days, level):
    assert one(spark, labels.engagement_level(F.col("x")), "x long", (days,)) == level


@pytest.mark.parametrize(
    "score, tier", [(70.0, "High Engagement"), (40.0, "Medium Engagement"), (0.01, "Low Engagement"), (0.0, "Dormant")]
)
def test_engagement_tiers(spark, score, tier):
    assert one(spark, labels.engagement_tier(F.col("x")), "x double", (score,)) == tier


@pytest.mark.parametrize(
    "value, band", [(-1, "Below 0"), (0, "0 to 4"), (4, "0 to 4"), (5, "5 to 9"), (99, "50 to 99"), (100, "100 or Above"), (None, "Undefined")]
)
def test_numeric_tiers(spark, value, band):
    assert one(spark, labels.numeric_tier(F.col("x"), labels.EVENT_COUNT_EDGES), "x long", (value,)) == band
