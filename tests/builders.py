"""Small raw tables built in the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from tidemark.plans.marts import Marts
from tidemark.sources.raw import RawTables
from tidemark.sources.schemas import RAW_EVENTS, RAW_SUBSCRIPTIONS, RAW_USERS


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


def raw_tables(spark: SparkSession, users, events, subs) -> RawTables:
    u = spark.createDataFrame([(i, ts(t), c, k) for i, t, c, k in users], RAW_USERS)
    e = spark.createDataFrame(
        [(i, u_, n, d, p, v, props, ts(t)) for i, u_, n, d, p, v, props, t in events], RAW_EVENTS
    )
    s = spark.createDataFrame(
        [(i, u_, p, ts(a), ts(b), None if m is None else Decimal(str(m)), st) for i, u_, p, a, b, m, st in subs],
        RAW_SUBSCRIPTIONS,
    )
    return RawTables(users=u, events=e, subscriptions=s)


def event(eid, user, name, when, variant=None):
    return (eid, user, name, "web", "free", variant, "{}", when)


def sub(sid, user, plan, price, start, end):
    return (sid, user, plan, start, end, price, "active" if end is None else "canceled")


def worked_case(spark: SparkSession, as_of="2024-05-01") -> Marts:
    """Five users who all sign up on Monday 2024-01-01, with plan changes, a gap,
    overlapping-free history and a subscription inside one month."""
    users = [(f"u{i}", "2024-01-01 00:00:00", "organic", "US") for i in range(1, 6)]
    subs = [
        sub("s1", "u1", "pro", 49, "2024-01-10 00:00:00", "2024-03-05 00:00:00"),
        sub("s2", "u1", "enterprise", 199, "2024-03-05 00:00:00", "2024-04-02 00:00:00"),
        sub("s3", "u1", "starter", 19, "2024-04-02 00:00:00", None),
        sub("s4", "u2", "pro", 49, "2024-01-20 00:00:00", "2024-02-15 00:00:00"),
        sub("s5", "u2", "pro", 49, "2024-04-10 00:00:00", None),
        sub("s6", "u3", "pro", 49, "2024-02-03 00:00:00", None),
        sub("s7", "u4", "pro", 49, "2024-02-05 00:00:00", "2024-02-25 00:00:00"),
    ]
    events = [
        event("e1", "u1", "signup", None, "A"),
        event("e2", "u1", "onboarding_completed", "2024-01-02 00:00:00"),
        event("e3", "u1", "feature_a_used", "2024-01-09 00:00:00", "A"),
        event("e4", "u1", "upgrade", "2024-01-10 00:00:00", "A"),
        event("e5", "u2", "feature_a_used", "2024-01-08 00:00:00", "B"),
        event("e6", "u2", "upgrade", "2024-01-20 00:00:00", "B"),
        event("e7", "u3", "feature_b_used", "2024-01-10 00:00:00", "A"),
    ]
    return Marts(raw_tables(spark, users, events, subs), as_of=as_of)
