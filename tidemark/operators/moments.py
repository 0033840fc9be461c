"""Events before or after a moment of each user, for users with any number of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hour(at: str) -> Column:
    """Hours from 1970 to ``at``, rounded down."""
    return F.datediff(at, F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(at)


def events_around(events: DataFrame, moments: DataFrame, at: str, before: bool = False) -> DataFrame:
    """The events of each row of ``moments`` from its time ``at`` on, or strictly before it.

    ``moments`` has one row per ``user_id``.  Returns its columns with ``event_name``,
    ``first_at`` and ``n``, the earliest time and number of some of the events; a user and name
    may have several rows, one per hour and one per event in the hour of the moment itself.
    Only that hour needs single events, so no task ever gets all events of a heavy user.
    """
    timed = events.where(F.col("event_at").isNotNull()).select("user_id", "event_name", "event_at", _hour("event_at").alias("_hour"))
    hourly = timed.groupBy("user_id", "event_name", F.col("_hour").alias("_event_hour")).agg(
        F.min("event_at").alias("first_at"), F.count("*").alias("n")
    )
    moments = moments.withColumn("_hour", _hour(at))
    columns = [c for c in moments.columns if c != "_hour"] + ["event_name", "first_at", "n"]
    other_hour = F.col("_event_hour") < F.col("_hour") if before else F.col("_event_hour") > F.col("_hour")
    same_hour = F.col("event_at") < F.col(at) if before else F.col("event_at") >= F.col(at)
    hours = moments.join(hourly, "user_id").where(other_hour)
    single = moments.join(timed, ["user_id", "_hour"]).where(same_hour)
    single = single.withColumns({"first_at": F.col("event_at"), "n": F.lit(1).cast("long")})
    return hours.select(columns).unionAll(single.select(columns))
