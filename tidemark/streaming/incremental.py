"""Incremental upkeep of the event table, merged by ``event_id``.

Each batch of raw events is staged and de-duplicated, events already stored are dropped by
an anti-join on ``(event_month, event_id)`` and the rest are appended.  The table is
partitioned by event month (events without a time in a partition of their own), and the
anti-join reads only the partitions of the months the batch touches: the batch's distinct
months, bounded by the calendar, become a partition filter.

Only events are stored.  Users and subscriptions change after an event was merged, so their
context is joined on reading, and the enriched table always equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.operators.staging import distinct_events, stg_events
from tidemark.operators.users import fct_events

# Partition of events that carry no time.
UNTIMED_MONTH = dt.date(1900, 1, 1)


def event_month(at: Column | str = "event_at") -> Column:
    return F.coalesce(month_start(at), F.lit(UNTIMED_MONTH))


def months_of(rows: DataFrame) -> list[dt.date]:
    """The distinct values of ``event_month``, bounded by the calendar."""
    return [r.event_month for r in rows.select("event_month").distinct().collect()]


class IncrementalEventTable:
    """The event table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self) -> DataFrame | None:
        """The stored events with their ``event_month``; None before the first merge."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def in_months(self, months: list[dt.date]) -> DataFrame | None:
        """The stored events of ``months`` with their ``event_month``; None before the first merge."""
        stored = self._stored()
        return None if stored is None else stored.where(F.col("event_month").isin(months))

    def unseen(self, raw_batch: DataFrame) -> DataFrame:
        """The staged events of a batch that are not stored yet, each once, with their ``event_month``."""
        staged = stg_events(raw_batch)
        arrived = distinct_events(staged).withColumn("event_month", event_month())
        stored = self._stored()
        if stored is None:
            return arrived
        # Repeats add no months, so only the times are read for them, without a shuffle of the events.
        months = months_of(staged.select(event_month().alias("event_month")))
        seen = stored.where(F.col("event_month").isin(months)).select("event_month", "event_id")
        return arrived.join(seen, ["event_month", "event_id"], "left_anti")

    def append(self, unseen: DataFrame) -> int:
        """Store events that :meth:`unseen` returned; return their number."""
        if unseen.isEmpty():
            return 0
        observed = Observation("merged_events")
        # Rebalance by month so each month gets a few well-sized files per batch; adaptive
        # execution splits a month that is too large for one file.
        unseen.observe(observed, F.count(F.lit(1)).alias("rows")).hint("rebalance", "event_month").write.mode(
            "append"
        ).partitionBy("event_month").parquet(self.path)
        return int(observed.get["rows"])

    def merge(self, raw_batch: DataFrame) -> int:
        """Merge one batch of raw events; return the number of events newly stored."""
        return self.append(self.unseen(raw_batch))

    def events(self) -> DataFrame:
        """The staged events merged so far."""
        return self.spark.read.parquet(self.path).drop("event_month")

    def enriched(self, users: DataFrame, subs: DataFrame) -> DataFrame:
        """The events with the context of the given users and subscriptions."""
        return fct_events(self.events(), users, subs)
