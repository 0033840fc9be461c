"""Runnable streaming jobs over a folder of raw tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.jobs import source_namespace
from tidemark.plans.marts import DEFAULT_AS_OF, Marts
from tidemark.session import configure
from tidemark.sources import warehouse_root
from tidemark.sources.raw import RawTables
from tidemark.streaming.events import (
    daily_event_counts,
    read_event_stream,
    start_daily_event_counts,
    start_event_ingest,
)
from tidemark.streaming.incremental import IncrementalEventTable
from tidemark.streaming.incremental_marts import IncrementalMarts


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stream checkpoints.

    Uses ``spark.sql.streaming.checkpointLocation``, else ``spark.checkpoint.dir``, else a
    folder beside the stored tables.
    """
    for key in ("spark.sql.streaming.checkpointLocation", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    return f"{warehouse_root(spark)}/_checkpoints"


def checkpoint_for(spark: SparkSession, target: str) -> str:
    """The checkpoint of the stream writing ``target``; one checkpoint per output.

    The location is recorded inside the output (in ``_checkpoint``, which readers skip),
    so a rerun resumes the same stream, and a new or re-created output always starts a
    new checkpoint instead of resuming one that belongs to rows no longer there.
    """
    marker = f"{target.rstrip('/')}/_checkpoint"
    try:
        return spark.read.text(marker).first()[0]
    except AnalysisException:
        pass
    tag = hashlib.sha1(target.rstrip("/").encode()).hexdigest()[:12]
    location = f"{checkpoint_root(spark)}/{tag}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(location,)], "value string").coalesce(1).write.mode("errorifexists").text(marker)
    return location


def _locations(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    target = f"{warehouse_root(spark)}/{job}_{source_namespace(spark, data_dir)}"
    return target, checkpoint_for(spark, target)


def event_stream_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Consume the raw event stream into the stored event table and return the table.

    Re-running resumes from the checkpoint: only files not yet consumed are read.
    """
    configure(spark)
    target = target or _locations(spark, data_dir, "stream_events")[0]
    checkpoint = checkpoint or checkpoint_for(spark, target)
    query = start_event_ingest(read_event_stream(spark, f"{data_dir}/raw_events.parquet"), target, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(target)


def streaming_daily_event_counts(
    spark: SparkSession, data_dir: str, updates: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Consume the raw event stream into daily counts and return the current report."""
    configure(spark)
    updates = updates or _locations(spark, data_dir, "stream_daily_counts")[0]
    checkpoint = checkpoint or checkpoint_for(spark, updates)
    query = start_daily_event_counts(read_event_stream(spark, f"{data_dir}/raw_events.parquet"), updates, checkpoint)
    query.awaitTermination()
    return daily_event_counts(spark.read.parquet(updates))


def incremental_fct_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the raw events into the stored event table and return it enriched.

    Run it whenever events have arrived: those already stored are skipped, and every event
    gets the context of the present users and subscriptions.
    """
    configure(spark)
    marts = Marts.from_dir(spark, data_dir)
    target = target or f"{warehouse_root(spark)}/events_incremental_{source_namespace(spark, data_dir)}"
    table = IncrementalEventTable(spark, target)
    table.merge(marts.raw.events)
    return table.enriched(marts.users, marts.subscriptions)


def apply_to_marts(spark: SparkSession, batches: list[RawTables], root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply batches of raw rows to the marts stored under ``root`` and return the users with their activity.

    The retention reports follow once all batches are in.
    """
    configure(spark)
    marts = IncrementalMarts(spark, root, as_of)
    for batch in batches:
        marts.apply(batch)
    marts.refresh_retention()
    return marts.users_with_activity()
