"""Streaming ingest of raw events and streaming daily counts.

Late rows are accepted however late they are, so neither job can use a watermark to
expire state: de-duplication keeps every event id seen, and the daily counts keep one
state row per (date, event name, user).  Both are partitioned across the shuffle
partitions; on a cluster run them with the RocksDB state store, which keeps state on
local disk with checkpoints in the shared checkpoint folder.

Restarts are safe: the ingest writes through the file sink, whose commit log makes each
micro-batch land exactly once, and the counts write each micro-batch's updated rows
under its batch id, so a replayed batch rewrites identical rows that reading
de-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.staging import stg_events
from tidemark.sources.paths import is_folder
from tidemark.sources.schemas import RAW_EVENTS


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw events as a stream from a folder of Parquet files, or from one Parquet file.

    New files dropped into the folder are picked up in the order they arrive.
    """
    reader = spark.readStream.schema(RAW_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source.rstrip("/")
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_event_ingest(
    events: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stage the stream, drop replayed deliveries by ``event_id`` and append to ``target``."""
    staged = stg_events(events).dropDuplicates(["event_id"])
    writer = (
        staged.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_daily_event_counts(
    events: DataFrame, updates: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain per-(date, event name, user) event counts from the stream.

    Each micro-batch's updated counts are appended under ``updates`` tagged with the
    batch id; :func:`daily_event_counts` turns them into the daily report.
    """
    staged = (
        stg_events(events)
        .where(F.col("event_at").isNotNull())
        .select("event_id", "user_id", F.to_date("event_at").alias("event_date"), "event_name")
        .dropDuplicates(["event_id"])
    )
    per_user = staged.groupBy("event_date", "event_name", "user_id").agg(F.count(F.lit(1)).alias("events"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(updates)

    writer = (
        per_user.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def daily_event_counts(updates: DataFrame) -> DataFrame:
    """Events and distinct users per date and event name from the per-user updates.

    The latest batch's count of each (date, name, user) is its current total.
    """
    current = updates.groupBy("event_date", "event_name", "user_id").agg(
        F.max_by("events", "batch_id").alias("events")
    )
    return current.groupBy("event_date", "event_name").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("users")
    )
