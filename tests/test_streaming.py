"""Streams resume after a stop without losing or doubling rows, and the incremental
merge equals a full rebuild."""

import os
import re
import tempfile

from pyspark.sql import functions as F

from tests.builders import event, raw_tables, sub
from tests.conftest import data_dir
from tests.frames import assert_same_multiset
from tests.test_plans import plan_text
from tidemark.operators.staging import distinct_events, stg_events
from tidemark.plans.jobs import source_namespace
from tidemark.plans.marts import Marts
from tidemark.sources import read_raw
from tidemark.streaming import incremental
from tidemark.streaming import jobs as stream_jobs
from tidemark.streaming import (
    IncrementalEventTable,
    daily_event_counts,
    read_event_stream,
    start_daily_event_counts,
    start_event_ingest,
)


def delivered_in_files(spark, folder, events, parts):
    """Write the events as numbered files in ``folder``, one file per slice of event time."""
    bounds = ["2024-07-01", "2025-01-01", "2025-07-01"]
    t = F.col("event_timestamp")
    slices = [events.where(t < F.lit(bounds[0]).cast("timestamp_ntz"))]
    for lo, hi in zip(bounds, bounds[1:]):
        slices.append(events.where((t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))))
    slices.append(events.where((t >= F.lit(bounds[-1]).cast("timestamp_ntz")) | t.isNull()))
    # A late replay: the first slice delivered again at the end.
    slices.append(slices[0])
    for i, part in enumerate(slices[:parts]):
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch_{i:02d}"))


def land(written, names, landing):
    """Hard-link the written files of ``names`` into the folder the stream watches."""
    for name in names:
        for f in os.listdir(os.path.join(written, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(written, name, f), os.path.join(landing, f"{name}-{f}"))


def test_ingest_resumes_after_a_stop(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    raw = read_raw(spark, data_dir("sf0.01"), "raw_events")
    written, landing = os.path.join(root, "written"), os.path.join(root, "landing")
    os.makedirs(written)
    os.makedirs(landing)
    delivered_in_files(spark, written, raw, 5)
    target, checkpoint = os.path.join(root, "events"), os.path.join(root, "cp")
    names = sorted(os.listdir(written))
    first, rest = names[:2], names[2:]
    land(written, first, landing)
    q = start_event_ingest(read_event_stream(spark, landing, max_files_per_trigger=1), target, checkpoint)
    q.awaitTermination()
    partial = spark.read.parquet(target).count()
    land(written, rest, landing)
    q = start_event_ingest(read_event_stream(spark, landing, max_files_per_trigger=1), target, checkpoint)
    q.awaitTermination()
    got = spark.read.parquet(target)
    expected = distinct_events(stg_events(raw))
    assert 0 < partial < got.count()
    assert got.count() == got.select("event_id").distinct().count() == expected.count()
    assert_same_multiset(got, expected)
    q = start_event_ingest(read_event_stream(spark, landing), target, checkpoint)
    q.awaitTermination()
    assert spark.read.parquet(target).count() == expected.count()


def test_daily_counts_resume_and_count_late_rows_in_their_day(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    raw = read_raw(spark, data_dir("sf0.01"), "raw_events")
    written, landing = os.path.join(root, "written"), os.path.join(root, "landing")
    os.makedirs(written)
    os.makedirs(landing)
    delivered_in_files(spark, written, raw, 5)
    updates, checkpoint = os.path.join(root, "updates"), os.path.join(root, "cp")
    names = sorted(os.listdir(written))
    for step in (names[:3], names[3:]):
        land(written, step, landing)
        q = start_daily_event_counts(read_event_stream(spark, landing, max_files_per_trigger=1), updates, checkpoint)
        q.awaitTermination()
    got = {(r.event_date, r.event_name): (r.events, r.users) for r in daily_event_counts(spark.read.parquet(updates)).collect()}
    staged = stg_events(raw).where(F.col("event_at").isNotNull())
    expected = {
        (r.d, r.event_name): (r.events, r.users)
        for r in staged.groupBy(F.to_date("event_at").alias("d"), "event_name")
        .agg(F.countDistinct("event_id").alias("events"), F.countDistinct("user_id").alias("users"))
        .collect()
    }
    assert got == expected


def test_incremental_merge_equals_a_full_rebuild(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    marts = Marts.from_dir(spark, data_dir("sf0.01"))
    table = IncrementalEventTable(spark, os.path.join(root, "fct"))
    t = F.col("event_timestamp")
    raw = marts.raw.events
    early = raw.where(t < F.lit("2025-01-01").cast("timestamp_ntz"))
    late = raw.where((t >= F.lit("2025-01-01").cast("timestamp_ntz")) | t.isNull())
    assert table.merge(late) > 0
    assert table.merge(early) > 0
    assert table.merge(late) == 0
    assert_same_multiset(table.enriched(marts.users, marts.subscriptions), marts.fct_events)


def test_merge_reads_only_times_to_find_the_months_of_a_batch(spark, tmp_path, monkeypatch):
    searched, months_of = [], incremental.months_of
    monkeypatch.setattr(incremental, "months_of", lambda rows: searched.append(rows) or months_of(rows))
    raw = read_raw(spark, data_dir("sf0.001"), "raw_events")
    table = IncrementalEventTable(spark, str(tmp_path / "events"))
    assert table.merge(raw.limit(0)) == 0
    assert table.merge(raw) == distinct_events(stg_events(raw)).count()
    assert not searched  # nothing was stored yet
    assert table.merge(raw.union(raw)) == 0
    assert [re.findall("ReadSchema: (.*)", plan_text(rows)) for rows in searched] == [["struct<event_timestamp:timestamp_ntz>"] * 2]


def test_merged_events_follow_later_changes_of_subscriptions(spark, scratch):
    # Made-up records: the subscription ends after its event was merged.
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    users = [("u1", "2024-01-01 00:00:00", "organic", "US")]
    first, second = (event("e1", "u1", "upgrade", "2024-01-10 00:00:00"), event("e2", "u1", "cancel", "2024-03-01 00:00:00"))
    before = Marts(raw_tables(spark, users, [first], [sub("s1", "u1", "pro", 49, "2024-01-10 00:00:00", None)]))
    ended = sub("s1", "u1", "pro", 49, "2024-01-10 00:00:00", "2024-03-01 00:00:00")
    after = Marts(raw_tables(spark, users, [first, second], [ended]))
    table = IncrementalEventTable(spark, os.path.join(root, "fct"))
    assert table.merge(before.raw.events) == 1
    assert table.merge(after.raw.events) == 1
    got = table.enriched(after.users, after.subscriptions)
    assert_same_multiset(got, after.fct_events)
    assert {r.event_id: r.subscription_status for r in got.collect()} == {"e1": "canceled", "e2": None}


def test_streams_read_a_folder_given_as_a_uri(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    raw = read_raw(spark, data_dir("sf0.001"), "raw_events")
    raw.repartition(3).write.parquet(os.path.join(root, "raw_events.parquet"))
    counts = []
    for i, folder in enumerate((root, f"file://{root}")):
        target, checkpoint = os.path.join(root, f"out{i}"), os.path.join(root, f"cp{i}")
        counts.append(stream_jobs.event_stream_ingest(spark, folder, target, checkpoint).count())
    assert counts[0] == counts[1] > 0
    assert source_namespace(spark, root) == source_namespace(spark, f"file://{root}/")
