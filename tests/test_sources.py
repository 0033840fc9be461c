"""Round trips and load semantics of the readers and writers, in fresh folders."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.frames import assert_same_multiset
from tidemark.plans import jobs
from tidemark.sources import (
    RAW_EVENTS,
    audited_append,
    create_if_absent,
    csv_export,
    csv_ingest,
    old_versions,
    publish_table,
    read_raw,
    warehouse_root,
)


def fresh(scratch):
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


def awkward_events(spark):
    # Made-up events whose text is hard to carry through CSV.
    rows = [
        ("e1", "u1", "signup", "web", "free", "A", '{"source": "ads, \\"brand\\"", "note": "a\\nb"}', dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
        ("e2", "u1", " Feature_A_Used\t", "web ", None, "b", "line one\nline two, with comma", dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
        ("e3", None, "cancel", "", "pro", "A ", "Kündigung — zu teuer ￥", None),
        ("e3", None, "cancel", "", "pro", "A ", "Kündigung — zu teuer ￥", None),
        ("e4", "u2", " upgrade ", "mobile", "pro", None, None, dt.datetime(2025, 12, 31, 12, 0)),
        ("e5", "u2", "page_viewed", "tablet", "free", "B", '"quoted"', dt.datetime(2024, 6, 1)),
    ]
    return spark.createDataFrame(rows, RAW_EVENTS)


def test_csv_round_trip_is_exact(spark, scratch):
    events = awkward_events(spark)
    path = os.path.join(fresh(scratch), "export")
    csv_export(events, path)
    back = csv_ingest(spark, path, RAW_EVENTS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, events.collect()), key=repr)
    first_lines = [open(os.path.join(path, f), encoding="utf-8").readline().strip() for f in os.listdir(path) if f.endswith(".csv")]
    assert first_lines and all(line == ",".join(RAW_EVENTS.fieldNames()) for line in first_lines)


def test_csv_export_of_the_raw_table_reads_back_every_row(spark):
    got = jobs.csv_export(spark, data_dir("sf0.001"))
    raw = read_raw(spark, data_dir("sf0.001"), "raw_events")
    assert_same_multiset(got, raw)


def test_create_if_absent_stores_once(spark, scratch):
    path = os.path.join(fresh(scratch), "t")
    first = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    assert create_if_absent(first, path).count() == 3
    second = spark.createDataFrame([(9,)], "x int")
    assert sorted(r.x for r in create_if_absent(second, path).collect()) == [1, 1, 2]


def test_an_interrupted_load_does_not_count_as_stored(spark, scratch):
    path = os.path.join(fresh(scratch), "t")
    os.makedirs(os.path.join(path, "_temporary", "0"))
    os.makedirs(os.path.join(path, "v20240101T000000000000-interrupted"))
    assert create_if_absent(spark.createDataFrame([(1,), (2,)], "x int"), path).count() == 2


def test_raw_ingest_rerun_reports_the_stored_rows(spark, scratch):
    root = fresh(scratch)
    once = {r.table_name: r.rows_stored for r in jobs.raw_ingest(spark, data_dir("sf0.001"), root).collect()}
    twice = {r.table_name: r.rows_stored for r in jobs.raw_ingest(spark, data_dir("sf0.01"), root).collect()}
    assert once == twice
    assert once["raw_events"] == read_raw(spark, data_dir("sf0.001"), "raw_events").count()


def test_row_count_drift_flags_a_shrinking_table(spark, scratch):
    root = fresh(scratch)
    jobs.raw_ingest(spark, data_dir("sf0.01"), root)
    drift = {r.table_name: r for r in jobs.row_count_drift(spark, data_dir("sf0.001"), root).collect()}
    assert all(r.flagged and r.drop_pct > 10 for r in drift.values())
    same = {r.table_name: r for r in jobs.row_count_drift(spark, data_dir("sf0.01"), root).collect()}
    assert all(r.drop_pct == 0.0 and not r.flagged for r in same.values())
    given = dict.fromkeys(same, 10**6)
    told = {r.table_name: r for r in jobs.row_count_drift(spark, data_dir("sf0.01"), root, previous_rows=given).collect()}
    assert all(r.previous_rows == 10**6 and r.flagged for r in told.values())
    never = {r.table_name: r for r in jobs.row_count_drift(spark, data_dir("sf0.01"), fresh(scratch)).collect()}
    assert all(r.previous_rows == 0 and r.drop_pct is None and not r.flagged for r in never.values())


def test_row_count_drift_compares_with_the_latest_load(spark, scratch):
    root = fresh(scratch)
    jobs.raw_ingest(spark, data_dir("sf0.001"), root)
    jobs.raw_ingest(spark, data_dir("sf0.01"), root)
    drift = jobs.row_count_drift(spark, data_dir("sf0.001"), root).collect()
    assert all(r.flagged for r in drift)


def test_audited_append_job_reports_its_rows(spark, scratch):
    target = os.path.join(fresh(scratch), "events")
    batch = jobs.audited_append(spark, data_dir("sf0.001"), target=target)
    assert jobs.last_load_counts(spark, f"{target}_log") == {"raw_events": batch.count()}


def test_audited_append_keeps_earlier_batches(spark, scratch):
    target = os.path.join(fresh(scratch), "events")
    events = awkward_events(spark)
    batch, n = audited_append(events, target, "2026-01-02 00:00:00")
    assert n == 6 == batch.count()
    _, n2 = audited_append(events, target, "2026-01-03 00:00:00")
    assert n2 == 6
    stored = spark.read.parquet(target)
    stamps = {r.loaded_at: r.n for r in stored.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert stamps == {dt.datetime(2026, 1, 2): 6, dt.datetime(2026, 1, 3): 6}


def test_publish_table_replaces_what_readers_see_without_touching_old_versions(spark, scratch):
    root = fresh(scratch)
    v1 = publish_table(spark.createDataFrame([(1,)], "x int"), "numbers", root)
    v2 = publish_table(spark.createDataFrame([(2,), (3,)], "x int"), "numbers", root)
    assert sorted(r.x for r in spark.table("numbers").collect()) == [2, 3]
    assert v2.count() == 2 and len(os.listdir(os.path.join(root, "numbers"))) == 2
    assert v1.count() == 1
    assert spark.newSession().table("numbers").count() == 2
    assert len(old_versions(spark, "numbers", root)) == 1


def test_a_cluster_may_keep_its_warehouse_in_a_mounted_folder(spark, monkeypatch):
    session = spark.newSession()  # without the warehouse folder of the other tests
    monkeypatch.setattr(session.sparkContext, "master", "spark://cluster:7077")
    assert warehouse_root(session) == session.conf.get("spark.sql.warehouse.dir").rstrip("/")


def test_raw_tables_keep_declared_types(spark):
    subs = read_raw(spark, data_dir("sf0.001"), "raw_subscriptions")
    types = dict(subs.dtypes)
    assert types["monthly_revenue"] == "decimal(18,2)" and types["start_date"] == "timestamp_ntz"
    assert isinstance(subs.where(F.col("monthly_revenue").isNotNull()).first().monthly_revenue, Decimal)
