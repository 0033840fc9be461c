"""Physical plans stay in the JVM, never pair rows wholesale, and read only needed columns."""

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from tidemark.plans import jobs
from tidemark.plans.marts import MART_TABLES, Marts

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

REPORTS = MART_TABLES + ("mrr_user_movements", "variant_conversion_rates")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def marts(spark):
    return Marts.from_dir(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", REPORTS)
def test_no_pairwise_join_or_python_node(marts, name):
    text = plan_text(getattr(marts, name))
    assert not [node for node in FORBIDDEN if node in text]


def test_user_dimension_reads_only_needed_event_columns(marts):
    text = plan_text(marts.dim_users)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    event_scans = [s for s in schemas if "event_name" in s]
    assert event_scans and all("event_properties" not in s and "device_type" not in s for s in event_scans)


def test_filters_reach_the_scan(spark, marts):
    from pyspark.sql import functions as F

    text = plan_text(marts.raw.events.where(F.col("event_timestamp").isNotNull()).select("user_id"))
    assert "PushedFilters: [IsNotNull(event_timestamp)]" in text


def test_aggregates_combine_before_the_shuffle(marts):
    text = plan_text(marts.dim_users)
    assert text.count("HashAggregate") + text.count("ObjectHashAggregate") >= 4
    assert "partial_" in text


def test_movement_grid_is_neither_shuffled_nor_aggregated(marts):
    above_the_grid = plan_text(marts.mrr_user_movements).split("Generate")[0]
    assert "Exchange" not in above_the_grid and "Aggregate" not in above_the_grid


def test_latest_subscription_is_picked_without_another_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the users were many
    text = plan_text(jobs.fct_events_latest(session, data_dir("sf0.001")))
    after_the_join = text.split("SortMergeJoin")[0]
    assert "Window" in after_the_join and "Exchange" not in after_the_join


def test_activity_reads_the_events_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which shuffles are shared
    text = plan_text(Marts.from_dir(session, data_dir("sf0.001")).fct_user_activity_by_date)
    assert len(re.findall(r"ReadSchema: struct<[^>]*event_timestamp", text)) == 1
