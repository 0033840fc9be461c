"""Laws the reports obey on real samples, and options that change documented behaviour."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import event, raw_tables, worked_case
from tests.conftest import data_dir
from tests.frames import assert_same_multiset
from tidemark.operators import analyses, conversion, experiments, product, retention, revenue, users
from tidemark.operators.moments import events_around
from tidemark.operators.retention import fct_user_activity_by_date
from tidemark.plans.marts import Marts
from tidemark.sources.raw import RawTables


@pytest.fixture(scope="module")
def marts(spark):
    return Marts.from_dir(spark, data_dir("sf0.01"))


def test_total_is_prior_plus_net(marts):
    for r in marts.rpt_mrr_movements.collect():
        assert r.prior_month_mrr + r.net_mrr_change == r.total_mrr


def test_sparse_report_equals_aggregated_dense_grid(marts):
    dense = revenue.mrr_user_movements(marts.fct_mrr_by_month).where(F.col("movement_type") != "inactive")
    sparse = revenue.active_mrr_movements(marts.fct_mrr_by_month)
    assert Counter(map(tuple, dense.collect())) == Counter(map(tuple, sparse.collect()))


def test_week_zero_is_always_full(marts):
    assert {r.week_0_pct for r in marts.rpt_retention_cohorts.collect()} == {100.0}


def test_scores_stay_in_range(marts):
    lo, hi = marts.rpt_user_engagement_score.agg(F.min("engagement_score"), F.max("engagement_score")).first()
    assert 0 <= lo <= hi <= 100


def test_swapping_arms_negates_lift_and_z(marts):
    ab = {r.conversion_event: r for r in experiments.rpt_experiment_results(marts.variant_conversion_rates).collect()}
    ba = {r.conversion_event: r for r in experiments.rpt_experiment_results(marts.variant_conversion_rates, "B", "A").collect()}
    assert ab.keys() == ba.keys()
    for goal in ab:
        assert math.isclose(ab[goal].absolute_lift, -ba[goal].absolute_lift, abs_tol=1e-12)
        if ab[goal].z_score is not None:
            assert math.isclose(ab[goal].z_score, -ba[goal].z_score, abs_tol=1e-9)


def test_repartitioning_changes_nothing(spark, marts):
    raw = marts.raw
    shuffled = Marts(RawTables(raw.users.repartition(5), raw.events.repartition(7), raw.subscriptions.repartition(3)))
    assert Counter(map(tuple, shuffled.dim_users.collect())) == Counter(map(tuple, marts.dim_users.collect()))


def test_active_user_counts_nest(marts):
    rows = analyses.active_user_trends(marts.fct_user_activity_by_date).collect()
    assert all(r.dau <= r.wau <= r.mau for r in rows)
    days = [r.activity_date for r in rows]
    assert len(days) == (days[-1] - days[0]).days + 1 == len(set(days))


def test_approximate_active_users_within_five_percent(marts):
    exact = {r.activity_date: r for r in analyses.active_user_trends(marts.fct_user_activity_by_date).collect()}
    approx = {r.activity_date: r for r in analyses.approx_active_user_trends(marts.fct_user_activity_by_date).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        for c in ("dau", "wau", "mau"):
            a, x = approx[day][c], e[c]
            assert (a == 0) if x == 0 else abs(a - x) <= 0.05 * x


def test_milestone_quantiles_match_numpy(marts):
    funnel = marts.rpt_activation_funnel.select("days_to_onboarding", "days_to_upgrade").collect()
    got = {r.milestone: r for r in analyses.milestone_quantiles(marts.rpt_activation_funnel).collect()}
    for milestone, column in (("onboarding", "days_to_onboarding"), ("upgrade", "days_to_upgrade")):
        values = np.array([r[column] for r in funnel if r[column] is not None], dtype=float)
        q = np.percentile(values, [0, 25, 50, 75, 100])
        r = got[milestone]
        assert r.users == len(values)
        assert np.allclose([r.min_days, r.p25_days, r.median_days, r.p75_days, r.max_days], q)


def test_approximate_quantiles_have_bounded_rank_error(marts):
    funnel = marts.rpt_activation_funnel.select("days_to_feature_a").collect()
    values = np.sort(np.array([r[0] for r in funnel if r[0] is not None], dtype=float))
    r = {x.milestone: x for x in analyses.approx_milestone_quantiles(marts.rpt_activation_funnel).collect()}["feature_a"]
    n = len(values)
    for q, v in ((0.25, r.p25_days), (0.5, r.median_days), (0.75, r.p75_days)):
        lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
        assert v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert (r.min_days, r.max_days, r.users) == (values[0], values[-1], n)


def test_strict_funnel_never_grows(marts):
    rows = sorted(analyses.funnel_dropoff(marts.rpt_activation_funnel).collect(), key=lambda r: r.step_order)
    assert [r.step for r in rows] == ["signup", "onboarding", "feature", "upgrade"]
    assert all(a.users >= b.users for a, b in zip(rows, rows[1:]))
    assert rows[0].dropped is None and all(r.dropped == p.users - r.users for p, r in zip(rows, rows[1:]))


def test_waterfall_ends_at_total(marts):
    totals = {r.month_date: r.total_mrr for r in marts.rpt_mrr_movements.collect()}
    steps = analyses.mrr_waterfall(marts.rpt_mrr_movements).where(F.col("step_order") == 5).collect()
    assert len(steps) == len(totals) and all(r.running_balance == totals[r.month_date] for r in steps)


def test_histogram_covers_every_user(marts):
    bins = analyses.metric_histogram(marts.rpt_user_engagement_score).collect()
    assert sum(b.users for b in bins) == marts.rpt_user_engagement_score.count()
    assert all(b.bin_start % 10 == 0 for b in bins)


def test_correlation_splits_all_users(marts):
    rows = marts.rpt_event_conversion_correlation.collect()
    users = marts.users.count()
    for event_type in {r.event_type for r in rows}:
        assert sum(r.total_users for r in rows if r.event_type == event_type) == users


def test_options_on_the_worked_case(spark):
    m = worked_case(spark)
    dense = revenue.fct_mrr_by_month(m.subscriptions, dense_months=True)
    assert dense.count() == m.fct_mrr_by_month.count()
    plans = {r.user_id: r.first_plan for r in conversion.rpt_upgrade_analysis(m.users, m.subscriptions, m.events, chronological_plan=True).collect()}
    assert plans["u1"] == "pro"
    counted = {r.user_id: r.total_events_l30d for r in product.rpt_user_engagement_score(
        m.users, m.fct_user_activity_by_date, m.events, m.dim_users, "2024-05-01", count_recent_events=True).collect()}
    assert counted["u1"] == 3
    days = retention.fct_user_activity_by_date(m.users, m.events, calendar_days=True)
    assert days.count() == m.fct_user_activity_by_date.count()
    signups = retention.rpt_retention_curves(m.fct_user_activity_by_date, m.users, denominator="signups")
    assert {r.weeks_since_cohort: r.retention_pct for r in signups.collect()} == {0: 20.0, 1: 60.0, 2: 20.0}


def test_mart_report_agrees_with_each_check_alone(marts):
    from tidemark.operators import quality
    from tidemark.plans.marts import MART_TABLES

    tables = {name: getattr(marts, name) for name in MART_TABLES}
    report = {r.check_name: (r.failures, r.status) for r in marts.mart_quality_report().collect()}
    assert len(report) == 48
    for check in quality.MART_CHECKS:
        df = tables[check.relation]
        if check.test == "unique":
            n = quality.check_unique(df, check.column).count()
        elif check.test == "not_null":
            n = quality.check_not_null(df, check.column).count()
        else:
            n = quality.check_accepted_values(df, check.column, check.values).count()
        assert report[check.name] == (n, "pass" if n == 0 else check.severity), check.name


def test_staging_report_finds_planted_faults(spark):
    from tests.builders import event, raw_tables, sub
    from tidemark.plans.marts import Marts

    # Made-up rows with a repeated event id, a NULL time, an unknown user and a bad status.
    raw = raw_tables(
        spark,
        [("u1", "2024-01-01 00:00:00", "organic", "US")],
        [event("e1", "u1", "signup", None), event("e1", "u1", "signup", None), event("e2", "ghost", "upgrade", "2024-01-02 00:00:00")],
        [sub("s1", "u1", "pro", 49, "2024-01-02 00:00:00", None)[:6] + ("expired",)],
    )
    report = {r.check_name: (r.failures, r.status) for r in Marts(raw).staging_quality_report().collect()}
    assert report["unique_stg_events_event_id"] == (1, "error")
    assert report["not_null_stg_events_event_at"] == (2, "warn")
    assert report["relationships_stg_events_user_id"] == (1, "error")
    assert report["accepted_values_stg_subscriptions_subscription_status"] == (1, "error")
    assert report["unique_stg_users_user_id"] == (0, "pass")


def test_hot_users_are_split_without_changing_results(marts):
    from tidemark.operators import users

    hot = marts.events_full.groupBy("user_id").count().where(F.col("count") > 100).count()
    assert hot >= 1
    salted = users.fct_events(marts.events_full, marts.users, marts.subscriptions, hot_user_events=100)
    assert_same_multiset(salted, marts.fct_events)


def test_heavy_users_are_split_in_activity_conversions_and_upgrades(spark, marts):
    """Splitting a user's events by hour, or over several partitions, changes no row."""
    split = fct_user_activity_by_date(marts.users, marts.events, hot_user_events=100)
    assert_same_multiset(split, marts.fct_user_activity_by_date)
    assigned = marts.assignments.select("user_id", "assigned_at")
    events = marts.events.select("user_id", "event_name", "event_at")
    for before in (False, True):
        around = events_around(marts.events, assigned, "assigned_at", before)
        got = around.groupBy("user_id", "event_name").agg(F.min("first_at").alias("first_at"), F.sum("n").alias("n"))
        side = "event_at < assigned_at" if before else "event_at >= assigned_at"
        plain = events.join(assigned, "user_id").where(side).groupBy("user_id", "event_name")
        assert_same_multiset(got, plain.agg(F.min("event_at").alias("first_at"), F.count("*").alias("n")))


def test_events_without_a_user_are_kept_beside_heavy_users(spark):
    # Made-up rows: repeated ones, and more events without a user than any user has.
    events = [event(f"e{i}", user, "signup", f"2024-01-0{i} 00:00:00") for i, user in enumerate(["u1", "u1", None, None, None], 1)]
    marts = Marts(raw_tables(spark, [("u1", "2024-01-01 00:00:00", "organic", "US"), (None, None, None, None)], events * 2, []))
    split = users.fct_events(marts.events_full, marts.users, marts.subscriptions, hot_user_events=1)
    assert sorted(r.event_id for r in split.collect()) == ["e1", "e2", "e3", "e4", "e5"]
    assert_same_multiset(split, marts.fct_events)
    active = fct_user_activity_by_date(marts.users, marts.events, hot_user_events=1)
    assert [r.user_id for r in active.collect()] == ["u1", "u1"]
    assert_same_multiset(active, marts.fct_user_activity_by_date)
