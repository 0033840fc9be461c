"""A small case worked out by hand, covering each mart's rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.builders import worked_case
from tidemark.operators import experiments, revenue, users
from tidemark.operators.staging import distinct_subscriptions, stg_subscriptions


@pytest.fixture(scope="module")
def marts(spark):
    return worked_case(spark)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_snapshot_has_nine_rows_and_none_for_a_subscription_within_one_month(marts):
    rows = marts.fct_mrr_by_month.collect()
    assert len(rows) == 9
    assert not [r for r in rows if r.subscription_id == "s7"]
    counts = {}
    for r in rows:
        counts[r.subscription_id] = counts.get(r.subscription_id, 0) + 1
    assert counts == {"s1": 2, "s2": 1, "s3": 1, "s4": 1, "s5": 1, "s6": 3}


def test_movement_report(marts):
    rows = by(marts.rpt_mrr_movements, "month_date")
    assert sorted(rows) == [dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    feb, mar, apr = rows[dt.date(2024, 2, 1)], rows[dt.date(2024, 3, 1)], rows[dt.date(2024, 4, 1)]
    assert (feb.new_mrr, feb.churned_mrr, feb.retained_mrr, feb.prior_month_mrr, feb.total_mrr) == (49, 49, 49, 98, 98)
    assert (feb.total_customers, feb.reactivated_customers) == (3, 1)
    assert (mar.expansion_mrr, mar.retained_mrr, mar.prior_month_mrr, mar.total_mrr, mar.total_customers) == (150, 49, 98, 248, 2)
    assert (apr.new_mrr, apr.contraction_mrr, apr.retained_mrr, apr.prior_month_mrr, apr.total_mrr) == (49, 180, 49, 248, 117)
    assert (apr.total_customers, apr.reactivated_customers) == (3, 1)
    for r in rows.values():
        assert r.prior_month_mrr + r.net_mrr_change == r.total_mrr


def test_strict_reactivation_needs_earlier_revenue(marts):
    rows = by(revenue.rpt_mrr_movements(marts.fct_mrr_by_month, strict_reactivation=True), "month_date")
    assert rows[dt.date(2024, 2, 1)].reactivated_customers == 0
    assert rows[dt.date(2024, 4, 1)].reactivated_customers == 1


def test_dense_grid_agrees_with_sparse_report(marts):
    dense = revenue.mrr_user_movements(marts.fct_mrr_by_month).where(F.col("movement_type") != "inactive")
    sparse = revenue.active_mrr_movements(marts.fct_mrr_by_month)
    assert sorted(map(tuple, dense.collect())) == sorted(map(tuple, sparse.collect()))
    assert revenue.mrr_user_movements(marts.fct_mrr_by_month).count() == 3 * 3


def test_lifecycle_stages(marts, spark):
    stages = {r.user_id: r.user_lifecycle_stage for r in marts.dim_users.collect()}
    assert stages == {"u1": "active", "u2": "active", "u3": "active", "u4": "churned", "u5": "other"}
    labelled = users.dim_users(marts.users, marts.events, marts.subscriptions, "2024-05-01", label_never_subscribed=True)
    assert {r.user_id: r.user_lifecycle_stage for r in labelled.collect()}["u5"] == "never_subscribed"
    u5 = by(marts.dim_users, "user_id")["u5"]
    assert u5.total_events is None and u5.is_currently_subscribed is None
    assert (u5.total_subscriptions, u5.total_churns, float(u5.lifetime_revenue_usd)) == (0, 0, 0.0)


def test_point_in_time_join_includes_start_and_excludes_end(marts):
    matched = {r.event_id: r.subscription_id for r in marts.fct_events.collect()}
    assert matched == {"e1": None, "e2": None, "e3": None, "e4": "s1", "e5": None, "e6": "s4", "e7": None}


def test_overlapping_subscriptions_repeat_an_event_unless_latest_is_asked(spark, marts):
    extra = distinct_subscriptions(
        stg_subscriptions(
            spark.createDataFrame(
                [("s8", "u1", "pro", dt.datetime(2024, 1, 5), None, None, "active")],
                marts.raw.subscriptions.schema,
            )
        )
    )
    subs = marts.subscriptions.unionByName(extra)
    all_rows = users.fct_events(marts.events_full, marts.users, subs).where(F.col("event_id") == "e4")
    assert sorted(r.subscription_id for r in all_rows.collect()) == ["s1", "s8"]
    latest = users.fct_events(marts.events_full, marts.users, subs, on_overlap="latest").where(F.col("event_id") == "e4")
    assert [r.subscription_id for r in latest.collect()] == ["s1"]


def test_lifetime_value_adds_each_price_once(marts):
    rows = by(marts.rpt_customer_ltv, "user_id")
    assert (float(rows["u1"].ltv), rows["u1"].lifetime_months, rows["u1"].arpu) == (267.0, 4, 66.75)
    assert (rows["u4"].lifetime_months, rows["u4"].arpu) == (0, 49.0)
    accrued = by(revenue.rpt_customer_ltv(marts.users, marts.subscriptions, "2024-05-01", mrr=marts.fct_mrr_by_month), "user_id")
    assert float(accrued["u1"].ltv) == 49 * 2 + 199 + 19


def test_upgrade_timing_and_alphabetical_first_plan(marts):
    u1 = by(marts.rpt_upgrade_analysis, "user_id")["u1"]
    assert (u1.days_to_upgrade, u1.first_plan, u1.upgrade_timeframe) == (9, "enterprise", "4 - Day 8-14")
    assert (u1.onboarding_completed_before_upgrade, u1.feature_a_used_before_upgrade) == (1, 1)


def test_retention_grid_counts_week_zero_actives(marts):
    cohorts = marts.rpt_retention_cohorts.collect()
    assert len(cohorts) == 1
    row = cohorts[0]
    assert (row.cohort_size, row.week_0_pct, row.week_1_pct, row.week_2_pct) == (1, 100.0, 300.0, 100.0)
    assert all(row[f"week_{n}_pct"] is None for n in range(3, 13))


def test_activation_scores(marts):
    scores = {r.user_id: r.activation_score for r in marts.rpt_activation_funnel.collect()}
    assert scores == {"u1": 4, "u2": 3, "u3": 2, "u4": 0, "u5": 0}
    u4 = by(marts.rpt_activation_funnel, "user_id")["u4"]
    assert u4.completed_signup is None and u4.completed_onboarding is False


def test_engagement_scores(marts):
    rows = by(marts.rpt_user_engagement_score, "user_id")
    assert {k: round(v.engagement_score, 2) for k, v in rows.items()} == {
        "u1": 36.99, "u2": 44.66, "u3": 22.33, "u4": 0.0, "u5": 0.0
    }
    assert rows["u1"].total_events_l30d == 1
    assert rows["u2"].activity_status == "WAU" and rows["u1"].activity_status == "MAU"


def test_experiment_results(marts):
    rows = by(marts.rpt_experiment_results, "conversion_event")
    assert sorted(rows) == ["feature_a_used", "feature_b_used", "upgrade"]
    for goal in ("feature_a_used", "upgrade"):
        r = rows[goal]
        assert (r.a_conversion_rate, r.b_conversion_rate, r.winner) == (0.5, 1.0, "B")
        assert math.isclose(r.z_score, 1.414214, abs_tol=1e-6)
    b = rows["feature_b_used"]
    assert (b.a_conversion_rate, b.b_conversion_rate, b.b_converted_users, b.winner) == (0.5, 0.0, 0, "A")


def test_assignment_counts_its_own_event_as_a_conversion(marts):
    conv = {(r.user_id, r.conversion_event): r.days_to_conversion for r in marts.fct_experiment_conversions.collect()}
    assert conv[("u1", "feature_a_used")] == 0
    assert ("u1", "onboarding_completed") not in conv


def test_two_proportion_test_alone(spark):
    arms = spark.createDataFrame([(0.10, 1000, 0.13, 1000)], "a_conversion_rate double, a_total_users long, b_conversion_rate double, b_total_users long")
    r = experiments.two_proportion_test(arms).collect()[0]
    assert math.isclose(r.pooled_standard_error, 0.014251, abs_tol=1e-6)
    assert math.isclose(r.z_score, 2.105069, abs_tol=1e-6)
    assert math.isclose(r.ci_lower, 0.002067, abs_tol=1e-6) and math.isclose(r.ci_upper, 0.057933, abs_tol=1e-6)
    assert r.is_statistically_significant and r.winner == "B"


def test_zero_error_is_not_significant(spark):
    arms = spark.createDataFrame([(0.0, 30, 0.0, 30)], "a_conversion_rate double, a_total_users long, b_conversion_rate double, b_total_users long")
    r = experiments.two_proportion_test(arms).collect()[0]
    assert r.z_score is None and r.is_statistically_significant is False and r.winner == "Tie"


def test_unfilled_arms_land_on_a_goal_without_name(marts):
    rates = experiments.variant_conversion_rates(marts.assignments, marts.fct_experiment_conversions, fill_empty_arms=False)
    rows = {r.conversion_event: r for r in experiments.rpt_experiment_results(rates).collect()}
    assert sorted(rows, key=str) == sorted(["feature_a_used", "feature_b_used", "upgrade", None], key=str)
    b = rows["feature_b_used"]
    assert b.b_conversion_rate is None and b.winner == "Tie" and b.a_conversion_rate == 0.5
    assert rows[None].a_total_users is None and rows[None].b_total_users == 1
    assert math.isclose(rows["upgrade"].z_score, 1.414214, abs_tol=1e-6)
