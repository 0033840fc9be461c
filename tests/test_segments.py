"""Worked results for reports per acquisition channel (all rows are made up for the tests)."""

from tests.builders import event, raw_tables, sub
from tidemark.operators import experiments
from tidemark.operators.analyses import ltv_by_channel
from tidemark.plans.marts import Marts


def arm(spark, size_a, size_b):
    """Assigned users of one channel, ten upgrades in arm A and fifteen in arm B."""
    users = [(f"a{i}", "A") for i in range(size_a)] + [(f"b{i}", "B") for i in range(size_b)]
    assigned = spark.createDataFrame([(u, v, "organic") for u, v in users], "user_id string, experiment_variant string, acquisition_channel string")
    goals = [(f"a{i}", "upgrade") for i in range(10)] + [(f"b{i}", "upgrade") for i in range(15)]
    return assigned, spark.createDataFrame(goals, "user_id string, conversion_event string")


def test_channels_need_thirty_users_in_both_arms(spark):
    row = experiments.rpt_experiment_results_by_channel(*arm(spark, 30, 30)).collect()
    assert len(row) == 1 and row[0].total_users == 60
    assert (row[0].a_conversion_rate, row[0].b_conversion_rate) == (10 / 30, 0.5)
    assert abs(row[0].relative_lift_pct - 50) < 1e-9
    assert experiments.rpt_experiment_results_by_channel(*arm(spark, 29, 30)).count() == 0
    assert experiments.rpt_experiment_results_by_channel(*arm(spark, 30, 29)).count() == 0


def test_rates_cover_every_goal_in_the_conversions(spark):
    users = [(f"u{i}", "2024-01-01 00:00:00", "organic", "US") for i in range(2)]
    events = [event("e1", "u0", "page_viewed", "2024-01-01 00:00:00", "A"), event("e2", "u1", "upgrade", "2024-01-02 00:00:00", "B")]
    marts = Marts(raw_tables(spark, users, events, [sub("s", "u1", "pro", 49, "2024-01-02 00:00:00", None)]))
    conversions = experiments.fct_experiment_conversions(marts.assignments, marts.events, goals=["upgrade", "page_viewed"])
    rates = experiments.variant_conversion_rates(marts.assignments, conversions)
    assert {r.conversion_event for r in rates.collect()} == {"upgrade", "page_viewed"}


def test_mean_lifetime_value_is_not_rounded(spark):
    users = [(f"u{i}", "2024-01-01 00:00:00", "organic", "US") for i in range(3)]
    subs = [sub(f"s{i}", f"u{i}", "pro", price, "2024-01-02 00:00:00", None) for i, price in enumerate((19, 19, 45.83))]
    marts = Marts(raw_tables(spark, users, [event("e1", "u0", "signup", None)], subs))
    assert abs(ltv_by_channel(marts.rpt_customer_ltv).first().avg_ltv - 83.83 / 3) < 1e-12
