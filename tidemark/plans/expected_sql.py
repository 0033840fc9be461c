"""Reference SQL for DuckDB, written straight from each report's definition.

The SQL runs over views named ``raw_users``, ``raw_events`` and ``raw_subscriptions``
and states each result the simple way (dense grids, correlated lookups, brute-force
windows), so it can check the Spark plans, which are shaped for scale.  Each constant is
named for the result it computes.  Building blocks are common table expressions;
``with_ctes`` prefixes a final SELECT with the blocks it names, dependencies first.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-01'"


def _norm(col: str) -> str:
    return f"lower(trim({col}, ' ' || chr(160)))"


def _timeframe(lag: str, same_day: str, bands, later: str) -> str:
    parts = [f"WHEN {lag} = 0 THEN '{same_day}'"]
    parts += [f"WHEN {lag} <= {upper} THEN '{label}'" for upper, label in bands]
    return "CASE " + " ".join(parts) + f" ELSE '{later}' END"


ADOPTION_BANDS = [(1, "Day 1"), (3, "Days 2-3"), (7, "Days 4-7"), (14, "Days 8-14"), (30, "Days 15-30")]
UPGRADE_BANDS = [(1, "1 - Day 1"), (3, "2 - Days 2-3"), (7, "3 - Days 4-7"), (14, "4 - Day 8-14"), (30, "5 - Day 15-30")]

CTES: dict[str, tuple[tuple[str, ...], str]] = {
    "stg_users": ((), f"""
        SELECT user_id, signup_timestamp AS signed_up_at,
               {_norm('acquisition_channel')} AS acquisition_channel, {_norm('country')} AS country
        FROM raw_users"""),
    "stg_events": ((), f"""
        SELECT event_id, user_id, event_timestamp AS event_at, {_norm('event_name')} AS event_name,
               {_norm('device_type')} AS device_type, {_norm('plan_type')} AS plan_type,
               experiment_variant, event_properties
        FROM raw_events"""),
    "stg_subscriptions": ((), f"""
        SELECT subscription_id, user_id, start_date AS subscription_started_at,
               end_date AS subscription_ended_at, {_norm('plan')} AS plan,
               {_norm('status')} AS subscription_status, monthly_revenue AS monthly_revenue_usd,
               end_date IS NULL AS is_active, end_date IS NOT NULL AS is_churned
        FROM raw_subscriptions"""),
    "users": (("stg_users",), "SELECT DISTINCT * FROM stg_users"),
    "events": (("stg_events",), "SELECT DISTINCT * FROM stg_events"),
    "subs": (("stg_subscriptions",), "SELECT DISTINCT * FROM stg_subscriptions"),
    "dim_users": (("users", "events", "subs"), f"""
        SELECT u.user_id, u.signed_up_at, u.acquisition_channel, u.country,
               es.first_event_at, es.last_event_at, es.total_events, es.unique_event_types,
               cs.subscription_id AS current_subscription_id, cs.plan AS current_plan,
               cs.subscription_status AS current_subscription_status,
               cs.subscription_started_at AS current_subscription_started_at,
               cs.subscription_ended_at AS current_subscription_ended_at,
               cs.monthly_revenue_usd AS current_monthly_revenue_usd,
               CASE WHEN cs.user_id IS NOT NULL THEN cs.subscription_ended_at IS NULL END AS is_currently_subscribed,
               coalesce(h.n, 0)::BIGINT AS total_subscriptions,
               coalesce(h.revenue, 0)::DECIMAL(38,2) AS lifetime_revenue_usd,
               h.last_end AS last_churn_date,
               coalesce(h.churns, 0)::BIGINT AS total_churns,
               CASE WHEN cs.user_id IS NOT NULL AND cs.subscription_ended_at IS NULL THEN 'active'
                    WHEN coalesce(h.churns, 0) > 0 THEN 'churned' ELSE 'other' END AS user_lifecycle_stage,
               date_diff('day', u.signed_up_at, {AS_OF}::TIMESTAMP) AS days_since_signup,
               date_diff('day', es.last_event_at, {AS_OF}::TIMESTAMP) AS days_since_last_event
        FROM users u
        LEFT JOIN (SELECT user_id, min(event_at) AS first_event_at, max(event_at) AS last_event_at,
                          count(*) AS total_events, count(DISTINCT event_name) AS unique_event_types
                   FROM events WHERE event_at IS NOT NULL GROUP BY user_id) es USING (user_id)
        LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                          ORDER BY (subscription_ended_at IS NULL) DESC, subscription_started_at DESC,
                                   subscription_id) AS rn FROM subs) WHERE rn = 1) cs ON cs.user_id = u.user_id
        LEFT JOIN (SELECT user_id, count(*) AS n, sum(monthly_revenue_usd) AS revenue,
                          max(subscription_ended_at) AS last_end, count(subscription_ended_at) AS churns
                   FROM subs GROUP BY user_id) h ON h.user_id = u.user_id"""),
    "paid_records": (("subs",), f"""
        SELECT user_id, subscription_started_at AS started, coalesce(subscription_ended_at, TIMESTAMP '9999-01-01') AS ended
        FROM subs WHERE plan <> 'free' AND subscription_started_at < {AS_OF}
          AND (subscription_ended_at IS NULL OR subscription_ended_at > subscription_started_at)"""),
    "tenures": (("paid_records", "users"), f"""
        SELECT acquisition_channel, tenure_days, count(*) FILTER (lost) AS lost,
               (sum(count(*)) OVER (PARTITION BY acquisition_channel ORDER BY tenure_days DESC))::BIGINT AS at_risk
        FROM (SELECT user_id, u.acquisition_channel, stop <= {AS_OF} AS lost,
                     date_diff('day', first, least(stop, {AS_OF}::TIMESTAMP)) AS tenure_days
              FROM (SELECT p.user_id, (SELECT min(started) FROM paid_records f WHERE f.user_id = p.user_id) AS first, min(p.ended) AS stop
                    FROM paid_records p
                    WHERE NOT EXISTS (SELECT 1 FROM paid_records o WHERE o.user_id = p.user_id AND o.started <= p.ended AND o.ended > p.ended)
                    GROUP BY p.user_id) LEFT JOIN users u USING (user_id))
        GROUP BY 1, 2"""),
    "revenue_since_assignment": (("fct_experiments_assignments", "fct_mrr_by_month"), """
        SELECT a.user_id, a.experiment_variant AS arm, a.acquisition_channel,
               coalesce((SELECT sum(mrr) FROM fct_mrr_by_month m WHERE m.user_id = a.user_id
                          AND m.month_date >= date_trunc('month', a.assigned_at)), 0)::DOUBLE AS revenue
        FROM fct_experiments_assignments a WHERE a.experiment_variant IN ('A', 'B')"""),
    "fct_events": (("users", "events", "subs"), """
        SELECT e.event_id, e.user_id, e.event_at, e.event_name, e.device_type, e.plan_type,
               e.experiment_variant, e.event_properties, u.signed_up_at, u.acquisition_channel, u.country,
               s.subscription_id, s.plan AS subscription_plan, s.subscription_status,
               s.subscription_started_at, s.subscription_ended_at, s.monthly_revenue_usd,
               date_diff('day', u.signed_up_at, e.event_at) AS days_since_signup
        FROM events e
        LEFT JOIN users u ON u.user_id = e.user_id
        LEFT JOIN subs s ON s.user_id = e.user_id AND s.subscription_started_at <= e.event_at
                        AND (s.subscription_ended_at IS NULL OR e.event_at < s.subscription_ended_at)"""),
    "spine": (("subs",), """
        SELECT date_trunc('month', subscription_started_at)::DATE AS m FROM subs
        UNION
        SELECT date_trunc('month', subscription_ended_at)::DATE FROM subs WHERE subscription_ended_at IS NOT NULL"""),
    "fct_mrr_by_month": (("subs", "spine"), """
        SELECT sp.m AS month_date, s.user_id, s.subscription_id, s.plan, s.monthly_revenue_usd AS mrr,
               date_diff('month', date_trunc('month', s.subscription_started_at)::DATE, sp.m) AS subscription_age_months,
               sp.m = date_trunc('month', s.subscription_started_at)::DATE AS is_first_month,
               s.subscription_ended_at IS NULL AS is_active_subscription
        FROM subs s JOIN spine sp
          ON sp.m >= date_trunc('month', s.subscription_started_at)::DATE
         AND (s.subscription_ended_at IS NULL OR sp.m < date_trunc('month', s.subscription_ended_at)::DATE)
        WHERE s.plan <> 'free'"""),
    "mrr_grid": (("fct_mrr_by_month",), """
        SELECT gu.user_id, gm.month_date, gm.idx, coalesce(um.mrr, 0)::DECIMAL(38,2) AS mrr
        FROM (SELECT DISTINCT user_id FROM fct_mrr_by_month) gu
        CROSS JOIN (SELECT month_date, row_number() OVER (ORDER BY month_date) AS idx
                    FROM (SELECT DISTINCT month_date FROM fct_mrr_by_month)) gm
        LEFT JOIN (SELECT user_id, month_date, sum(coalesce(mrr, 0)) AS mrr
                   FROM fct_mrr_by_month GROUP BY 1, 2) um
          ON um.user_id = gu.user_id AND um.month_date = gm.month_date"""),
    "mrr_user_movements": (("mrr_grid",), """
        SELECT month_date, user_id, mrr_this_month, mrr_last_month,
               (mrr_this_month - mrr_last_month)::DECIMAL(38,2) AS mrr_change,
               CASE WHEN mrr_last_month = 0 AND mrr_this_month > 0 THEN 'new'
                    WHEN mrr_last_month > 0 AND mrr_this_month = 0 THEN 'churn'
                    WHEN mrr_last_month > 0 AND mrr_this_month > mrr_last_month THEN 'expansion'
                    WHEN mrr_this_month > 0 AND mrr_this_month < mrr_last_month THEN 'contraction'
                    WHEN mrr_this_month = mrr_last_month AND mrr_last_month > 0 THEN 'retained'
                    ELSE 'inactive' END AS movement_type,
               coalesce(mrr_last_month = 0 AND mrr_this_month > 0
                        AND prev_month = (month_date - INTERVAL 1 MONTH)::DATE, false) AS is_reactivation
        FROM (SELECT g.month_date, g.user_id, g.mrr AS mrr_this_month, p.mrr AS mrr_last_month,
                     p.month_date AS prev_month
              FROM mrr_grid g JOIN mrr_grid p ON p.user_id = g.user_id AND p.idx = g.idx - 1)"""),
    "rpt_mrr_movements": (("mrr_user_movements",), """
        SELECT month_date, new_customers, expansion_customers, contraction_customers, churned_customers,
               retained_customers, reactivated_customers,
               new_customers + expansion_customers + contraction_customers + churned_customers
                 + retained_customers AS total_customers,
               new_mrr, expansion_mrr, contraction_mrr, churned_mrr, retained_mrr, total_mrr, prior_month_mrr,
               (new_mrr + expansion_mrr - contraction_mrr - churned_mrr)::DECIMAL(38,2) AS net_mrr_change,
               CASE WHEN prior_month_mrr > 0 THEN (new_mrr + expansion_mrr - contraction_mrr - churned_mrr)::DOUBLE
                    / prior_month_mrr::DOUBLE * 100 END AS mrr_growth_rate,
               CASE WHEN prior_month_mrr > 0 THEN churned_mrr::DOUBLE / prior_month_mrr::DOUBLE * 100 END AS churn_rate
        FROM (SELECT month_date,
                     count(DISTINCT user_id) FILTER (WHERE movement_type = 'new') AS new_customers,
                     count(DISTINCT user_id) FILTER (WHERE movement_type = 'expansion') AS expansion_customers,
                     count(DISTINCT user_id) FILTER (WHERE movement_type = 'contraction') AS contraction_customers,
                     count(DISTINCT user_id) FILTER (WHERE movement_type = 'churn') AS churned_customers,
                     count(DISTINCT user_id) FILTER (WHERE movement_type = 'retained') AS retained_customers,
                     count(DISTINCT user_id) FILTER (WHERE is_reactivation) AS reactivated_customers,
                     sum(CASE WHEN movement_type = 'new' THEN mrr_this_month ELSE 0 END)::DECIMAL(38,2) AS new_mrr,
                     sum(CASE WHEN movement_type = 'expansion' THEN mrr_change ELSE 0 END)::DECIMAL(38,2) AS expansion_mrr,
                     sum(CASE WHEN movement_type = 'contraction' THEN abs(mrr_change) ELSE 0 END)::DECIMAL(38,2) AS contraction_mrr,
                     sum(CASE WHEN movement_type = 'churn' THEN mrr_last_month ELSE 0 END)::DECIMAL(38,2) AS churned_mrr,
                     sum(CASE WHEN movement_type = 'retained' THEN mrr_this_month ELSE 0 END)::DECIMAL(38,2) AS retained_mrr,
                     sum(mrr_this_month)::DECIMAL(38,2) AS total_mrr,
                     sum(mrr_last_month)::DECIMAL(38,2) AS prior_month_mrr
              FROM mrr_user_movements WHERE movement_type <> 'inactive' GROUP BY month_date)"""),
    "rpt_customer_ltv": (("users", "subs"), f"""
        SELECT u.user_id, u.signed_up_at, date_trunc('month', u.signed_up_at)::DATE AS cohort_month,
               u.acquisition_channel, u.country, p.first_start AS first_subscription_date,
               p.last_end AS last_subscription_end_date, p.lifetime AS lifetime_months,
               p.n AS total_subscriptions, p.revenue::DECIMAL(38,2) AS total_revenue,
               p.mean_price::DOUBLE AS avg_monthly_revenue, p.revenue::DECIMAL(38,2) AS ltv,
               CASE WHEN p.lifetime > 0 THEN p.revenue::DOUBLE / p.lifetime ELSE p.revenue::DOUBLE END AS arpu,
               p.any_open AS is_currently_active, p.any_ended AS has_churned,
               date_diff('day', u.signed_up_at, p.first_start) AS days_to_first_subscription
        FROM users u JOIN (
            SELECT *, date_diff('month', first_start,
                                CASE WHEN any_open THEN {AS_OF}::TIMESTAMP ELSE last_end END) AS lifetime
            FROM (SELECT user_id, min(subscription_started_at) AS first_start,
                         max(subscription_ended_at) AS last_end, count(DISTINCT subscription_id) AS n,
                         sum(monthly_revenue_usd) AS revenue, avg(monthly_revenue_usd) AS mean_price,
                         bool_or(subscription_ended_at IS NULL) AS any_open,
                         bool_or(subscription_ended_at IS NOT NULL) AS any_ended
                  FROM subs WHERE plan <> 'free' GROUP BY user_id)) p USING (user_id)"""),
    "fct_user_activity_by_date": (("users", "events"), """
        SELECT a.user_id, a.event_at AS user_activity_date,
               date_trunc('week', u.signed_up_at)::DATE AS cohort_week,
               date_trunc('month', u.signed_up_at)::DATE AS cohort_month,
               u.acquisition_channel, u.country, u.signed_up_at,
               date_diff('day', u.signed_up_at, a.event_at) AS days_since_signup,
               (date_diff('day', date_trunc('week', u.signed_up_at)::DATE,
                          date_trunc('week', a.event_at)::DATE) // 7)::BIGINT AS weeks_since_cohort,
               date_diff('month', u.signed_up_at, a.event_at) AS months_since_cohort
        FROM (SELECT DISTINCT user_id, event_at FROM events WHERE event_at IS NOT NULL) a
        JOIN users u USING (user_id)"""),
    "rpt_retention_curves": (("fct_user_activity_by_date",), """
        SELECT a.cohort_week, a.weeks_since_cohort, s.cohort_size,
               count(DISTINCT a.user_id) AS active_users,
               count(DISTINCT a.user_id)::DOUBLE / s.cohort_size AS retention_rate,
               count(DISTINCT a.user_id)::DOUBLE / s.cohort_size * 100 AS retention_pct,
               strftime(a.cohort_week, '%Y-%m-%d') || ' Cohort' AS cohort_label
        FROM fct_user_activity_by_date a
        JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM fct_user_activity_by_date
              WHERE weeks_since_cohort = 0 GROUP BY cohort_week) s USING (cohort_week)
        GROUP BY a.cohort_week, a.weeks_since_cohort, s.cohort_size"""),
    "rpt_retention_cohorts": (("rpt_retention_curves",), "SELECT cohort_week, cohort_size, "
        + ", ".join(f"max(CASE WHEN weeks_since_cohort = {n} THEN retention_pct END) AS week_{n}_pct" for n in range(13))
        + " FROM rpt_retention_curves GROUP BY cohort_week, cohort_size"),
    "rpt_feature_adoption": (("users", "events", "dim_users"), f"""
        SELECT u.user_id, u.signed_up_at, date_trunc('month', u.signed_up_at)::DATE AS cohort_month,
               u.acquisition_channel, d.user_lifecycle_stage, d.is_currently_subscribed, f.feature,
               f.first_used_at, f.last_used_at, f.total_uses, f.days_used,
               date_diff('day', u.signed_up_at, f.first_used_at) AS days_to_first_use,
               date_diff('hour', u.signed_up_at, f.first_used_at) AS hours_to_first_use,
               {_timeframe("date_diff('day', u.signed_up_at, f.first_used_at)", "Day 0 - Signup Day", ADOPTION_BANDS, "30+ Days")} AS adoption_timeframe,
               CASE WHEN f.days_used >= 10 THEN 'Power User' WHEN f.days_used >= 5 THEN 'Regular User'
                    WHEN f.days_used >= 2 THEN 'Occassional User' ELSE 'One-Time User' END AS engagement_level,
               date_diff('day', f.last_used_at, {AS_OF}::TIMESTAMP) AS days_since_last_use
        FROM (SELECT user_id, event_name AS feature, min(event_at) AS first_used_at, max(event_at) AS last_used_at,
                     count(*) AS total_uses, count(DISTINCT event_at) AS days_used
              FROM events WHERE event_name IN ('feature_a_used', 'feature_b_used', 'onboarding_completed')
              GROUP BY 1, 2) f
        JOIN users u USING (user_id)
        LEFT JOIN dim_users d ON d.user_id = u.user_id"""),
    "rpt_activation_funnel": (("users", "events", "dim_users"), """
        SELECT u.user_id, u.signed_up_at, date_trunc('month', u.signed_up_at)::DATE AS cohort_month,
               u.acquisition_channel, d.is_currently_subscribed, m.completed_signup,
               coalesce(m.o, false) AS completed_onboarding, coalesce(m.a, false) AS used_feature_a,
               coalesce(m.b, false) AS used_feature_b, coalesce(m.up, false) AS upgraded,
               m.o_at AS onboarding_completed_at, m.a_at AS feature_a_first_used_at,
               m.b_at AS feature_b_first_used_at, m.up_at AS upgrade_at,
               date_diff('day', u.signed_up_at, m.o_at) AS days_to_onboarding,
               date_diff('day', u.signed_up_at, m.a_at) AS days_to_feature_a,
               date_diff('day', u.signed_up_at, m.b_at) AS days_to_feature_b,
               date_diff('day', u.signed_up_at, m.up_at) AS days_to_upgrade,
               CASE WHEN coalesce(m.up, false) THEN 'Full Activated (Paid)'
                    WHEN coalesce(m.a, false) OR coalesce(m.b, false) THEN 'Feature User'
                    WHEN coalesce(m.o, false) THEN 'Onboarded' ELSE 'Signed Up Only' END AS activation_level,
               (coalesce(m.completed_signup::INT, 0) + coalesce(m.o::INT, 0) + coalesce(m.a::INT, 0)
                 + coalesce(m.b::INT, 0) + coalesce(m.up::INT, 0))::BIGINT AS activation_score
        FROM users u
        LEFT JOIN (SELECT user_id, true AS completed_signup,
                          bool_or(event_name = 'onboarding_completed') AS o, bool_or(event_name = 'feature_a_used') AS a,
                          bool_or(event_name = 'feature_b_used') AS b, bool_or(event_name = 'upgrade') AS up,
                          min(event_at) FILTER (WHERE event_name = 'onboarding_completed') AS o_at,
                          min(event_at) FILTER (WHERE event_name = 'feature_a_used') AS a_at,
                          min(event_at) FILTER (WHERE event_name = 'feature_b_used') AS b_at,
                          min(event_at) FILTER (WHERE event_name = 'upgrade') AS up_at
                   FROM events GROUP BY user_id) m USING (user_id)
        LEFT JOIN dim_users d ON d.user_id = u.user_id"""),
    "rpt_user_engagement_score": (("users", "events", "dim_users", "fct_user_activity_by_date"), f"""
        SELECT user_id, signed_up_at, acquisition_channel, is_currently_subscribed, user_lifecycle_stage,
               total_active_days, l30 AS active_days_l30d, l7 AS active_days_l7d,
               l30 / 30 * 7 AS avg_days_per_week_l30d, first_active_date, last_active_date,
               date_diff('day', first_active_date, last_active_date) + 1 AS activity_span_days,
               ua AS unique_events_all_time, te AS total_events_all_time, u30 AS unique_events_l30d,
               t30 AS total_events_l30d,
               CASE WHEN l7 >= 1 THEN 'WAU' WHEN l30 >= 1 THEN 'MAU' ELSE 'Dormant' END AS activity_status,
               score AS engagement_score,
               CASE WHEN score >= 70 THEN 'High Engagement' WHEN score >= 40 THEN 'Medium Engagement'
                    WHEN score > 0 THEN 'Low Engagement' ELSE 'Dormant' END AS engagement_tier,
               date_diff('day', last_active_date, {AS_OF}::TIMESTAMP) AS days_since_last_active
        FROM (SELECT *, least(100, (CASE WHEN l7 >= 1 THEN 30 WHEN l30 >= 1 THEN 15 ELSE 0 END)
                                  + least(40, 1.33 * l30) + least(30, 6 * u30))::DOUBLE AS score
              FROM (SELECT u.user_id, u.signed_up_at, u.acquisition_channel, d.is_currently_subscribed,
                           d.user_lifecycle_stage, coalesce(t.n, 0) AS total_active_days,
                           coalesce(t.l30, 0) AS l30, coalesce(t.l7, 0) AS l7, t.first_active_date,
                           t.last_active_date, coalesce(v.ua, 0) AS ua, coalesce(v.te, 0) AS te,
                           coalesce(v.u30, 0) AS u30, coalesce(v.t30, 0) AS t30
                    FROM users u
                    LEFT JOIN dim_users d ON d.user_id = u.user_id
                    LEFT JOIN (SELECT a.user_id, count(*) AS n,
                                      count(*) FILTER (WHERE a.user_activity_date >= mx.l - INTERVAL 30 DAY) AS l30,
                                      count(*) FILTER (WHERE a.user_activity_date >= mx.l - INTERVAL 7 DAY) AS l7,
                                      min(a.user_activity_date) AS first_active_date,
                                      max(a.user_activity_date) AS last_active_date
                               FROM fct_user_activity_by_date a,
                                    (SELECT max(user_activity_date) AS l FROM fct_user_activity_by_date) mx
                               GROUP BY a.user_id) t ON t.user_id = u.user_id
                    LEFT JOIN (SELECT e.user_id, count(DISTINCT e.event_name) AS ua, count(*) AS te,
                                      count(DISTINCT e.event_name) FILTER (WHERE e.event_at >= mx.l - INTERVAL 30 DAY) AS u30,
                                      CASE WHEN count(*) FILTER (WHERE e.event_at >= mx.l - INTERVAL 30 DAY) > 0
                                           THEN 1 ELSE 0 END AS t30
                               FROM events e, (SELECT max(user_activity_date) AS l FROM fct_user_activity_by_date) mx
                               WHERE e.event_at IS NOT NULL GROUP BY e.user_id) v ON v.user_id = u.user_id))"""),
    "first_paid": (("subs",), """
        SELECT user_id, min(subscription_started_at) AS first_paid_at, min(plan) AS first_plan
        FROM subs WHERE plan <> 'free' GROUP BY user_id"""),
    "rpt_upgrade_analysis": (("users", "events", "first_paid"), f"""
        SELECT u.user_id, u.signed_up_at, u.acquisition_channel, u.country, f.first_paid_at, f.first_plan,
               date_diff('day', u.signed_up_at, f.first_paid_at) AS days_to_upgrade,
               date_diff('hour', u.signed_up_at, f.first_paid_at) AS hours_to_upgrade,
               {_timeframe("date_diff('day', u.signed_up_at, f.first_paid_at)", "0 - Same Day", UPGRADE_BANDS, "6 - 30+ Days")} AS upgrade_timeframe,
               coalesce(c.o, 0) AS onboarding_completed_before_upgrade,
               coalesce(c.a, 0) AS feature_a_used_before_upgrade,
               coalesce(c.b, 0) AS feature_b_used_before_upgrade,
               coalesce(c.o, 0) > 0 AS completed_onboarding_before_upgrade,
               coalesce(c.a, 0) > 0 AS used_feature_a_before_upgrade,
               coalesce(c.b, 0) > 0 AS used_feature_b_before_upgrade
        FROM users u JOIN first_paid f USING (user_id)
        LEFT JOIN (SELECT f.user_id,
                          count(*) FILTER (WHERE e.event_name = 'onboarding_completed') AS o,
                          count(*) FILTER (WHERE e.event_name = 'feature_a_used') AS a,
                          count(*) FILTER (WHERE e.event_name = 'feature_b_used') AS b
                   FROM first_paid f JOIN events e ON e.user_id = f.user_id AND e.event_at < f.first_paid_at
                   GROUP BY f.user_id) c ON c.user_id = u.user_id"""),
    "early_flags": (("users", "events", "dim_users"), """
        SELECT u.user_id, coalesce(d.current_plan <> 'free', false) AS paid,
               EXISTS (SELECT 1 FROM events e WHERE e.user_id = u.user_id AND e.event_name = 'onboarding_completed'
                       AND date_diff('day', u.signed_up_at, e.event_at) <= 7) AS o,
               EXISTS (SELECT 1 FROM events e WHERE e.user_id = u.user_id AND e.event_name = 'feature_a_used'
                       AND date_diff('day', u.signed_up_at, e.event_at) <= 7) AS a,
               EXISTS (SELECT 1 FROM events e WHERE e.user_id = u.user_id AND e.event_name = 'feature_b_used'
                       AND date_diff('day', u.signed_up_at, e.event_at) <= 7) AS b
        FROM users u LEFT JOIN dim_users d ON d.user_id = u.user_id"""),
    "rpt_event_conversion_correlation": (("early_flags",), " UNION ALL ".join(
        f"""SELECT '{label}' AS event_type, {flag} AS completed_event, count(*) AS total_users,
                   count(*) FILTER (WHERE paid) AS paid_users,
                   (count(*) FILTER (WHERE paid))::DOUBLE * 100 / count(*) AS conversion_rate
            FROM early_flags GROUP BY {flag}"""
        for label, flag in (("Onboarding Completed", "o"), ("Feature A Used", "a"), ("Feature B Used", "b")))),
    "fct_experiments_assignments": (("events", "dim_users"), """
        SELECT a.user_id, a.experiment_variant, a.event_at AS assigned_at, d.signed_up_at, d.acquisition_channel,
               d.country, d.user_lifecycle_stage, a.event_at = d.signed_up_at AS assigned_at_signup
        FROM (SELECT * FROM (SELECT user_id, experiment_variant, event_at,
                                    row_number() OVER (PARTITION BY user_id ORDER BY event_at, experiment_variant) AS rn
                             FROM events WHERE experiment_variant IS NOT NULL AND event_at IS NOT NULL)
              WHERE rn = 1) a
        LEFT JOIN dim_users d ON d.user_id = a.user_id"""),
    "fct_experiment_conversions": (("events", "fct_experiments_assignments"), """
        SELECT user_id, experiment_variant, assigned_at, conversion_event, converted_at,
               date_diff('day', assigned_at, converted_at) AS days_to_conversion,
               date_diff('hour', assigned_at, converted_at) AS hours_to_conversion
        FROM (SELECT a.user_id, a.experiment_variant, a.assigned_at, e.event_name AS conversion_event,
                     min(e.event_at) AS converted_at
              FROM fct_experiments_assignments a
              JOIN events e ON e.user_id = a.user_id AND e.event_at >= a.assigned_at
              WHERE e.event_name IN ('onboarding_completed', 'feature_a_used', 'feature_b_used', 'upgrade', 'cancel')
              GROUP BY 1, 2, 3, 4)"""),
    "variant_conversion_rates": (("fct_experiments_assignments", "fct_experiment_conversions"), """
        SELECT t.experiment_variant, g.conversion_event, t.total_users,
               coalesce(c.n, 0) AS converted_users, coalesce(c.n, 0)::DOUBLE / t.total_users AS conversion_rate,
               c.mean_days::DOUBLE AS avg_days_to_conversion, c.median_days::DOUBLE AS median_days_to_conversion
        FROM (SELECT experiment_variant, count(*) AS total_users FROM fct_experiments_assignments GROUP BY 1) t
        CROSS JOIN (SELECT DISTINCT conversion_event FROM fct_experiment_conversions) g
        LEFT JOIN (SELECT experiment_variant, conversion_event, count(DISTINCT user_id) AS n,
                          avg(days_to_conversion) AS mean_days, quantile_cont(days_to_conversion, 0.5) AS median_days
                   FROM fct_experiment_conversions GROUP BY 1, 2) c
          ON c.experiment_variant = t.experiment_variant AND c.conversion_event = g.conversion_event"""),
    "experiment_arms": (("variant_conversion_rates",), """
        SELECT conversion_event,
               max(total_users) FILTER (WHERE experiment_variant = 'A') AS a_total_users,
               max(converted_users) FILTER (WHERE experiment_variant = 'A') AS a_converted_users,
               max(conversion_rate) FILTER (WHERE experiment_variant = 'A') AS a_conversion_rate,
               max(avg_days_to_conversion) FILTER (WHERE experiment_variant = 'A') AS a_avg_days_to_conversion,
               max(total_users) FILTER (WHERE experiment_variant = 'B') AS b_total_users,
               max(converted_users) FILTER (WHERE experiment_variant = 'B') AS b_converted_users,
               max(conversion_rate) FILTER (WHERE experiment_variant = 'B') AS b_conversion_rate,
               max(avg_days_to_conversion) FILTER (WHERE experiment_variant = 'B') AS b_avg_days_to_conversion
        FROM variant_conversion_rates GROUP BY conversion_event"""),
    "rpt_experiment_results": (("experiment_arms",), """
        SELECT conversion_event, a_total_users, a_converted_users, a_conversion_rate, a_avg_days_to_conversion,
               b_total_users, b_converted_users, b_conversion_rate, b_avg_days_to_conversion,
               lift AS absolute_lift,
               CASE WHEN a_conversion_rate > 0 THEN 100 * lift / a_conversion_rate END AS relative_lift_pct,
               sqrt(a_conversion_rate * (1 - a_conversion_rate) / a_total_users) AS a_standard_error,
               sqrt(b_conversion_rate * (1 - b_conversion_rate) / b_total_users) AS b_standard_error,
               se AS pooled_standard_error,
               CASE WHEN se > 0 THEN lift / se END AS z_score,
               lift - 1.96 * se AS ci_lower, lift + 1.96 * se AS ci_upper,
               coalesce(abs(CASE WHEN se > 0 THEN lift / se END) > 1.96, false) AS is_statistically_significant,
               CASE WHEN b_conversion_rate > a_conversion_rate THEN 'B'
                    WHEN a_conversion_rate > b_conversion_rate THEN 'A' ELSE 'Tie' END AS winner
        FROM (SELECT *, b_conversion_rate - a_conversion_rate AS lift,
                     sqrt(a_conversion_rate * (1 - a_conversion_rate) / a_total_users
                          + b_conversion_rate * (1 - b_conversion_rate) / b_total_users) AS se
              FROM experiment_arms)"""),
    "rpt_experiment_results_by_channel": (("fct_experiments_assignments", "fct_experiment_conversions"), """
        SELECT acquisition_channel, conversion_event, a_total_users, b_total_users,
               a_total_users + b_total_users AS total_users, pa AS a_conversion_rate, pb AS b_conversion_rate,
               pb - pa AS absolute_lift, CASE WHEN pa > 0 THEN 100 * (pb - pa) / pa END AS relative_lift_pct,
               CASE WHEN se > 0 THEN (pb - pa) / se END AS z_score,
               (pb - pa) - 1.96 * se AS ci_lower, (pb - pa) + 1.96 * se AS ci_upper,
               coalesce(abs(CASE WHEN se > 0 THEN (pb - pa) / se END) > 1.96, false) AS is_statistically_significant,
               CASE WHEN pb > pa THEN 'B' WHEN pa > pb THEN 'A' ELSE 'Tie' END AS winner
        FROM (SELECT *, sqrt(pa * (1 - pa) / a_total_users + pb * (1 - pb) / b_total_users) AS se
              FROM (SELECT s.acquisition_channel, g.conversion_event, s.a_total_users, s.b_total_users,
                           (SELECT count(*) FROM fct_experiment_conversions c JOIN fct_experiments_assignments a
                              USING (user_id) WHERE a.acquisition_channel = s.acquisition_channel
                              AND a.experiment_variant = 'A' AND c.conversion_event = g.conversion_event)::DOUBLE
                             / s.a_total_users AS pa,
                           (SELECT count(*) FROM fct_experiment_conversions c JOIN fct_experiments_assignments a
                              USING (user_id) WHERE a.acquisition_channel = s.acquisition_channel
                              AND a.experiment_variant = 'B' AND c.conversion_event = g.conversion_event)::DOUBLE
                             / s.b_total_users AS pb
                    FROM (SELECT acquisition_channel,
                                 count(*) FILTER (WHERE experiment_variant = 'A') AS a_total_users,
                                 count(*) FILTER (WHERE experiment_variant = 'B') AS b_total_users
                          FROM fct_experiments_assignments WHERE acquisition_channel IS NOT NULL GROUP BY 1) s
                    CROSS JOIN (SELECT DISTINCT conversion_event FROM fct_experiment_conversions) g
                    WHERE s.a_total_users >= 30 AND s.b_total_users >= 30))"""),
    "fct_events_once": (("fct_events",), "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM fct_events) WHERE rn = 1"),
}


def with_ctes(final_select: str, *names: str) -> str:
    """Prefix ``final_select`` with the named blocks and everything they depend on."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in CTES[name][0]:
            visit(dep)
        order.append(name)

    for name in names:
        visit(name)
    blocks = ",\n".join(f"{name} AS ({CTES[name][1]})" for name in order)
    return f"WITH {blocks}\n{final_select}"


def _mart(name: str) -> str:
    return with_ctes(f"SELECT * FROM {name}", name)


STG_USERS_SQL = _mart("stg_users")
STG_EVENTS_SQL = _mart("stg_events")
STG_SUBSCRIPTIONS_SQL = _mart("stg_subscriptions")
DIM_USERS_SQL = _mart("dim_users")
FCT_EVENTS_SQL = _mart("fct_events")
FCT_MRR_BY_MONTH_SQL = _mart("fct_mrr_by_month")
MRR_USER_MOVEMENTS_SQL = _mart("mrr_user_movements")
RPT_MRR_MOVEMENTS_SQL = _mart("rpt_mrr_movements")
RPT_CUSTOMER_LTV_SQL = _mart("rpt_customer_ltv")
FCT_USER_ACTIVITY_BY_DATE_SQL = _mart("fct_user_activity_by_date")
RPT_RETENTION_CURVES_SQL = _mart("rpt_retention_curves")
RPT_RETENTION_COHORTS_SQL = _mart("rpt_retention_cohorts")
RPT_FEATURE_ADOPTION_SQL = _mart("rpt_feature_adoption")
RPT_ACTIVATION_FUNNEL_SQL = _mart("rpt_activation_funnel")
RPT_USER_ENGAGEMENT_SCORE_SQL = _mart("rpt_user_engagement_score")
RPT_UPGRADE_ANALYSIS_SQL = _mart("rpt_upgrade_analysis")
RPT_EVENT_CONVERSION_CORRELATION_SQL = _mart("rpt_event_conversion_correlation")
FCT_EXPERIMENTS_ASSIGNMENTS_SQL = _mart("fct_experiments_assignments")
FCT_EXPERIMENT_CONVERSIONS_SQL = _mart("fct_experiment_conversions")
VARIANT_CONVERSION_RATES_SQL = _mart("variant_conversion_rates")
RPT_EXPERIMENT_RESULTS_SQL = _mart("rpt_experiment_results")
RPT_EXPERIMENT_RESULTS_BY_CHANNEL_SQL = _mart("rpt_experiment_results_by_channel")


# --- loads and streams --------------------------------------------------------------------

RAW_EVENT_COLUMNS = (
    "event_id, user_id, event_name, device_type, plan_type, experiment_variant, event_properties, event_timestamp"
)
RAW_INGEST_SQL = """
SELECT 'raw_users' AS table_name, count(*) AS rows_stored FROM raw_users
UNION ALL SELECT 'raw_events', count(*) FROM raw_events
UNION ALL SELECT 'raw_subscriptions', count(*) FROM raw_subscriptions"""
AUDITED_APPEND_SQL = f"SELECT {RAW_EVENT_COLUMNS}, TIMESTAMP '2026-01-02 00:00:00' AS loaded_at FROM raw_events"
CSV_EXPORT_SQL = f"SELECT {RAW_EVENT_COLUMNS} FROM raw_events"
EVENT_STREAM_INGEST_SQL = with_ctes("SELECT * FROM events", "events")
STREAMING_DAILY_EVENT_COUNTS_SQL = with_ctes(
    """SELECT event_at::DATE AS event_date, event_name, count(DISTINCT event_id) AS events,
              count(DISTINCT user_id) AS users
       FROM stg_events WHERE event_at IS NOT NULL GROUP BY 1, 2""",
    "stg_events",
)
INCREMENTAL_FCT_EVENTS_SQL = FCT_EVENTS_SQL

# --- analyst queries ----------------------------------------------------------------------

RETENTION_CLIFF_SQL = with_ctes(
    """SELECT p.active_past_day_14, count(*) AS users, avg(p.early_days)::DOUBLE AS avg_active_days_first_14,
              avg(f.fa)::DOUBLE AS avg_feature_a_uses, avg(f.fb)::DOUBLE AS avg_feature_b_uses,
              (count(*) FILTER (WHERE d.is_currently_subscribed))::DOUBLE * 100 / count(*) AS pct_paid
       FROM (SELECT user_id, max(CASE WHEN days_since_signup > 14 THEN 1 ELSE 0 END)::BIGINT AS active_past_day_14,
                    count(*) FILTER (WHERE days_since_signup <= 14) AS early_days
             FROM fct_user_activity_by_date GROUP BY user_id) p
       LEFT JOIN (SELECT e.user_id, count(*) FILTER (WHERE e.event_name = 'feature_a_used') AS fa,
                         count(*) FILTER (WHERE e.event_name = 'feature_b_used') AS fb
                  FROM events e JOIN users u USING (user_id)
                  WHERE e.event_at IS NOT NULL AND date_diff('day', u.signed_up_at, e.event_at) <= 14
                  GROUP BY e.user_id) f ON f.user_id = p.user_id
       LEFT JOIN dim_users d ON d.user_id = p.user_id
       GROUP BY p.active_past_day_14""",
    "fct_user_activity_by_date", "events", "users", "dim_users",
)
EXPERIMENT_SEGMENT_LOOKUP_SQL = with_ctes(
    """SELECT acquisition_channel, a_total_users, b_total_users, relative_lift_pct, z_score,
              is_statistically_significant
       FROM rpt_experiment_results_by_channel
       WHERE conversion_event = 'upgrade' AND acquisition_channel = 'paid_search'""",
    "rpt_experiment_results_by_channel",
)
ASSIGNMENT_BALANCE_SQL = with_ctes(
    """SELECT acquisition_channel, experiment_variant, count(*) AS users, min(assigned_at) AS first_assignment,
              max(assigned_at) AS last_assignment
       FROM fct_experiments_assignments GROUP BY 1, 2""",
    "fct_experiments_assignments",
)
CHANNEL_VALUE_SQL = with_ctes(
    """SELECT acquisition_channel, count(*) AS users,
              count(*) FILTER (WHERE user_lifecycle_stage = 'active') AS active_users,
              avg(coalesce(lifetime_revenue_usd, 0))::DOUBLE AS avg_ltv
       FROM dim_users GROUP BY 1""",
    "dim_users",
)
EARLY_EVENT_REACH_SQL = with_ctes(
    """SELECT event_name, count(DISTINCT user_id) AS unique_users, count(DISTINCT event_id) AS total_events
       FROM fct_events WHERE days_since_signup <= 7 GROUP BY 1""",
    "fct_events",
)
RECENT_MRR_SQL = with_ctes(
    """SELECT month_date, total_mrr, new_mrr, churned_mrr, net_mrr_change, mrr_growth_rate, churn_rate
       FROM rpt_mrr_movements ORDER BY month_date DESC LIMIT 6""",
    "rpt_mrr_movements",
)
LTV_BY_CHANNEL_SQL = with_ctes(
    """SELECT acquisition_channel, count(*) AS customers, avg(ltv)::DOUBLE AS avg_ltv, avg(arpu) AS avg_arpu,
              avg(lifetime_months)::DOUBLE AS avg_lifetime, sum(ltv)::DECIMAL(38,2) AS total_ltv
       FROM rpt_customer_ltv GROUP BY 1""",
    "rpt_customer_ltv",
)
ADOPTION_TIMING_SUMMARY_SQL = with_ctes(
    """SELECT feature, adoption_timeframe, count(*) AS users, avg(total_uses) AS avg_uses
       FROM rpt_feature_adoption GROUP BY 1, 2""",
    "rpt_feature_adoption",
)
ACTIVATION_SUMMARY_SQL = with_ctes(
    """SELECT activation_level, count(*) AS users, avg(activation_score)::DOUBLE AS avg_score,
              (count(*) FILTER (WHERE is_currently_subscribed))::DOUBLE * 100 / count(*) AS pct_paid
       FROM rpt_activation_funnel GROUP BY 1""",
    "rpt_activation_funnel",
)
ENGAGEMENT_SUMMARY_SQL = with_ctes(
    """SELECT engagement_tier, count(*) AS users, avg(engagement_score)::DOUBLE AS avg_score,
              (count(*) FILTER (WHERE is_currently_subscribed))::DOUBLE * 100 / count(*) AS pct_paid
       FROM rpt_user_engagement_score GROUP BY 1""",
    "rpt_user_engagement_score",
)
RECENT_COHORTS_SQL = with_ctes(
    """SELECT cohort_week, cohort_size, week_0_pct, week_1_pct, week_4_pct, week_8_pct, week_12_pct
       FROM rpt_retention_cohorts ORDER BY cohort_week DESC LIMIT 10""",
    "rpt_retention_cohorts",
)
RETENTION_SINCE_SQL = with_ctes(
    """SELECT cohort_week, cohort_label, weeks_since_cohort, retention_pct FROM rpt_retention_curves
       WHERE cohort_week >= DATE '2024-01-01' ORDER BY cohort_week, weeks_since_cohort""",
    "rpt_retention_curves",
)
EXPERIMENT_READOUT_SQL = with_ctes(
    """SELECT conversion_event, a_conversion_rate, b_conversion_rate, relative_lift_pct, z_score,
              is_statistically_significant, winner
       FROM rpt_experiment_results ORDER BY conversion_event""",
    "rpt_experiment_results",
)
SEGMENTS_BY_LIFT_SQL = with_ctes(
    """SELECT acquisition_channel, conversion_event, relative_lift_pct, is_statistically_significant, winner
       FROM rpt_experiment_results_by_channel WHERE conversion_event = 'upgrade'
       ORDER BY abs(relative_lift_pct) DESC NULLS LAST, acquisition_channel""",
    "rpt_experiment_results_by_channel",
)
FEATURE_CONVERSION_SQL = with_ctes(
    """SELECT a.feature, a.engagement_level, count(DISTINCT a.user_id) AS users,
              count(DISTINCT a.user_id) FILTER (WHERE d.is_currently_subscribed) AS paid,
              (count(DISTINCT a.user_id) FILTER (WHERE d.is_currently_subscribed))::DOUBLE * 100
                / count(DISTINCT a.user_id) AS conversion_rate
       FROM rpt_feature_adoption a LEFT JOIN dim_users d USING (user_id) GROUP BY 1, 2""",
    "rpt_feature_adoption", "dim_users",
)
CHURN_RISK_SQL = with_ctes(
    """SELECT e.user_id, d.current_monthly_revenue_usd, e.engagement_score, e.engagement_tier,
              e.days_since_last_active, e.active_days_l30d, e.acquisition_channel
       FROM rpt_user_engagement_score e JOIN dim_users d USING (user_id)
       WHERE d.is_currently_subscribed AND d.current_monthly_revenue_usd > 0
         AND e.engagement_tier IN ('Low Engagement', 'Dormant')
       ORDER BY d.current_monthly_revenue_usd DESC NULLS LAST, e.days_since_last_active DESC NULLS LAST""",
    "rpt_user_engagement_score", "dim_users",
)

# --- metric rollups -----------------------------------------------------------------------

_EVENT_MEASURES = """count(*) AS count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT event_name) AS unique_event_types,
       count(*) FILTER (WHERE event_name = 'signup') AS signups,
       count(*) FILTER (WHERE event_name = 'onboarding_completed') AS onboarding_completions,
       count(*) FILTER (WHERE event_name = 'feature_a_used') AS feature_a_uses,
       count(*) FILTER (WHERE event_name = 'feature_b_used') AS feature_b_uses,
       count(*) FILTER (WHERE event_name = 'upgrade') AS upgrades,
       count(*) FILTER (WHERE event_name = 'cancel') AS cancellations,
       avg(days_since_signup) AS avg_days_since_signup"""

USER_METRICS_SQL = with_ctes(
    """SELECT acquisition_channel, count(*) AS count,
              count(*) FILTER (WHERE user_lifecycle_stage = 'active') AS count_active,
              count(*) FILTER (WHERE user_lifecycle_stage = 'churned') AS count_churned,
              count(*) FILTER (WHERE user_lifecycle_stage = 'never_subscribed') AS count_never_subscribed,
              sum(current_monthly_revenue_usd)::DECIMAL(38,2) AS total_mrr,
              avg(current_monthly_revenue_usd)::DOUBLE AS average_mrr_per_user,
              sum(lifetime_revenue_usd)::DECIMAL(38,2) AS total_lifetime_revenue,
              avg(lifetime_revenue_usd)::DOUBLE AS avg_lifetime_revenue,
              (count(*) FILTER (WHERE user_lifecycle_stage = 'active'))::DOUBLE / count(*) AS conversion_rate
       FROM dim_users GROUP BY 1""",
    "dim_users",
)
EVENT_METRICS_SQL = with_ctes(
    f"SELECT date_trunc('month', event_at)::DATE AS event_month, {_EVENT_MEASURES} FROM fct_events_once GROUP BY 1",
    "fct_events_once",
)
EVENT_METRICS_BY_USER_SQL = with_ctes(
    f"""SELECT acquisition_channel, {_EVENT_MEASURES}
        FROM (SELECT f.event_id, f.user_id, f.event_name, f.days_since_signup, d.acquisition_channel
              FROM fct_events_once f LEFT JOIN dim_users d ON d.user_id = f.user_id) GROUP BY 1""",
    "fct_events_once", "dim_users",
)
USER_EVENT_METRICS_SQL = with_ctes(
    """SELECT u.acquisition_channel, u.user_count, u.count_active, u.total_mrr, u.total_lifetime_revenue,
              coalesce(e.event_count, 0) AS event_count, coalesce(e.unique_users, 0) AS unique_users,
              coalesce(e.upgrades, 0) AS upgrades
       FROM (SELECT acquisition_channel, count(*) AS user_count,
                    count(*) FILTER (WHERE user_lifecycle_stage = 'active') AS count_active,
                    sum(current_monthly_revenue_usd)::DECIMAL(38,2) AS total_mrr,
                    sum(lifetime_revenue_usd)::DECIMAL(38,2) AS total_lifetime_revenue
             FROM dim_users GROUP BY 1) u
       LEFT JOIN (SELECT d.acquisition_channel, count(DISTINCT f.event_id) AS event_count,
                         count(DISTINCT f.user_id) AS unique_users,
                         count(DISTINCT f.event_id) FILTER (WHERE f.event_name = 'upgrade') AS upgrades
                  FROM fct_events f JOIN dim_users d ON d.user_id = f.user_id GROUP BY 1) e
         ON e.acquisition_channel IS NOT DISTINCT FROM u.acquisition_channel""",
    "dim_users", "fct_events",
)
MRR_METRICS_SQL = with_ctes(
    """SELECT year(month_date)::INT AS year, sum(new_customers)::BIGINT AS total_new_customers,
              sum(churned_customers)::BIGINT AS total_churned_customers,
              sum(new_mrr)::DECIMAL(38,2) AS sum_new_mrr, sum(churned_mrr)::DECIMAL(38,2) AS sum_churned_mrr,
              sum(expansion_mrr)::DECIMAL(38,2) AS sum_expansion_mrr,
              sum(contraction_mrr)::DECIMAL(38,2) AS sum_contraction_mrr,
              avg(mrr_growth_rate) AS avg_mrr_growth_rate, avg(churn_rate) AS avg_churn_rate,
              max(total_mrr)::DECIMAL(38,2) AS latest_mrr
       FROM rpt_mrr_movements GROUP BY 1""",
    "rpt_mrr_movements",
)
LTV_METRICS_SQL = with_ctes(
    """SELECT country, count(*) AS count, sum(ltv)::DECIMAL(38,2) AS total_ltv, avg(ltv)::DOUBLE AS avg_ltv,
              avg(arpu) AS avg_arpu, avg(lifetime_months)::DOUBLE AS avg_lifetime_months
       FROM rpt_customer_ltv GROUP BY 1""",
    "rpt_customer_ltv",
)
COHORT_METRICS_SQL = with_ctes(
    """SELECT date_trunc('month', cohort_week)::DATE AS cohort_month, sum(cohort_size)::BIGINT AS total_cohort_users,
              avg(week_1_pct) AS avg_week_1_retention, avg(week_4_pct) AS avg_week_4_retention,
              avg(week_8_pct) AS avg_week_8_retention, avg(week_12_pct) AS avg_week_12_retention
       FROM rpt_retention_cohorts GROUP BY 1""",
    "rpt_retention_cohorts",
)
CURVE_METRICS_SQL = with_ctes(
    """SELECT weeks_since_cohort, count(*) AS cohorts, avg(retention_pct) AS avg_retention
       FROM rpt_retention_curves GROUP BY 1""",
    "rpt_retention_curves",
)
EXPERIMENT_METRICS_SQL = with_ctes(
    """SELECT winner, count(*) FILTER (WHERE is_statistically_significant) AS count_significant_results,
              avg(relative_lift_pct) AS avg_lift
       FROM rpt_experiment_results GROUP BY 1""",
    "rpt_experiment_results",
)
SEGMENT_EXPERIMENT_METRICS_SQL = with_ctes(
    """SELECT acquisition_channel, is_statistically_significant, count(*) AS count
       FROM rpt_experiment_results_by_channel GROUP BY 1, 2""",
    "rpt_experiment_results_by_channel",
)
ADOPTION_METRICS_SQL = with_ctes(
    """SELECT feature, engagement_level, count(*) AS count, avg(days_to_first_use) AS avg_days_to_first_use,
              avg(total_uses) AS avg_total_uses
       FROM rpt_feature_adoption GROUP BY 1, 2""",
    "rpt_feature_adoption",
)
FUNNEL_METRICS_SQL = with_ctes(
    """SELECT acquisition_channel, count(*) AS count,
              (count(*) FILTER (WHERE completed_onboarding))::DOUBLE / count(*) AS onboarding_completion_rate,
              (count(*) FILTER (WHERE upgraded))::DOUBLE / count(*) AS conversion_rate,
              avg(days_to_upgrade) AS avg_days_to_upgrade
       FROM rpt_activation_funnel GROUP BY 1""",
    "rpt_activation_funnel",
)
ENGAGEMENT_METRICS_SQL = with_ctes(
    """SELECT activity_status, count(*) AS count, avg(engagement_score) AS avg_engagement_score
       FROM rpt_user_engagement_score GROUP BY 1""",
    "rpt_user_engagement_score",
)
TIME_FRAMES_SQL = """
SELECT event_id, event_timestamp AS event_raw, event_timestamp AS event_time, event_timestamp::DATE AS event_date,
       date_trunc('week', event_timestamp)::DATE AS event_week, date_trunc('month', event_timestamp)::DATE AS event_month,
       date_trunc('quarter', event_timestamp)::DATE AS event_quarter, year(event_timestamp)::INT AS event_year,
       hour(event_timestamp)::INT AS event_hour_of_day, dayname(event_timestamp) AS event_day_of_week
FROM (SELECT DISTINCT * FROM raw_events)"""


def _tier(col: str, edges) -> str:
    parts = [f"WHEN {col} IS NULL THEN 'Undefined'", f"WHEN {col} < {edges[0]} THEN 'Below {edges[0]}'"]
    parts += [f"WHEN {col} < {hi} THEN '{lo} to {hi - 1}'" for lo, hi in zip(edges, edges[1:])]
    return "CASE " + " ".join(parts) + f" ELSE '{edges[-1]} or Above' END"


NUMERIC_TIERS_SQL = with_ctes(
    f"""SELECT user_id, total_events, {_tier('total_events', (0, 5, 10, 25, 50, 100))} AS total_events_tier,
               days_since_signup, {_tier('days_since_signup', (0, 7, 14, 30, 60, 90))} AS days_since_signup_tier
        FROM dim_users""",
    "dim_users",
)
EVENT_FLAGS_SQL = with_ctes(
    "SELECT event_id, " + ", ".join(
        f"coalesce(event_name = '{n}', false) AS is_{n}"
        for n in ("signup", "onboarding_completed", "feature_a_used", "feature_b_used", "upgrade", "cancel")
    ) + " FROM events",
    "events",
)
DRILL_DOWN_SQL = with_ctes(
    """SELECT user_id, signed_up_at::DATE AS signed_up_date, acquisition_channel, user_lifecycle_stage
       FROM dim_users WHERE acquisition_channel IS NOT DISTINCT FROM 'paid_search'""",
    "dim_users",
)

# --- data-quality checks ------------------------------------------------------------------

CHECK_UNIQUE_SQL = with_ctes(
    """SELECT event_id AS unique_field, count(*) AS n_records FROM stg_events
       WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1""",
    "stg_events",
)
CHECK_NOT_NULL_SQL = with_ctes("SELECT * FROM stg_events WHERE event_at IS NULL", "stg_events")
CHECK_ACCEPTED_VALUES_SQL = with_ctes(
    """SELECT subscription_status AS value_field, count(*) AS n_records FROM stg_subscriptions
       WHERE subscription_status IS NOT NULL AND subscription_status NOT IN ('active', 'canceled') GROUP BY 1""",
    "stg_subscriptions",
)
CHECK_RELATIONSHIPS_SQL = with_ctes(
    """SELECT e.user_id AS from_field FROM stg_events e
       WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_users u WHERE u.user_id = e.user_id)""",
    "stg_events", "stg_users",
)


def _count_check(name: str, query: str, severity: str = "error") -> str:
    return (
        f"SELECT '{name}' AS check_name, n AS failures, CASE WHEN n = 0 THEN 'pass' ELSE '{severity}' END AS status "
        f"FROM (SELECT count(*)::BIGINT AS n FROM ({query}))"
    )


def _unique(rel: str, col: str) -> str:
    return _count_check(f"unique_{rel}_{col}", f"SELECT {col} FROM {rel} WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1")


def _not_null(rel: str, col: str, severity: str = "error") -> str:
    return _count_check(f"not_null_{rel}_{col}", f"SELECT 1 FROM {rel} WHERE {col} IS NULL", severity)


def _related(rel: str, col: str, parent: str, key: str) -> str:
    return _count_check(
        f"relationships_{rel}_{col}",
        f"SELECT 1 FROM {rel} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})",
    )


STAGING_QUALITY_REPORT_SQL = with_ctes(
    "\nUNION ALL ".join(
        [
            _unique("stg_users", "user_id"),
            _not_null("stg_users", "user_id"),
            _not_null("stg_users", "signed_up_at"),
            _unique("stg_events", "event_id"),
            _not_null("stg_events", "event_id"),
            _not_null("stg_events", "user_id"),
            _not_null("stg_events", "event_at", "warn"),
            _not_null("stg_events", "event_name"),
            _related("stg_events", "user_id", "stg_users", "user_id"),
            _unique("stg_subscriptions", "subscription_id"),
            *[_not_null("stg_subscriptions", c) for c in ("subscription_id", "user_id", "subscription_started_at", "plan", "subscription_status")],
            _related("stg_subscriptions", "user_id", "stg_users", "user_id"),
            _count_check(
                "accepted_values_stg_subscriptions_subscription_status",
                "SELECT subscription_status FROM stg_subscriptions WHERE subscription_status IS NOT NULL "
                "AND subscription_status NOT IN ('active', 'canceled') GROUP BY 1",
            ),
        ]
    ),
    "stg_users", "stg_events", "stg_subscriptions",
)

# --- analyses described in prose ----------------------------------------------------------

ACTIVE_USER_TRENDS_SQL = with_ctes(
    """SELECT c.activity_date,
              count(DISTINCT d.user_id) FILTER (WHERE d.d = c.activity_date) AS dau,
              count(DISTINCT d.user_id) FILTER (WHERE d.d > c.activity_date - 7) AS wau,
              count(DISTINCT d.user_id) AS mau
       FROM (SELECT unnest(generate_series(min(user_activity_date)::DATE, max(user_activity_date)::DATE,
                                           INTERVAL 1 DAY))::DATE AS activity_date
             FROM fct_user_activity_by_date) c
       LEFT JOIN (SELECT DISTINCT user_id, user_activity_date::DATE AS d FROM fct_user_activity_by_date) d
         ON d.d <= c.activity_date AND d.d > c.activity_date - 30
       GROUP BY c.activity_date""",
    "fct_user_activity_by_date",
)
DAILY_RETENTION_SQL = with_ctes(
    "SELECT days_since_signup, count(DISTINCT user_id) AS active_users FROM fct_user_activity_by_date GROUP BY 1",
    "fct_user_activity_by_date",
)
RETENTION_BY_SEGMENT_SQL = with_ctes(
    """SELECT s.segment, a.weeks_since_cohort, z.segment_users, count(DISTINCT a.user_id) AS active_users,
              count(DISTINCT a.user_id)::DOUBLE * 100 / z.segment_users AS retention_pct
       FROM fct_user_activity_by_date a
       JOIN (SELECT u.user_id, CASE WHEN EXISTS (SELECT 1 FROM subs s WHERE s.user_id = u.user_id AND s.plan <> 'free')
                                    THEN 'paid' ELSE 'free' END AS segment FROM users u) s USING (user_id)
       JOIN (SELECT segment, count(*) AS segment_users FROM
               (SELECT CASE WHEN EXISTS (SELECT 1 FROM subs s WHERE s.user_id = u.user_id AND s.plan <> 'free')
                            THEN 'paid' ELSE 'free' END AS segment FROM users u) GROUP BY 1) z USING (segment)
       WHERE a.weeks_since_cohort >= 0
       GROUP BY s.segment, a.weeks_since_cohort, z.segment_users""",
    "fct_user_activity_by_date", "users", "subs",
)
FUNNEL_DROPOFF_SQL = with_ctes(
    """SELECT step_order::INT AS step_order, step, users, (lag(users) OVER (ORDER BY step_order) - users)::BIGINT AS dropped,
              (lag(users) OVER (ORDER BY step_order) - users)::DOUBLE * 100
                / nullif(lag(users) OVER (ORDER BY step_order), 0) AS dropped_pct
       FROM (SELECT 1 AS step_order, 'signup' AS step,
                    count(*) FILTER (WHERE coalesce(completed_signup, false)) AS users FROM rpt_activation_funnel
             UNION ALL SELECT 2, 'onboarding', count(*) FILTER (WHERE coalesce(completed_signup, false)
                    AND completed_onboarding) FROM rpt_activation_funnel
             UNION ALL SELECT 3, 'feature', count(*) FILTER (WHERE coalesce(completed_signup, false)
                    AND completed_onboarding AND (used_feature_a OR used_feature_b)) FROM rpt_activation_funnel
             UNION ALL SELECT 4, 'upgrade', count(*) FILTER (WHERE coalesce(completed_signup, false)
                    AND completed_onboarding AND (used_feature_a OR used_feature_b) AND upgraded) FROM rpt_activation_funnel)""",
    "rpt_activation_funnel",
)
MRR_WATERFALL_SQL = with_ctes(
    """SELECT month_date, 1 AS step_order, 'prior' AS movement, prior_month_mrr AS amount, prior_month_mrr AS running_balance
       FROM rpt_mrr_movements
       UNION ALL SELECT month_date, 2, 'new', new_mrr, (prior_month_mrr + new_mrr)::DECIMAL(38,2) FROM rpt_mrr_movements
       UNION ALL SELECT month_date, 3, 'expansion', expansion_mrr, (prior_month_mrr + new_mrr + expansion_mrr)::DECIMAL(38,2)
       FROM rpt_mrr_movements
       UNION ALL SELECT month_date, 4, 'contraction', -contraction_mrr,
              (prior_month_mrr + new_mrr + expansion_mrr - contraction_mrr)::DECIMAL(38,2) FROM rpt_mrr_movements
       UNION ALL SELECT month_date, 5, 'churn', -churned_mrr,
              (prior_month_mrr + new_mrr + expansion_mrr - contraction_mrr - churned_mrr)::DECIMAL(38,2)
       FROM rpt_mrr_movements""",
    "rpt_mrr_movements",
)
FEATURE_ADOPTION_RATES_SQL = with_ctes(
    """SELECT feature, count(DISTINCT user_id) AS adopters, (SELECT count(*) FROM dim_users) AS total_users,
              count(DISTINCT user_id)::DOUBLE * 100 / (SELECT count(*) FROM dim_users) AS adoption_pct
       FROM rpt_feature_adoption GROUP BY 1""",
    "rpt_feature_adoption", "dim_users",
)
METRIC_HISTOGRAM_SQL = with_ctes(
    """SELECT (floor(engagement_score / 10) * 10)::DOUBLE AS bin_start, count(*) AS users
       FROM rpt_user_engagement_score GROUP BY 1""",
    "rpt_user_engagement_score",
)
MILESTONE_QUANTILES_SQL = with_ctes(
    "\nUNION ALL ".join(
        f"""SELECT '{m}' AS milestone, count({c}) AS users, min({c})::DOUBLE AS min_days,
                   quantile_cont({c}, 0.25) AS p25_days, quantile_cont({c}, 0.5) AS median_days,
                   quantile_cont({c}, 0.75) AS p75_days, max({c})::DOUBLE AS max_days FROM rpt_activation_funnel"""
        for m, c in (("onboarding", "days_to_onboarding"), ("feature_a", "days_to_feature_a"),
                     ("feature_b", "days_to_feature_b"), ("upgrade", "days_to_upgrade"))
    ),
    "rpt_activation_funnel",
)
SAMPLE_SIZE_PROGRESS_SQL = with_ctes(
    """SELECT conversion_event, a_total_users, b_total_users, required AS required_per_arm,
              least(a_total_users, b_total_users)::DOUBLE * 100 / nullif(required, 0) AS progress_pct
       FROM (SELECT *, CASE WHEN b_conversion_rate - a_conversion_rate <> 0 THEN
                          ceil(power(1.96::DOUBLE + 0.8416::DOUBLE, 2)
                               * (a_conversion_rate * (1 - a_conversion_rate) + b_conversion_rate * (1 - b_conversion_rate))
                               / ((b_conversion_rate - a_conversion_rate) * (b_conversion_rate - a_conversion_rate)))::BIGINT
                       END AS required
             FROM rpt_experiment_results)""",
    "rpt_experiment_results",
)


# --- further reports ----------------------------------------------------------------------

CLOSING_MRR_SQL = with_ctes(
    """SELECT year(month_date)::INT AS year, max(month_date) AS closing_month,
              arg_max(total_mrr, month_date)::DECIMAL(38,2) AS closing_mrr
       FROM rpt_mrr_movements GROUP BY 1""",
    "rpt_mrr_movements",
)
MRR_BY_PLAN_SQL = with_ctes(
    """SELECT month_date, plan, count(*) AS subscriptions, count(DISTINCT user_id) AS users,
              sum(coalesce(mrr, 0))::DECIMAL(38,2) AS mrr
       FROM fct_mrr_by_month GROUP BY 1, 2""",
    "fct_mrr_by_month",
)
FCT_EVENTS_LATEST_SQL = with_ctes(
    """SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY event_id
                                      ORDER BY subscription_started_at DESC NULLS LAST, subscription_id) AS rn
         FROM fct_events) WHERE rn = 1""",
    "fct_events",
)


# --- trends and cohorts -------------------------------------------------------------------

TOP_EVENTS_SQL = with_ctes(
    """SELECT event_name, rank() OVER (ORDER BY count(DISTINCT user_id) DESC) AS user_rank,
              count(DISTINCT user_id) AS unique_users, count(*) AS total_events
       FROM events GROUP BY event_name""",
    "events",
)
SIGNUP_TRENDS_SQL = with_ctes(
    """SELECT *, (SELECT count(*) FROM users u WHERE date_trunc('week', u.signed_up_at) = signup_week) AS week_signups
       FROM (SELECT date_trunc('week', signed_up_at)::DATE AS signup_week, acquisition_channel, count(*) AS signups
             FROM users GROUP BY 1, 2)""",
    "users",
)
MILESTONE_HISTOGRAM_SQL = with_ctes(
    """SELECT 'activation' AS milestone, days_to_onboarding AS days, count(*) AS users
       FROM rpt_activation_funnel WHERE days_to_onboarding IS NOT NULL GROUP BY 2
       UNION ALL SELECT 'conversion', days_to_upgrade, count(*)
       FROM rpt_activation_funnel WHERE days_to_upgrade IS NOT NULL GROUP BY 2""",
    "rpt_activation_funnel",
)
LTV_BY_COHORT_SQL = with_ctes(
    """SELECT cohort_month, acquisition_channel, count(*) AS customers, avg(ltv::DOUBLE) AS avg_ltv,
              coalesce(sum(ltv), 0)::DECIMAL(38,2) AS total_ltv
       FROM rpt_customer_ltv GROUP BY 1, 2""",
    "rpt_customer_ltv",
)
COHORT_REVENUE_CURVE_SQL = with_ctes(
    """SELECT c.cohort_month, m.months AS months_since_signup, c.n AS cohort_users,
              r.mrr::DECIMAL(38,2) AS mrr, sum(r.mrr) OVER w::DECIMAL(38,2) AS cumulative_revenue,
              (sum(r.mrr) OVER w)::DOUBLE / c.n AS revenue_per_user
       FROM (SELECT date_trunc('month', signed_up_at)::DATE AS cohort_month, count(*) AS n FROM users GROUP BY 1) c,
            LATERAL (SELECT unnest(range(0, 1 + date_diff('month', c.cohort_month,
                        (SELECT max(month_date) FROM fct_mrr_by_month)))) AS months) m,
            LATERAL (SELECT coalesce(sum(f.mrr), 0) AS mrr FROM fct_mrr_by_month f JOIN users u USING (user_id)
                     WHERE date_trunc('month', u.signed_up_at) = c.cohort_month
                       AND greatest(0, date_diff('month', c.cohort_month, f.month_date)) = m.months) r
       WINDOW w AS (PARTITION BY c.cohort_month ORDER BY m.months)""",
    "users",
    "fct_mrr_by_month",
)
DEVICE_MIX_SQL = with_ctes(
    """SELECT date_trunc('month', event_at)::DATE AS event_month, device_type,
              user_id = (SELECT user_id FROM events GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1) AS is_integration,
              count(*) AS events, count(DISTINCT user_id) AS active_users
       FROM events GROUP BY 1, 2, 3""",
    "events",
)


# --- single events and paying customers ---------------------------------------------------

_READABLE = "event_properties IS NULL OR (json_valid(event_properties) AND json_type(event_properties) = 'OBJECT')"


def _json_value(key: str, kinds: str, sql_type: str) -> str:
    return f"""CASE WHEN json_valid(event_properties) THEN CASE WHEN json_type(event_properties, '$.{key}') IN ({kinds})
               THEN json_extract_string(event_properties, '$.{key}')::{sql_type} END END"""


_PROPERTY_COLUMNS = ", ".join(
    f"{_json_value(key, kinds, sql_type)} AS {key}"
    for key, kinds, sql_type in [
        ("source", "'VARCHAR'", "VARCHAR"),
        ("country", "'VARCHAR'", "VARCHAR"),
        ("steps_completed", "'BIGINT', 'UBIGINT'", "BIGINT"),
        ("usage_count", "'BIGINT', 'UBIGINT'", "BIGINT"),
        ("from_plan", "'VARCHAR'", "VARCHAR"),
        ("to_plan", "'VARCHAR'", "VARCHAR"),
        ("reason", "'VARCHAR'", "VARCHAR"),
        ("path", "'VARCHAR'", "VARCHAR"),
        ("ms", "'BIGINT', 'UBIGINT'", "BIGINT"),
    ]
)
TYPED_EVENT_PROPERTIES_SQL = with_ctes(
    f"SELECT event_id, event_name, {_PROPERTY_COLUMNS} FROM events WHERE {_READABLE}", "events"
)
USER_SESSIONS_SQL = with_ctes(
    """SELECT user_id, session_number::BIGINT AS session_number, min(event_at) AS session_start,
              max(event_at) AS session_end, count(*) AS events
       FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_at) AS session_number
             FROM (SELECT user_id, event_at,
                          CASE WHEN event_at <= lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at)
                                                + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
                   FROM events WHERE event_at IS NOT NULL))
       GROUP BY 1, 2""",
    "events",
)
CHURN_REASONS_SQL = with_ctes(
    f"""SELECT (SELECT min(reason_code) FROM raw_reason_codes WHERE {_norm('reason_text')} = wording) AS reason_code,
               count(*) AS cancellations, count(DISTINCT user_id) AS users, count(DISTINCT wording) AS wordings
        FROM (SELECT user_id, {_norm('(' + _json_value('reason', "'VARCHAR'", 'VARCHAR') + ')')} AS wording
              FROM events WHERE event_name = 'cancel')
        GROUP BY 1""",
    "events",
)
NET_REVENUE_RETENTION_SQL = with_ctes(
    """SELECT month_date, count(*) AS base_users, count(*) FILTER (now = 0) AS lost_users,
              sum(before)::DECIMAL(38,2) AS base_mrr, sum(now)::DECIMAL(38,2) AS current_mrr,
              sum(least(now, before))::DECIMAL(38,2) AS kept_mrr,
              100 * sum(now)::DOUBLE / sum(before)::DOUBLE AS net_retention_pct,
              100 * sum(least(now, before))::DOUBLE / sum(before)::DOUBLE AS gross_retention_pct
       FROM (SELECT m.month_date, b.user_id, b.mrr AS before,
                    coalesce((SELECT sum(mrr) FROM fct_mrr_by_month f
                              WHERE f.user_id = b.user_id AND f.month_date = m.month_date), 0) AS now
             FROM (SELECT DISTINCT month_date FROM fct_mrr_by_month) m
             JOIN (SELECT user_id, month_date, sum(mrr) AS mrr FROM fct_mrr_by_month GROUP BY 1, 2) b
               ON b.month_date = m.month_date - INTERVAL 12 MONTH AND b.mrr > 0)
       GROUP BY 1""",
    "fct_mrr_by_month",
)
SUBSCRIPTION_OVERLAPS_SQL = with_ctes(
    """WITH valid AS (SELECT * FROM subs
                      WHERE subscription_ended_at IS NULL OR subscription_ended_at > subscription_started_at)
       SELECT a.user_id, a.plan AS earlier_plan, b.plan AS later_plan, count(*) AS overlaps,
              min(b.subscription_started_at) AS first_overlap_at
       FROM valid a JOIN valid b ON a.user_id = b.user_id
        AND (a.subscription_started_at, a.subscription_id) < (b.subscription_started_at, b.subscription_id)
        AND b.subscription_started_at < coalesce(a.subscription_ended_at, TIMESTAMP '9999-12-31')
       GROUP BY 1, 2, 3""".replace("WITH valid AS", "SELECT * FROM (WITH valid AS") + ")",
    "subs",
)
KEY_METRICS_REVIEW_SQL = with_ctes(
    """SELECT metric, period, value, lag(value) OVER (PARTITION BY metric ORDER BY period) AS previous_value,
              CASE metric WHEN 'mrr_growth_rate' THEN value >= 10 WHEN 'churn_rate' THEN value < 5
                          WHEN 'week_1_retention' THEN value >= 40 WHEN 'week_4_retention' THEN value >= 20
                          WHEN 'activation_rate' THEN value >= 70 END AS meets_benchmark
       FROM (SELECT 'mrr_growth_rate' AS metric, month_date AS period, mrr_growth_rate AS value FROM rpt_mrr_movements
             UNION ALL SELECT 'churn_rate', month_date, churn_rate FROM rpt_mrr_movements
             UNION ALL SELECT 'week_1_retention', cohort_week, week_1_pct FROM rpt_retention_cohorts
             UNION ALL SELECT 'week_4_retention', cohort_week, week_4_pct FROM rpt_retention_cohorts
             UNION ALL SELECT 'activation_rate', cohort_month, 100 * avg(completed_onboarding::INT)
                       FROM rpt_activation_funnel GROUP BY cohort_month
             UNION ALL SELECT 'conversion_rate', cohort_month, 100 * avg(upgraded::INT)
                       FROM rpt_activation_funnel GROUP BY cohort_month)
       WHERE value IS NOT NULL""",
    "rpt_mrr_movements",
    "rpt_retention_cohorts",
    "rpt_activation_funnel",
)
EARLY_HABITS_SQL = with_ctes(
    """SELECT active_days, returned_early, count(*) AS users, 100.0::DOUBLE * count(*) FILTER (retained) / count(*) AS retained_pct,
              100.0::DOUBLE * count(*) FILTER (subscribed) / count(*) AS subscribed_pct
       FROM (SELECT u.user_id, coalesce(u.is_currently_subscribed, false) AS subscribed,
                    (SELECT count(DISTINCT event_at::DATE) FROM events e WHERE e.user_id = u.user_id
                       AND date_diff('day', u.signed_up_at, event_at) BETWEEN 0 AND 14) AS active_days,
                    EXISTS (SELECT 1 FROM events e WHERE e.user_id = u.user_id
                       AND date_diff('day', u.signed_up_at, event_at) IN (1, 2)) AS returned_early,
                    EXISTS (SELECT 1 FROM events e WHERE e.user_id = u.user_id
                       AND date_diff('day', u.signed_up_at, event_at) > 14) AS retained
             FROM dim_users u)
       GROUP BY 1, 2""",
    "dim_users",
)
PATHS_TO_UPGRADE_SQL = with_ctes(
    """SELECT path, next_step, users, 100.0::DOUBLE * users / sum(users) OVER (PARTITION BY path) AS share_pct
       FROM (SELECT array_to_string(steps[1:i], ' > ') AS path, steps[i + 1] AS next_step, count(*) AS users
             FROM (SELECT u.user_id, coalesce(list(s.event_name ORDER BY s.at, s.event_name) FILTER (
                            s.at IS NOT NULL AND (s.event_name = 'upgrade' OR up.at IS NULL OR (s.at, s.event_name) < (up.at, 'upgrade'))), []) AS steps
                   FROM users u
                   LEFT JOIN (SELECT user_id, event_name, min(event_at) AS at FROM events
                              WHERE event_at IS NOT NULL AND event_name <> 'signup' GROUP BY 1, 2) s USING (user_id)
                   LEFT JOIN (SELECT user_id, min(event_at) AS at FROM events WHERE event_name = 'upgrade' GROUP BY 1) up USING (user_id)
                   GROUP BY 1) w, LATERAL (SELECT unnest(range(len(steps) + 1)) AS i)
             GROUP BY 1, 2)""",
    "users",
    "events",
)
BILLING_RECONCILIATION_SQL = with_ctes(
    """SELECT user_id, change, change_date, coalesce(r.n, 0)::BIGINT AS records, coalesce(e.n, 0)::BIGINT AS events,
              coalesce(r.amount, 0)::DECIMAL(38,2) AS monthly_revenue_usd,
              CASE WHEN coalesce(r.n, 0) = coalesce(e.n, 0) THEN 'matched'
                   WHEN coalesce(e.n, 0) < coalesce(r.n, 0) THEN 'event_missing' ELSE 'record_missing' END AS status
       FROM (SELECT user_id, 'upgrade' AS change, subscription_started_at::DATE AS change_date, count(*) AS n,
                    sum(monthly_revenue_usd) AS amount FROM subs WHERE plan <> 'free' GROUP BY ALL
             UNION ALL
             SELECT user_id, 'cancel', subscription_ended_at::DATE, count(*), sum(monthly_revenue_usd)
             FROM subs WHERE plan <> 'free' AND subscription_ended_at IS NOT NULL GROUP BY ALL) r
       FULL JOIN (SELECT user_id, event_name AS change, event_at::DATE AS change_date, count(*) AS n
                  FROM events WHERE event_name IN ('upgrade', 'cancel') GROUP BY ALL) e USING (user_id, change, change_date)""",
    "subs",
    "events",
)
CUSTOMER_SURVIVAL_SQL = with_ctes(
    """SELECT t.acquisition_channel, t.tenure_days, t.at_risk, t.lost,
              (SELECT product(1 - o.lost / o.at_risk) FROM tenures o
               WHERE o.acquisition_channel IS NOT DISTINCT FROM t.acquisition_channel AND o.tenure_days <= t.tenure_days) AS survival
       FROM tenures t WHERE t.lost > 0""",
    "tenures",
)
EXPERIMENT_REVENUE_IMPACT_SQL = with_ctes(
    """SELECT *, lift / nullif(standard_error, 0) AS z_score, lift - 1.96 * standard_error AS ci_lower,
              lift + 1.96 * standard_error AS ci_upper,
              coalesce(abs(lift / nullif(standard_error, 0)) > 1.96, false) AS is_statistically_significant
       FROM (SELECT channel AS acquisition_channel, count(*) FILTER (arm = 'A') AS a_users, count(*) FILTER (arm = 'B') AS b_users,
                    avg(revenue) FILTER (arm = 'A') AS a_revenue_per_user, avg(revenue) FILTER (arm = 'B') AS b_revenue_per_user,
                    avg(revenue) FILTER (arm = 'B') - avg(revenue) FILTER (arm = 'A') AS lift,
                    sqrt(var_samp(revenue) FILTER (arm = 'A') / count(*) FILTER (arm = 'A')
                       + var_samp(revenue) FILTER (arm = 'B') / count(*) FILTER (arm = 'B')) AS standard_error
             FROM (SELECT acquisition_channel AS channel, false AS overall, * FROM revenue_since_assignment WHERE acquisition_channel IS NOT NULL
                   UNION ALL SELECT NULL, true, * FROM revenue_since_assignment)
             GROUP BY channel, overall
             HAVING count(*) FILTER (arm = 'A') >= 30 AND count(*) FILTER (arm = 'B') >= 30)""",
    "revenue_since_assignment",
)
