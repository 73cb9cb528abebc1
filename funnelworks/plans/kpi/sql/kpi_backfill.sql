-- The KPI report of each date since New Year, recomputed from the facts dated up to that date.
-- uses: calendar_days, grain_units, live_touches, channel_groups, lead_categories, category_spend
-- uses: enrollment_last_touch, clean_enrollments, subscription_exits, paying_tiers, method_payments
WITH reports AS (SELECT date FROM calendar_days WHERE date >= DATE '2025-01-01'),
periods AS (SELECT date, grain, date_trunc(unit, date)::DATE AS first_day FROM reports, grain_units),

seen AS (
    SELECT date, touch_id, ts, lead_id, account_id, coalesce(lower(channel), 'null') AS channel
    FROM reports JOIN live_touches ON ts::DATE <= date
),
leads AS (
    SELECT date, ts::DATE AS day, coalesce(category, 'Organic Other') AS category
    FROM (
        SELECT * FROM (SELECT DISTINCT ON (date, account_id) * FROM seen ORDER BY ts DESC, touch_id DESC)
        WHERE account_id IS NOT NULL
        UNION ALL
        SELECT * FROM (SELECT DISTINCT ON (date, lead_id) * FROM seen ORDER BY ts DESC, touch_id DESC)
        WHERE account_id IS NULL AND lead_id IS NOT NULL
    ) LEFT JOIN channel_groups USING (channel)
),
category_totals AS (
    SELECT p.date, c.category, p.grain,
           (SELECT count(*) FROM leads l
            WHERE l.date = p.date AND l.category = c.category AND l.day >= p.first_day) AS lead_count,
           (SELECT coalesce(round(sum(spend)), 0)::BIGINT FROM category_spend s
            WHERE s.category = c.category AND s.date BETWEEN p.first_day AND p.date) AS spent,
           (SELECT count(*) FROM enrollment_last_touch e
            WHERE e.category = c.category AND e.date BETWEEN p.first_day AND p.date) AS enrollments
    FROM periods p, lead_categories c
),

matched AS (
    SELECT r.date, e.history_id, e.tier, e.enrollment_ts::DATE AS day, e.asp,
           x.lit, x.churn, x.previous_saas, x.previous_asp
    FROM reports r
    JOIN clean_enrollments e ON e.enrollment_ts::DATE <= r.date
    LEFT JOIN subscription_exits x
           ON x.org_id = e.org_id AND x.last_enrollment_ts = e.enrollment_ts AND x.ts::DATE <= r.date
),
spans AS (
    SELECT date, grain, first_day, date AS last_day FROM periods
    UNION ALL
    SELECT date, 'total', DATE '2023-01-01', date FROM reports
    UNION ALL
    SELECT date, 'opening', DATE '2023-01-01', date_trunc('month', date)::DATE - 1 FROM reports
),
tier_totals AS (
    SELECT s.date, s.tier, s.grain, count(DISTINCT history_id) AS starts,
           coalesce(sum(lit), 0) AS lits, coalesce(sum(churn), 0) AS churns,
           coalesce(round(sum(asp) FILTER (is_first) / count(asp) FILTER (is_first)), 0) AS start_price,
           coalesce(round(sum(asp) / count(asp)), 0) AS lit_price,
           coalesce(round(sum(if(grain = 'total', previous_saas, previous_asp)) / count(previous_asp)), 0)
               AS churn_price,
           starts - lits - churns AS accounts,
           starts * start_price - lits * lit_price AS net_revenue,
           net_revenue - churns * churn_price AS revenue
    FROM (FROM spans, paying_tiers) s
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY date, history_id) = 1 AS is_first FROM matched) m
           ON m.date = s.date AND m.tier = s.tier AND m.day BETWEEN s.first_day AND s.last_day
    GROUP BY s.date, s.tier, s.grain
),

method_totals AS (
    SELECT p.date, m.method, p.grain, count(DISTINCT org_id) AS payers, round(sum(amount))::BIGINT AS volume
    FROM periods p JOIN method_payments m ON m.date BETWEEN p.first_day AND p.date
    GROUP BY p.date, m.method, p.grain
    HAVING max(m.date) = p.date
),

figures AS (
    SELECT date, category, grain, MAP {
        'lead_count': lead_count,
        'lead_spend': spent,
        'lead_cpl': if(lead_count > 0, round(spent / lead_count), 0),
        'ffc': if(lead_count > 0, round(1000 * enrollments / lead_count) / 10, 0)
    } AS by_type
    FROM category_totals
    UNION ALL
    SELECT g.date, g.tier, g.grain, MAP {
        'gross_saas_enrolled': g.starts,
        'gross_saas_asp': g.start_price,
        'gross_saas_mrr': g.starts * g.start_price,
        'saas_lit_count': g.lits,
        'saas_lit_asp': g.lit_price,
        'saas_lit_mrr': g.lits * g.lit_price,
        'saas_churn_count': g.churns,
        'saas_churn_asp': g.churn_price,
        'saas_churn_mrr': g.churns * g.churn_price,
        'net_saas_enrolled': g.starts - g.lits,
        'net_saas_asp': if(g.starts > g.lits, round(g.net_revenue / (g.starts - g.lits)), 0),
        'net_saas_mrr': g.net_revenue,
        'saas_ending_accounts': t.accounts,
        'saas_ending_accounts_asp': if(t.accounts > 0, round(t.revenue / t.accounts), 0),
        'saas_ending_accounts_mrr': t.revenue,
        'saas_lit_percentage': if(m.starts = 0, 0, round(100 * m.lits / m.starts)),
        'saas_churn_percentage': if(o.accounts = 0, 0, round(100 * m.churns / o.accounts))
    }
    FROM tier_totals g
    JOIN tier_totals t ON t.date = g.date AND t.tier = g.tier AND t.grain = 'total'
    JOIN tier_totals m ON m.date = g.date AND m.tier = g.tier AND m.grain = 'monthly'
    JOIN tier_totals o ON o.date = g.date AND o.tier = g.tier AND o.grain = 'opening'
    UNION ALL
    SELECT date, method, grain, MAP {
        'fin_tech_attached': payers,
        'fin_tech_gmv': volume,
        'fin_tech_gmv_per_org': if(payers > 0, round(volume / payers), 0)
    }
    FROM method_totals
),
metrics AS (
    SELECT date, category, grain, unnest(map_keys(by_type)) AS type, unnest(map_values(by_type)) AS value
    FROM figures
)
SELECT date, type, category,
       max(value) FILTER (grain = 'daily') AS daily,
       max(value) FILTER (grain = 'weekly') AS weekly,
       max(value) FILTER (grain = 'monthly') AS monthly,
       max(value) FILTER (grain = 'quarterly') AS quarterly,
       max(value) FILTER (grain = 'annually') AS annually
FROM metrics
GROUP BY ALL
