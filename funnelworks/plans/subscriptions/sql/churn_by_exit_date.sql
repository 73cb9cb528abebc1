-- Churn per tier and period in which it was recorded.
-- uses: tier_periods, match_exits
WITH losses AS (
    SELECT m.*, greatest(h.ts, m.enrollment_ts)::DATE AS recorded_on
    FROM match_exits m JOIN plan_history h ON h.history_id = m.exit_id
)
SELECT p.date, p.tier, p.grain, coalesce(sum(churn), 0)::BIGINT AS saas_churn_count,
       coalesce(round(sum(if(p.grain = 'total', previous_saas, previous_asp)) / count(exit_id)), 0)::BIGINT
           AS saas_churn_asp,
       saas_churn_count * saas_churn_asp AS saas_churn_mrr
FROM tier_periods p
LEFT JOIN losses l ON l.tier = p.tier AND l.recorded_on BETWEEN p.first_day AND p.last_day
GROUP BY p.date, p.tier, p.grain
