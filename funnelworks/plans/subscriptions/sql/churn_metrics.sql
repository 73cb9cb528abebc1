-- Churn per tier and period of enrollment.
-- uses: tier_periods, match_exits
SELECT p.date, p.tier, p.grain, coalesce(sum(churn), 0)::BIGINT AS saas_churn_count,
       coalesce(round(sum(if(p.grain = 'total', previous_saas, previous_asp)) / count(exit_id)), 0)::BIGINT
           AS saas_churn_asp,
       saas_churn_count * saas_churn_asp AS saas_churn_mrr
FROM tier_periods p
LEFT JOIN match_exits m ON m.tier = p.tier AND m.enrollment_ts::DATE BETWEEN p.first_day AND p.last_day
GROUP BY p.date, p.tier, p.grain
