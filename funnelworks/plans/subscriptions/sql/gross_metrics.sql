-- Starts, their mean price and their revenue per tier and period.
-- uses: tier_periods, clean_enrollments
SELECT p.date, p.tier, p.grain, count(e.history_id) AS gross_saas_enrolled,
       coalesce(round(sum(asp) / count(asp)), 0)::BIGINT AS gross_saas_asp,
       gross_saas_enrolled * gross_saas_asp AS gross_saas_mrr
FROM tier_periods p
LEFT JOIN clean_enrollments e ON e.tier = p.tier AND e.enrollment_ts::DATE BETWEEN p.first_day AND p.last_day
GROUP BY p.date, p.tier, p.grain
