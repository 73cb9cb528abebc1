-- Early exits per tier and period of enrollment.
-- uses: tier_periods, match_exits
SELECT p.date, p.tier, p.grain, coalesce(sum(lit), 0)::BIGINT AS saas_lit_count,
       coalesce(round(sum(asp) / count(asp)), 0)::BIGINT AS saas_lit_asp,
       saas_lit_count * saas_lit_asp AS saas_lit_mrr
FROM tier_periods p
LEFT JOIN match_exits m ON m.tier = p.tier AND m.enrollment_ts::DATE BETWEEN p.first_day AND p.last_day
GROUP BY p.date, p.tier, p.grain
