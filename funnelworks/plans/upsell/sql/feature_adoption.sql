-- Holders of each feature at every month end.
-- uses: month_end_states, calendar_months, feature_flags, feature_catalog
WITH holdings AS (
    SELECT month, feature, flag, lag(flag, 1, '0') OVER (PARTITION BY org_id, feature ORDER BY month) AS was
    FROM month_end_states JOIN feature_flags USING (history_id)
)
SELECT month, feature, count(*) FILTER (flag = '1') AS paid_orgs, count(*) FILTER (flag = 'free') AS free_orgs,
       count(*) FILTER (flag <> '0' AND was = '0') AS gained, count(*) FILTER (flag = '0' AND was <> '0') AS dropped
FROM (FROM calendar_months, feature_catalog) LEFT JOIN holdings USING (month, feature)
GROUP BY month, feature
