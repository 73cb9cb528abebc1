-- Revenue moved per month and kind of change.
-- uses: upsell_report
WITH moves AS (
    SELECT history_id, coalesce(saas, 0) + coalesce(featuresum, 0) AS revenue,
           revenue - lag(revenue, 1, 0) OVER (PARTITION BY org_id ORDER BY ts, history_id) AS moved
    FROM plan_history
    WHERE org_id IS NOT NULL AND ts IS NOT NULL
)
SELECT date_trunc('month', ts)::DATE AS month, feature_change, plan_change, attach_type, count(*) AS changes,
       count(DISTINCT org_id) AS organizations, sum(moved)::DECIMAL(18, 2) AS mrr_change
FROM upsell_report JOIN moves USING (history_id)
WHERE (feature_change, plan_change) <> ('same', 'same')
GROUP BY ALL
