-- Every change of features or plan with its plan ids, fees, add-ons and sales deal.
-- uses: upsell_report, sales_evidence
WITH fees AS (
    SELECT history_id, previous_plan_id, plan_id,
           if(org_id IS NULL, NULL, lag(saas) OVER timeline) AS previous_saas, saas,
           if(org_id IS NULL, NULL, lag(featuresum) OVER timeline) AS previous_featuresum, featuresum
    FROM plan_history
    WINDOW timeline AS (PARTITION BY org_id ORDER BY ts NULLS LAST, history_id)
)
SELECT r.history_id, r.org_id, ts, feature_change, plan_change, attach_type, fees.* EXCLUDE (history_id),
       (coalesce(saas, 0) + coalesce(featuresum, 0) - coalesce(previous_saas, 0) - coalesce(previous_featuresum, 0))
           ::DECIMAL(18, 2) AS mrr_change,
       if(changed = '', [], string_split(changed, ',')) AS changed,
       opportunity_id, e.upsell_close_date, upsell_vertical
FROM upsell_report r
JOIN fees ON fees.history_id = r.history_id
LEFT JOIN sales_evidence e ON e.org_id = r.org_id
WHERE feature_change <> 'same' OR plan_change <> 'same'
