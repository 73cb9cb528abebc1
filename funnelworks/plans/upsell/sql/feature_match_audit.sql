-- History rows per feature and verdict of the exact and the substring rule.
-- uses: feature_flags
SELECT feature, flag AS exact_state,
       CASE WHEN feature <> 'tags_report' AND strpos(features, '"' || feature || '","price":0') > 0 THEN 'free'
            WHEN feature = 'intercom' AND strpos(features, 'mobile_intercom_support') > 0 THEN '0'
            WHEN strpos(features, feature) > 0 THEN '1'
            ELSE '0'
       END AS substring_state,
       count(*) AS history_rows
FROM feature_flags JOIN plan_history USING (history_id)
GROUP BY ALL
