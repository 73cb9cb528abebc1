-- The history rows on which the upsell report and its version under the proposed rules disagree.
-- uses: feature_catalog, upsell_report
WITH proposed_catalog AS (
    FROM feature_catalog WHERE feature <> 'old_mobile_billing'
    UNION ALL VALUES ('postcard_marketing', 23), ('route_planner', 24)
),
listed AS (
    SELECT history_id, entry ->> '$.name' AS feature,
           if(bool_or(json_type(entry, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      AND TRY_CAST(entry ->> '$.price' AS DOUBLE) = 0), 'free', '1') AS flag
    FROM (SELECT history_id, unnest(json_extract(if(json_valid(features), features, '[]'), '$[*]')) AS entry
          FROM plan_history)
    GROUP BY ALL
),
flags AS (
    SELECT history_id, feature, place, coalesce(flag, '0') AS later,
           lag(later) OVER (PARTITION BY org_id, feature ORDER BY ts NULLS LAST, history_id) AS earlier
    FROM plan_history JOIN proposed_catalog ON org_id IS NOT NULL LEFT JOIN listed USING (history_id, feature)
),
differences AS (
    SELECT history_id, string_agg(feature, ',' ORDER BY place) AS names
    FROM flags WHERE later NOT IN ('free', earlier) GROUP BY history_id
),
deals AS (
    SELECT DISTINCT ON (org_id) org_id, opportunity_id, close_date FROM opportunities
    WHERE record_type IN ('Upsell', 'Renewal') AND NOT is_deleted
    ORDER BY close_date DESC NULLS LAST, opportunity_id DESC
),
completed AS (
    SELECT org_id, max(activity_id) AS project_id FROM crm_activities
    WHERE kind = 'project' AND record_type IN ('Upsell', 'Onboarding') AND status = 'Completed' AND NOT is_deleted
    GROUP BY org_id
)
SELECT history_id, org_id, ts, changed AS standard_changed, coalesce(names, '') AS proposed_changed,
       feature_change AS standard_feature_change,
       CASE sign(count_delta)
           WHEN -1 THEN if(coalesce(plan_name, 'Expired') = 'Expired', 'loss', if(names IS NULL, 'same', 'downsell'))
           WHEN 1 THEN if(names IS NULL, if(planchange > 0, 'plan change', 'same'), 'upsell')
           ELSE 'same'
       END AS proposed_feature_change,
       attach_type AS standard_attach_type,
       CASE WHEN attach_type = 'not_attached' THEN 'not_attached'
            WHEN close_date IS NULL AND project_id IS NULL THEN 'self_attached'
            ELSE 'sales_attached'
       END AS proposed_attach_type,
       opportunity_id, project_id
FROM upsell_report
JOIN (SELECT history_id, planchange FROM plan_history) USING (history_id)
LEFT JOIN differences USING (history_id) LEFT JOIN deals USING (org_id) LEFT JOIN completed USING (org_id)
WHERE (changed, feature_change, attach_type) <> (proposed_changed, proposed_feature_change, proposed_attach_type)
