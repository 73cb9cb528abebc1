-- Every history row with its flags, deltas and classes.
-- uses: feature_states, changed_features, net_headcount, sales_evidence
SELECT h.history_id, h.org_id, h.ts, h.plan_name,
       (SELECT min(plan_name) FROM plan_history p WHERE p.plan_id = h.previous_plan_id) AS previous_plan_name,
       f.* EXCLUDE (history_id), changed, count_delta, paid_delta, free_delta,
       CASE sign(count_delta)
           WHEN -1 THEN if(coalesce(plan_name, 'Expired') = 'Expired', 'loss', if(paid_delta > 0, 'downsell', 'same'))
           WHEN 1 THEN if(paid_delta > 0, 'upsell', if(planchange > 0, 'plan change', 'same'))
           ELSE 'same'
       END AS feature_change,
       CASE if(planchange > 0, sign(plan_id - previous_plan_id), 0)
           WHEN 1 THEN 'plan upgrade' WHEN -1 THEN 'plan downgrade' ELSE 'same'
       END AS plan_change,
       o.vertical, o.tier, o.org_type, employee_count, upsell_close_date, project_status,
       CASE WHEN (planchange > 0 OR features <> '[]') IS NOT TRUE THEN 'not_attached'
            WHEN upsell_close_date IS NULL AND project_status IS NULL THEN 'self_attached'
            ELSE 'sales_attached'
       END AS attach_type
FROM plan_history h
JOIN feature_states f ON f.history_id = h.history_id
JOIN changed_features c ON c.history_id = h.history_id
LEFT JOIN orgs o ON o.org_id = h.org_id
LEFT JOIN net_headcount n ON n.org_id = h.org_id
LEFT JOIN sales_evidence e ON e.org_id = h.org_id
