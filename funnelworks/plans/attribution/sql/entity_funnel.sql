-- Each journey with its milestones.
-- uses: touch_paths, latest_demo, latest_enrollment
SELECT entity_id, kind, org_id, vertical, touch_count, path_weight,
       booked_date, attended_date, enrollment_date, amount, pod,
       (lower(loss_type) IS NOT DISTINCT FROM 'loss_1')::INT AS loss_1,
       (lower(loss_type) IS NOT DISTINCT FROM 'loss_2')::INT AS loss_2
FROM touch_paths
LEFT JOIN (SELECT DISTINCT ON (entity_id) * FROM latest_demo ORDER BY activity_id DESC) USING (entity_id)
LEFT JOIN latest_enrollment ON account_id = entity_id
