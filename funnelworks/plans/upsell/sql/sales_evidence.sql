-- The latest upsell deal and completed upsell project per organization.
WITH deals AS (
    SELECT DISTINCT ON (org_id) org_id, opportunity_id, close_date AS upsell_close_date, vertical AS upsell_vertical
    FROM opportunities
    WHERE record_type = 'Upsell' AND NOT is_deleted
    ORDER BY close_date DESC NULLS LAST, opportunity_id DESC
),
completed AS (
    SELECT org_id, max(activity_id) AS project_id, status AS project_status
    FROM crm_activities
    WHERE kind = 'project' AND record_type = 'Upsell' AND status = 'Completed' AND NOT is_deleted
    GROUP BY ALL
)
SELECT * FROM deals FULL JOIN completed USING (org_id) WHERE org_id IS NOT NULL
