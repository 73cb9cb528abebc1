-- The latest sales demo of each lead or account.
WITH used AS (FROM crm_activities WHERE kind = 'demo' AND record_type = 'Sales Demo' AND NOT is_deleted)
SELECT activity_id, coalesce(account_id, lead_id) AS entity_id,
       ts::DATE AS booked_date, attended_ts::DATE AS attended_date
FROM (
    FROM (SELECT DISTINCT ON (account_id) * FROM used ORDER BY ts DESC NULLS LAST, activity_id DESC)
    WHERE account_id IS NOT NULL
    UNION ALL
    FROM (SELECT DISTINCT ON (lead_id) * FROM used ORDER BY ts DESC NULLS LAST, activity_id DESC)
    WHERE account_id IS NULL AND lead_id IS NOT NULL
)
