-- Days from an organization's first touch to its enrollment, per first channel.
-- uses: live_touches, resolve_entity
WITH first_touches AS (
    SELECT DISTINCT ON (org_id) org_id, ts, coalesce(lower(channel), 'null') AS channel
    FROM live_touches JOIN resolve_entity USING (touch_id)
    WHERE ts IS NOT NULL
    ORDER BY ts, touch_id
),
waits AS (
    SELECT channel, (enrollment_date - ts::DATE)::INT AS days FROM first_touches JOIN orgs USING (org_id)
)
SELECT channel, count(*) AS organizations, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM waits
WHERE days >= 0
GROUP BY channel
