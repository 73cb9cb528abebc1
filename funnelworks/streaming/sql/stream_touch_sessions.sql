-- Each entity's visits, split at gaps of more than 30 minutes.
-- uses: live_touches
WITH gaps AS (
    SELECT entity_id, ts, ts > lag(ts) OVER (PARTITION BY entity_id ORDER BY ts) + INTERVAL 30 MINUTE AS breaks
    FROM live_touches
    WHERE ts IS NOT NULL AND entity_id IS NOT NULL
)
SELECT entity_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS touch_count
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY entity_id ORDER BY ts) AS visit FROM gaps)
GROUP BY entity_id, visit
