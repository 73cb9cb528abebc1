-- Each entity's first and last touch.
-- uses: live_touches
WITH used AS (
    SELECT entity_id, touch_id, ts, coalesce(lower(channel), 'null') AS channel
    FROM live_touches
    WHERE ts IS NOT NULL
)
SELECT entity_id, f.touch_id AS first_touch_id, f.ts AS first_ts, f.channel AS first_channel,
       l.touch_id AS last_touch_id, l.ts AS last_ts, l.channel AS last_channel
FROM (SELECT DISTINCT ON (entity_id) * FROM used ORDER BY ts, touch_id) f
JOIN (SELECT DISTINCT ON (entity_id) * FROM used ORDER BY ts DESC, touch_id DESC) l USING (entity_id)
