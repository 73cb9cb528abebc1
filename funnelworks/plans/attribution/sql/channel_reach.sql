-- The distinct entities that each channel has reached up to each of its days.
-- uses: live_touches
SELECT DISTINCT ts::DATE AS date, lower(channel) AS channel,
       count(DISTINCT entity_id) OVER (PARTITION BY lower(channel) ORDER BY ts::DATE) AS entities
FROM live_touches
WHERE ts IS NOT NULL AND channel IS NOT NULL AND entity_id IS NOT NULL
