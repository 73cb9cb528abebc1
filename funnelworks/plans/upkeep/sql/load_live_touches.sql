-- The stored touches per day.
-- uses: live_touches
SELECT ts::DATE AS date, count(*) AS touch_count,
       count(*) FILTER (loaded_at > ts + INTERVAL 24 HOUR) AS late_count, max(loaded_at) AS last_loaded_at
FROM live_touches
WHERE ts IS NOT NULL AND entity_id IS NOT NULL
GROUP BY 1
