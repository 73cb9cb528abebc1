-- Touches per channel, month and hour of Pacific time.
-- uses: live_touches
SELECT lower(channel) AS channel, year(clock)::INT AS year, month(clock)::INT AS month, hour(clock)::INT AS hour,
       count(*) AS touch_count, count(DISTINCT clock::DATE) AS active_days
FROM (SELECT *, timezone('America/Los_Angeles', timezone('UTC', ts)) AS clock FROM live_touches)
WHERE ts IS NOT NULL AND channel IS NOT NULL
GROUP BY 1, 2, 3, 4
