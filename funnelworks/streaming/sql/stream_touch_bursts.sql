-- The last touch and size of each account's bursts.
-- uses: live_touches
SELECT account_id, coalesce(lower(channel), 'null') AS channel, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket,
       last(touch_id ORDER BY ts, touch_id) AS touch_id, max(ts) AS ts, count(*) AS burst_size
FROM live_touches
WHERE ts IS NOT NULL AND account_id IS NOT NULL
GROUP BY 1, 2, 3
