-- One touch per lead or account, channel and ten-minute slot.
-- uses: live_touches
WITH used AS (
    SELECT touch_id, entity_id, lead_id, account_id, ts, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket,
           lower(channel) AS channel, lower(subchannel) AS subchannel
    FROM live_touches
    WHERE ts IS NOT NULL AND entity_id IS NOT NULL
)
SELECT touch_id, entity_id, ts, bucket, channel, subchannel
FROM used t
WHERE NOT EXISTS (
    FROM used later
    WHERE later.bucket = t.bucket AND later.channel IS NOT DISTINCT FROM t.channel
      AND if(t.account_id IS NULL, later.lead_id = t.lead_id, later.account_id = t.account_id)
      AND (later.ts, later.touch_id) > (t.ts, t.touch_id)
)
