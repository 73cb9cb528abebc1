-- Distinct touches, spend and cost per touch by channel and Pacific day, with bursts of five minutes.
-- uses: live_touches, daily_spend
WITH kept AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket
    FROM live_touches
    WHERE ts IS NOT NULL AND entity_id IS NOT NULL AND channel IS NOT NULL
    QUALIFY 1 = if(account_id IS NULL,
                   row_number() OVER (PARTITION BY lead_id, lower(channel), bucket ORDER BY ts DESC, touch_id DESC),
                   row_number() OVER (PARTITION BY account_id, lower(channel), bucket ORDER BY ts DESC, touch_id DESC))
),
counted AS (
    SELECT timezone('America/Los_Angeles', timezone('UTC', ts))::DATE AS date, lower(channel) AS channel,
           count(*) AS touches, count(DISTINCT entity_id) AS reached
    FROM kept
    GROUP BY 1, 2
)
SELECT date, channel, coalesce(touches, 0) AS touch_rows, coalesce(reached, 0) AS entities, spend,
       spend::DOUBLE / touches AS cost_per_touch
FROM counted FULL JOIN daily_spend USING (date, channel)
