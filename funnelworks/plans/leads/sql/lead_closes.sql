-- The last touches at every month-end close, each close worked out by itself and compared with the one before.
-- uses: calendar_months, live_touches, channel_groups
WITH standing AS (
    SELECT DISTINCT month, touch_id, ts, lead_id, account_id, channel
    FROM calendar_months JOIN live_touches t ON loaded_at < month + INTERVAL 1 MONTH
    WHERE ts::DATE <= DATE '2025-05-15' AND entity_id IS NOT NULL AND NOT EXISTS (
        FROM touches gone
        WHERE gone.touch_id = t.touch_id AND gone.is_deleted AND gone.loaded_at < month + INTERVAL 1 MONTH
    )
),
leads AS (
    FROM standing
    QUALIFY 1 = if(account_id IS NULL,
                   row_number() OVER (PARTITION BY month, lead_id ORDER BY ts DESC, touch_id DESC),
                   row_number() OVER (PARTITION BY month, account_id ORDER BY ts DESC, touch_id DESC))
),
compared AS (
    SELECT month, touch_id, ts, channel, bool_or(is_current) AS is_lead, bool_or(NOT is_current) AS was_lead
    FROM (SELECT *, true AS is_current FROM leads
          UNION ALL SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month), false FROM leads)
    WHERE month IN (FROM calendar_months)
    GROUP BY ALL
)
SELECT c.month AS close_month, date_trunc('month', c.ts)::DATE AS lead_month,
       coalesce(category, 'Organic Other') AS category,
       count(*) FILTER (is_lead) AS lead_count, count(*) FILTER (NOT was_lead) AS added,
       count(*) FILTER (NOT is_lead AND s.touch_id IS NOT NULL) AS superseded,
       count(*) FILTER (s.touch_id IS NULL) AS retracted
FROM compared c
LEFT JOIN standing s ON s.month = c.month AND s.touch_id = c.touch_id
LEFT JOIN channel_groups g ON g.channel = coalesce(lower(c.channel), 'null')
GROUP BY 1, 2, 3
