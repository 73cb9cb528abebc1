-- The last touch of each lead or account.
-- uses: live_touches, channel_groups
WITH used AS (SELECT * FROM live_touches WHERE ts::DATE <= DATE '2025-05-15'),
latest AS (
    SELECT * FROM (SELECT DISTINCT ON (account_id) * FROM used ORDER BY ts DESC, touch_id DESC)
    WHERE account_id IS NOT NULL
    UNION ALL
    SELECT * FROM (SELECT DISTINCT ON (lead_id) * FROM used ORDER BY ts DESC, touch_id DESC)
    WHERE account_id IS NULL AND lead_id IS NOT NULL
),
labelled AS (
    SELECT touch_id, entity_id, ts::DATE AS date, coalesce(lower(channel), 'null') AS channel FROM latest
)
SELECT labelled.*, coalesce(category, 'Organic Other') AS category
FROM labelled LEFT JOIN channel_groups USING (channel)
