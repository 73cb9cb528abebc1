-- Each enrollment with the last account touch up to its day.
-- uses: clean_enrollments, live_touches, channel_groups
WITH candidates AS (
    SELECT p.org_id, t.ts, t.touch_id, coalesce(lower(t.channel), 'null') AS channel
    FROM live_touches t JOIN crm_parties p ON p.party_id = t.account_id
    WHERE NOT p.is_deleted
),
credited AS (
    SELECT DISTINCT ON (e.history_id)
           e.history_id, e.org_id, e.enrollment_ts::DATE AS date, c.touch_id, c.channel
    FROM clean_enrollments e
    LEFT JOIN candidates c ON c.org_id = e.org_id AND c.ts::DATE <= e.enrollment_ts::DATE
    ORDER BY c.ts DESC, c.touch_id DESC
)
SELECT credited.*, coalesce(category, 'Organic Other') AS category
FROM credited LEFT JOIN channel_groups USING (channel)
