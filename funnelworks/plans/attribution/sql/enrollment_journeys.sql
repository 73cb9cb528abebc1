-- Each enrollment with the ordered touches that led to it.
-- uses: clean_enrollments, dedup_bursts, resolve_entity
WITH served AS (
    SELECT t.touch_id, t.ts, t.channel, arg_min(e.history_id, e.enrollment_ts) AS history_id
    FROM dedup_bursts t
    JOIN resolve_entity r USING (touch_id)
    JOIN clean_enrollments e ON e.org_id = r.org_id AND e.enrollment_ts::DATE >= t.ts::DATE
    WHERE t.channel IS NOT NULL
    GROUP BY ALL
),
journeys AS (
    SELECT history_id, list(channel ORDER BY ts, touch_id) AS path,
           list(channel || strftime(ts, ' : %Y-%m-%d') ORDER BY ts, touch_id) AS dated_path, count(*) AS steps
    FROM served
    GROUP BY history_id
)
SELECT history_id, org_id, enrollment_ts::DATE AS date, coalesce(path, []) AS path,
       coalesce(dated_path, []) AS dated_path, coalesce(steps, 0) AS touch_count, 1 / steps AS path_weight
FROM clean_enrollments LEFT JOIN journeys USING (history_id)
