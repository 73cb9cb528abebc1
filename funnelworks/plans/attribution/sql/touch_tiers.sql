-- Each touch with its organization's tier on that day.
-- uses: live_touches, resolve_entity
SELECT touch_id, r.org_id, t.ts::DATE AS date, lower(channel) AS channel,
       (SELECT coalesce(h.tier, 'legacy') FROM plan_history h
        WHERE h.org_id = r.org_id AND h.ts::DATE <= t.ts::DATE
        ORDER BY h.ts DESC, h.history_id DESC LIMIT 1) AS tier
FROM live_touches t JOIN resolve_entity r USING (touch_id)
WHERE t.ts IS NOT NULL AND r.org_id IS NOT NULL
