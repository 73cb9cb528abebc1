-- Touches and spend for every observed day and channel.
-- uses: live_touches
WITH days AS (SELECT DISTINCT ts::DATE AS date FROM touches WHERE ts IS NOT NULL),
named AS (SELECT lower(channel) AS channel FROM touches UNION SELECT lower(channel) FROM ad_spend)
SELECT d.date, n.channel,
       (SELECT count(*) FROM live_touches t
        WHERE t.ts::DATE = d.date AND lower(t.channel) = n.channel) AS touch_count,
       (SELECT coalesce(sum(spend), 0)::DECIMAL(18, 2) FROM ad_spend s
        WHERE s.spend_date = d.date AND lower(s.channel) = n.channel) AS spend
FROM days d, named n
WHERE n.channel IS NOT NULL
