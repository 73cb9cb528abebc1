-- Cost lines of channels that have had a touch, with their category.
-- uses: channel_groups
SELECT s.spend_date AS date, coalesce(g.category, 'Organic Other') AS category, s.spend
FROM ad_spend s LEFT JOIN channel_groups g ON g.channel = lower(s.channel)
WHERE lower(s.channel) IN (SELECT lower(channel) FROM touches)
