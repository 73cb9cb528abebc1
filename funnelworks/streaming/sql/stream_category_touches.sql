-- Daily touches per category.
-- uses: live_touches, channel_groups
SELECT ts::DATE AS date, coalesce(category, 'Organic Other') AS category,
       count(*) AS touch_count, count(account_id) AS account_touches
FROM live_touches t LEFT JOIN channel_groups g ON g.channel = lower(t.channel)
WHERE ts IS NOT NULL
GROUP BY 1, 2
