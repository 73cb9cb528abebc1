-- The attribution report per day and channel.
-- uses: marketing_performance
SELECT date, channel, count(*) AS touch_rows, count(DISTINCT entity_id) AS entities,
       sum(window_weight) AS weighted_leads,
       coalesce(sum(window_weight) FILTER (demo_attended = 1), 0) AS weighted_demos,
       coalesce(sum(window_weight) FILTER (enrolled = 1), 0) AS weighted_enrollments,
       spend, prior_spend, click_count, impression_count
FROM marketing_performance
GROUP BY ALL
