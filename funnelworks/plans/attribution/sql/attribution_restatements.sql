-- The credit of the days before 2025 as it was known then and as it is now, and the causes of the difference.
WITH earlier AS (
    WITH touches AS (SELECT * FROM main.touches WHERE loaded_at < DATE '2025-01-01'),
         opportunities AS (SELECT * FROM main.opportunities WHERE close_date < DATE '2025-01-01')
    SELECT * FROM ({{marketing_performance}})
), later AS (
    SELECT * FROM ({{marketing_performance}})
), flagged AS (
    SELECT date, channel, earlier.window_weight AS old_weight, later.window_weight AS new_weight,
           unnest(['weighted_leads', 'weighted_enrollments']) AS measure,
           unnest([1, earlier.enrolled]) AS old_flag, unnest([1, later.enrolled]) AS new_flag
    FROM earlier FULL JOIN later USING (touch_id, date, channel)
)
SELECT date, channel, measure,
       coalesce(sum(old_weight * old_flag), 0) AS reported,
       coalesce(sum(new_weight * new_flag) FILTER (old_weight IS NULL), 0) AS arrived,
       coalesce(-sum(old_weight * old_flag) FILTER (new_weight IS NULL), 0) AS dropped,
       coalesce(sum((new_weight - old_weight) * old_flag), 0) AS reweighted,
       coalesce(sum(new_weight * (new_flag - old_flag)), 0) AS converted,
       coalesce(sum(new_weight * new_flag), 0) AS restated
FROM flagged
WHERE date < DATE '2025-01-01'
GROUP BY date, channel, measure
