-- The least-squares line of daily touches on daily spend, per channel.
-- uses: calendar_days, live_touches
WITH observations AS (
    SELECT c.channel,
           (SELECT coalesce(sum(spend), 0) FROM ad_spend s
            WHERE s.spend_date = d.date AND lower(s.channel) = c.channel) AS x,
           (SELECT count(*) FROM live_touches t WHERE t.ts::DATE = d.date AND lower(t.channel) = c.channel) AS y
    FROM calendar_days d, (SELECT DISTINCT lower(channel) AS channel FROM ad_spend) c
)
SELECT channel, sum(x)::DECIMAL(18, 2) AS total_spend,
       covar_pop(y, x) / var_pop(x) AS slope, avg(y) - slope * avg(x) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END AS r_squared
FROM observations
GROUP BY channel
HAVING count(DISTINCT x) > 1
