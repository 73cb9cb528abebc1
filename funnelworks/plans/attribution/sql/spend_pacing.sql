-- Month-to-date spend per channel, beside that of a month earlier.
-- uses: calendar_days, daily_spend
WITH paced AS (
    SELECT d.date, c.channel,
           (SELECT coalesce(sum(spend), 0)::DECIMAL(18, 2) FROM daily_spend s
            WHERE s.channel = c.channel AND s.date BETWEEN date_trunc('month', d.date) AND d.date) AS month_to_date
    FROM calendar_days d, (SELECT DISTINCT channel FROM daily_spend) c
)
SELECT p.*, earlier.month_to_date AS prior_month_to_date,
       CASE WHEN earlier.month_to_date > 0 THEN p.month_to_date / earlier.month_to_date END AS pace
FROM paced p LEFT JOIN paced earlier ON earlier.channel = p.channel AND earlier.date = p.date - INTERVAL 1 MONTH
