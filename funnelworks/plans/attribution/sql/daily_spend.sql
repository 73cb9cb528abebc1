-- Spend per day and channel, with that of a month earlier.
WITH days AS (
    SELECT spend_date AS date, lower(channel) AS channel, sum(spend)::DECIMAL(18, 2) AS spend,
           sum(click_count)::BIGINT AS click_count, sum(impression_count)::BIGINT AS impression_count
    FROM ad_spend
    WHERE spend_date IS NOT NULL AND channel IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.*, earlier.spend AS prior_spend
FROM days d LEFT JOIN days earlier ON earlier.channel = d.channel AND earlier.date = d.date - INTERVAL 1 MONTH
