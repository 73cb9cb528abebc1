-- Spend against lifetime value per month and channel.
WITH costs AS (
    SELECT date_trunc('month', spend_date)::DATE AS month, lower(channel) AS channel, sum(spend) AS cost
    FROM ad_spend
    GROUP BY 1, 2
),
gains AS (
    SELECT date_trunc('month', signup_date)::DATE AS month, lower(signup_channel) AS channel,
           count(*) AS orgs, count(enrollment_date) AS customers,
           sum(eltv_2) FILTER (enrollment_date IS NOT NULL) AS worth
    FROM orgs
    GROUP BY 1, 2
)
SELECT month, channel, coalesce(cost, 0)::DECIMAL(18, 2) AS spend, coalesce(gains.orgs, 0) AS signups,
       coalesce(customers, 0) AS enrolled, coalesce(worth, 0)::DECIMAL(18, 2) AS lifetime_value,
       spend / nullif(enrolled, 0) AS cost_per_enrollment,
       CASE WHEN spend > 0 THEN lifetime_value / spend END AS value_to_cost
FROM costs FULL JOIN gains USING (month, channel)
WHERE month IS NOT NULL AND channel IS NOT NULL
