-- First-touch, last-touch and equal-weight credit per channel.
-- uses: journey_steps, latest_enrollment
SELECT channel, count(*) FILTER (step = 1) AS first_credit, count(*) FILTER (step = steps) AS last_credit,
       sum(1 / steps) AS linear_credit, sum(coalesce(amount, 0) / steps) AS linear_amount
FROM journey_steps JOIN latest_enrollment ON account_id = entity_id
WHERE kind = 'account'
GROUP BY channel
