-- Accounts at each milestone by vertical and journey length.
-- uses: entity_funnel
WITH banded AS (
    SELECT * REPLACE (coalesce(lower(vertical), 'unknown') AS vertical),
           CASE WHEN touch_count >= 8 THEN '8+' WHEN touch_count >= 4 THEN '4-7'
                WHEN touch_count >= 2 THEN '2-3' ELSE '1' END AS length_band
    FROM entity_funnel
    WHERE kind = 'account'
)
SELECT vertical, length_band, count(*) AS accounts, count(booked_date) AS booked,
       count(attended_date) AS attended, count(enrollment_date) AS enrolled,
       count(*) FILTER (loss_1 = 1 OR loss_2 = 1) AS lost, enrolled / accounts AS enrollment_rate
FROM banded
GROUP BY ROLLUP (vertical, length_band)
HAVING count(*) > 0
