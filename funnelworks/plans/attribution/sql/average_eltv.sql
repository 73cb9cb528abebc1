-- Mean lifetime-value estimates per signup day and channel.
SELECT signup_date AS date, lower(signup_channel) AS channel,
       avg(eltv_1) FILTER (enrollment_date IS NULL) AS prospect_eltv,
       avg(eltv_2) FILTER (enrollment_date IS NOT NULL) AS account_eltv
FROM orgs
WHERE signup_date IS NOT NULL AND signup_channel IS NOT NULL
GROUP BY 1, 2
