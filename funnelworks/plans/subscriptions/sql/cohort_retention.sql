-- The share of each monthly cohort that is still subscribed.
-- uses: match_exits, calendar_months
WITH lives AS (
    SELECT enrollment_id, tier, date_trunc('month', enrollment_ts)::DATE AS cohort_month,
           date_trunc('month', min(exit_ts)) AS ended
    FROM match_exits
    WHERE enrollment_ts >= DATE '2023-01-01'
    GROUP BY enrollment_id, tier, enrollment_ts
)
SELECT cohort_month, tier, date_diff('month', cohort_month, month)::INT AS months_since,
       count(*) AS cohort_size, count(*) FILTER (ended IS NULL OR ended > month) AS retained,
       retained / cohort_size AS retention
FROM lives JOIN calendar_months ON month >= cohort_month
GROUP BY cohort_month, tier, month
