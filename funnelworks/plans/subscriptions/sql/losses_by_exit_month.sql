-- Cancellations and lost revenue by month of exit.
-- uses: match_exits
SELECT date_trunc('month', exit_ts)::DATE AS month, tier, count(*) AS exits,
       sum(lit)::BIGINT AS lit_count, sum(churn)::BIGINT AS churn_count, sum(previous_asp)::BIGINT AS lost_mrr,
       avg(exit_ts::DATE - enrollment_ts::DATE) AS mean_days
FROM match_exits
WHERE exit_ts IS NOT NULL
GROUP BY ALL
