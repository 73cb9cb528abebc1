-- Cancellations with the tier and fees of the row before.
-- uses: customer_history
WITH paired AS (
    SELECT DISTINCT ON (x.history_id)
           x.*, b.tier AS tier_before,
           coalesce(round(b.saas), 0)::BIGINT AS previous_saas,
           coalesce(round(b.featuresum), 0)::BIGINT AS previous_featuresum
    FROM customer_history x
    LEFT JOIN customer_history b
           ON b.org_id = x.org_id AND (b.ts < x.ts OR b.ts = x.ts AND b.history_id < x.history_id)
    WHERE x.movetofree = 1 AND lower(x.entry_point) = 'cancellation' AND x.ts::DATE <= DATE '2025-05-15'
    ORDER BY b.ts DESC, b.history_id DESC
)
SELECT history_id, org_id, ts, last_enrollment_ts, last_exit_ts, coalesce(tier, 'legacy') AS tier,
       coalesce(tier_before, 'null') AS previous_tier, previous_saas, previous_featuresum,
       previous_saas + previous_featuresum AS previous_asp, lit, churn
FROM paired
