-- Subscription starts, one per organization and day.
-- uses: customer_history
SELECT DISTINCT ON (org_id, enrollment_ts::DATE)
       history_id, org_id, enrollment_ts, coalesce(tier, 'legacy') AS tier,
       round(saas + featuresum)::BIGINT AS asp
FROM customer_history
WHERE enrollment = 1 AND enrollment_ts::DATE <= DATE '2025-05-15'
ORDER BY enrollment_ts DESC, history_id DESC
