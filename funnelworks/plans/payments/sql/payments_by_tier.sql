-- Monthly payments by the tier held on the day of payment.
-- uses: method_payments
WITH placed AS (
    SELECT p.*,
           (SELECT coalesce(h.tier, 'legacy') FROM plan_history h
            WHERE h.org_id = p.org_id AND h.ts::DATE <= p.date
            ORDER BY h.ts DESC, h.history_id DESC LIMIT 1) AS tier
    FROM method_payments p
)
SELECT date_trunc('month', date)::DATE AS month, coalesce(tier, 'unknown') AS tier, method,
       count(*) AS payment_count, count(DISTINCT org_id) AS organizations, sum(amount)::DECIMAL(18, 2) AS gmv
FROM placed
GROUP BY 1, 2, 3
