-- Daily payments, volume and payers per method.
-- uses: method_payments
SELECT date, method, count(*) AS payment_count, sum(amount)::DECIMAL(18, 2) AS gmv,
       count(DISTINCT org_id) AS organizations
FROM method_payments
GROUP BY ALL
