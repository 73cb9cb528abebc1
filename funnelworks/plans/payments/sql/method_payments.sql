-- One row per amount above 1, with its method.
SELECT payment_date AS date, org_id, method, amount
FROM (
    SELECT payment_date, org_id, unnest(['Credit Card', 'Instapay', 'ACH']) AS method,
           unnest([card_amount, instant_amount, ach_amount]) AS amount
    FROM payments
)
WHERE amount > 1 AND payment_date IS NOT NULL
