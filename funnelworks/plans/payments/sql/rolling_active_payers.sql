-- Active, new and lapsed organizations per method and day.
-- uses: method_payments, calendar_days
WITH standing AS (
    SELECT d.date, method, org_id, min(p.date) AS first_use, d.date - max(p.date) AS idle_days
    FROM calendar_days d JOIN method_payments p ON p.date <= d.date
    GROUP BY d.date, method, org_id
),
grid AS (SELECT date, unnest(['Credit Card', 'Instapay', 'ACH']) AS method FROM calendar_days)
SELECT date, method, count(org_id) FILTER (idle_days < 30) AS active_orgs,
       count(org_id) FILTER (first_use = date) AS new_orgs, count(org_id) FILTER (idle_days = 30) AS lapsed_orgs
FROM grid LEFT JOIN standing USING (date, method)
GROUP BY date, method
