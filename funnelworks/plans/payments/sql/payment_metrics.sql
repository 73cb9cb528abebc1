-- Paying organizations and volume per method, day with payments and grain.
-- uses: method_payments, grain_units
WITH paid AS (SELECT * FROM method_payments WHERE date <= DATE '2025-05-15'),
days AS (SELECT DISTINCT date, method FROM paid),
periods AS (
    SELECT date, method, grain, date_trunc(unit, date)::DATE AS first_day,
           (date_trunc(unit, date) + length)::DATE - 1 AS last_day
    FROM days, grain_units
    UNION ALL
    SELECT date, method, 'total', DATE '0001-01-01', date FROM days
)
SELECT p.date, p.method, p.grain, count(DISTINCT org_id) AS fin_tech_attached,
       round(sum(amount) FILTER (paid.date <= p.date))::BIGINT AS fin_tech_gmv,
       coalesce(round(fin_tech_gmv / nullif(fin_tech_attached, 0)), 0)::BIGINT AS fin_tech_gmv_per_org
FROM periods p JOIN paid ON paid.method = p.method AND paid.date BETWEEN p.first_day AND p.last_day
GROUP BY p.date, p.method, p.grain
