-- The KPI report, read off the daily series of each metric.
-- uses: lead_counts, lead_spend, lead_efficiency, payment_metrics, grain_units
-- uses: gross_metrics, net_metrics, lit_metrics, churn_metrics, ending_accounts, loss_rates
WITH by_category AS (
    SELECT date, category, grain, COLUMNS('lead_|ffc')::DOUBLE
    FROM lead_counts NATURAL JOIN lead_spend NATURAL JOIN lead_efficiency
),
by_tier AS (
    SELECT date, tier AS category, grain, COLUMNS('saas_')::DOUBLE
    FROM gross_metrics NATURAL JOIN net_metrics NATURAL JOIN lit_metrics NATURAL JOIN churn_metrics
         NATURAL JOIN ending_accounts NATURAL JOIN loss_rates
),
by_method AS (SELECT date, method AS category, grain, COLUMNS('fin_tech_')::DOUBLE FROM payment_metrics),
metrics AS (
    FROM by_category UNPIVOT INCLUDE NULLS (value FOR type IN (COLUMNS('lead_|ffc')))
    UNION ALL
    FROM by_tier UNPIVOT INCLUDE NULLS (value FOR type IN (COLUMNS('saas_')))
    UNION ALL
    FROM by_method UNPIVOT INCLUDE NULLS (value FOR type IN (COLUMNS('fin_tech_')))
)
SELECT date, type, category,
       max(value) FILTER (grain = 'daily') AS daily,
       max(value) FILTER (grain = 'weekly') AS weekly,
       max(value) FILTER (grain = 'monthly') AS monthly,
       max(value) FILTER (grain = 'quarterly') AS quarterly,
       max(value) FILTER (grain = 'annually') AS annually
FROM metrics
WHERE date = DATE '2025-05-15'
GROUP BY ALL
