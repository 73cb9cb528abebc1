-- Monthly churn and early-exit percentages per tier.
-- uses: gross_metrics, lit_metrics, churn_metrics, ending_accounts
WITH months AS (
    SELECT *
    FROM gross_metrics JOIN lit_metrics USING (date, tier, grain) JOIN churn_metrics USING (date, tier, grain)
    WHERE grain = 'monthly'
)
SELECT m.date, m.tier, e.saas_ending_accounts AS opening_accounts,
       if(opening_accounts = 0, 0, round(100 * saas_churn_count / opening_accounts))::BIGINT
           AS saas_churn_percentage,
       if(gross_saas_enrolled = 0, 0, round(100 * saas_lit_count / gross_saas_enrolled))::BIGINT
           AS saas_lit_percentage
FROM months m
LEFT JOIN ending_accounts e ON e.tier = m.tier AND e.date = date_trunc('month', m.date)::DATE - 1
