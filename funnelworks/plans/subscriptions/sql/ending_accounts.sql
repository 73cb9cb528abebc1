-- The running balance of accounts and revenue per tier.
-- uses: gross_metrics, lit_metrics, churn_metrics
SELECT date, tier, accounts AS saas_ending_accounts,
       if(accounts > 0, round(revenue / accounts), 0)::BIGINT AS saas_ending_accounts_asp,
       revenue AS saas_ending_accounts_mrr
FROM (
    SELECT date, tier, gross_saas_enrolled - saas_lit_count - saas_churn_count AS accounts,
           gross_saas_mrr - saas_lit_mrr - saas_churn_mrr AS revenue
    FROM gross_metrics JOIN lit_metrics USING (date, tier, grain) JOIN churn_metrics USING (date, tier, grain)
    WHERE grain = 'total'
)
