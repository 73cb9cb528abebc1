-- Starts and revenue net of early exits.
-- uses: gross_metrics, lit_metrics
SELECT date, tier, grain, accounts AS net_saas_enrolled,
       if(accounts > 0, round(revenue / accounts), 0)::BIGINT AS net_saas_asp, revenue AS net_saas_mrr
FROM (
    SELECT date, tier, grain,
           gross_saas_enrolled - saas_lit_count AS accounts, gross_saas_mrr - saas_lit_mrr AS revenue
    FROM gross_metrics JOIN lit_metrics USING (date, tier, grain)
    WHERE grain <> 'total'
)
