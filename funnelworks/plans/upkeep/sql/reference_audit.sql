-- Missing and dangling ids per foreign key.
WITH party_uses AS (
    SELECT 'touches.lead_id' AS reference, lead_id AS id FROM touches
    UNION ALL SELECT 'touches.account_id', account_id FROM touches
    UNION ALL SELECT 'crm_activities.lead_id', lead_id FROM crm_activities
    UNION ALL SELECT 'crm_activities.account_id', account_id FROM crm_activities
    UNION ALL SELECT 'opportunities.account_id', account_id FROM opportunities
),
org_uses AS (
    SELECT 'crm_parties.org_id' AS reference, org_id AS id FROM crm_parties
    UNION ALL SELECT 'crm_activities.org_id', org_id FROM crm_activities
    UNION ALL SELECT 'opportunities.org_id', org_id FROM opportunities
    UNION ALL SELECT 'plan_history.org_id', org_id FROM plan_history
    UNION ALL SELECT 'payments.org_id', org_id FROM payments
),
checked AS (
    SELECT reference, id, id IS NOT NULL AND id NOT IN (SELECT party_id FROM crm_parties) AS dangles
    FROM party_uses
    UNION ALL
    SELECT reference, id::TEXT, id IS NOT NULL AND id NOT IN (SELECT org_id FROM orgs) FROM org_uses
),
foreign_keys AS (
    SELECT unnest([
        'touches.lead_id', 'touches.account_id', 'crm_activities.lead_id', 'crm_activities.account_id',
        'opportunities.account_id', 'crm_parties.org_id', 'crm_activities.org_id', 'opportunities.org_id',
        'plan_history.org_id', 'payments.org_id'
    ]) AS reference
)
SELECT reference, count(dangles) AS total_rows, count(dangles) - count(id) AS null_rows,
       count(*) FILTER (dangles) AS orphan_rows, count(DISTINCT id) FILTER (dangles) AS orphan_ids
FROM foreign_keys LEFT JOIN checked USING (reference)
GROUP BY reference
