-- Each organization's enrollment date in the CRM and in billing.
-- uses: latest_enrollment, clean_enrollments
WITH crm AS (
    SELECT org_id, max(enrollment_date) AS crm_date
    FROM latest_enrollment JOIN crm_parties ON party_id = account_id
    WHERE org_id IS NOT NULL AND enrollment_date <= DATE '2025-05-15'
    GROUP BY org_id
),
billing AS (SELECT org_id, max(enrollment_ts)::DATE AS billing_date FROM clean_enrollments GROUP BY org_id)
SELECT org_id, crm_date, billing_date, (crm_date - billing_date)::INT AS gap_days,
       CASE WHEN crm_date = billing_date THEN 'same_day'
            WHEN crm_date <> billing_date THEN 'different_day'
            WHEN crm_date IS NULL THEN 'billing_only'
            ELSE 'crm_only'
       END AS finding
FROM crm FULL JOIN billing USING (org_id)
