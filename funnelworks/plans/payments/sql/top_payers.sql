-- The ten largest payers per quarter and vertical.
-- uses: method_payments
WITH volumes AS (
    SELECT date_trunc('quarter', date)::DATE AS quarter, coalesce(lower(vertical), 'unknown') AS vertical,
           org_id, sum(amount)::DECIMAL(18, 2) AS gmv
    FROM method_payments LEFT JOIN orgs USING (org_id)
    WHERE org_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT quarter, vertical,
       (row_number() OVER (PARTITION BY quarter, vertical ORDER BY gmv DESC, org_id))::INT AS position,
       org_id, gmv, gmv / sum(gmv) OVER (PARTITION BY quarter, vertical) AS share
FROM volumes
QUALIFY position <= 10
