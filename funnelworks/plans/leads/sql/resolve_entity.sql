-- Each live touch with its entity, organization, vertical and pod.
-- uses: live_touches
SELECT t.touch_id, t.entity_id,
       if(t.account_id IS NULL, l.org_id, a.org_id) AS org_id,
       lower(coalesce(a.vertical, l.vertical)) AS vertical,
       lower(coalesce(a.pod, l.pod)) AS pod
FROM live_touches t
LEFT JOIN crm_parties a ON a.party_id = t.account_id
LEFT JOIN crm_parties l ON l.party_id = t.lead_id
WHERE t.entity_id IS NOT NULL
