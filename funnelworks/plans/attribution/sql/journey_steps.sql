-- The numbered steps of each lead's and account's journey.
-- uses: live_touches, latest_enrollment
WITH candidates AS (
    SELECT party_id, kind, org_id, vertical, ts, touch_id, channel, NULL AS subchannel
    FROM crm_parties JOIN live_touches ON lead_id = party_id
    WHERE kind = 'lead'
    UNION ALL
    SELECT party_id, kind, org_id, vertical, ts, touch_id, channel, subchannel
    FROM crm_parties JOIN live_touches ON account_id = party_id LEFT JOIN latest_enrollment USING (account_id)
    WHERE kind = 'account' AND (enrollment_date IS NULL OR ts::DATE <= enrollment_date)
),
firsts AS (
    SELECT DISTINCT ON (party_id, lower(channel), lower(subchannel), time_bucket(INTERVAL 10 MINUTE, ts)) *
    FROM candidates
    WHERE ts IS NOT NULL AND channel IS NOT NULL
    ORDER BY ts, touch_id
)
SELECT party_id AS entity_id, kind, org_id, vertical, ts, touch_id, lower(channel) AS channel,
       row_number() OVER (PARTITION BY party_id ORDER BY ts, touch_id) AS step,
       count(*) OVER (PARTITION BY party_id) AS steps,
       party_id IN (SELECT account_id FROM latest_enrollment) AS won
FROM firsts
