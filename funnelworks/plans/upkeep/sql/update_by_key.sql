-- The touches, with those of deleted accounts deleted too.
SELECT * REPLACE (
    if(account_id IN (SELECT party_id FROM crm_parties WHERE kind = 'account' AND is_deleted), true, is_deleted)
        AS is_deleted
)
FROM touches
