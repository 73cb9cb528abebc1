-- Whether each history row is kept, and if not, why.
SELECT history_id, org_id, reason IS NULL AS kept, reason
FROM (
    SELECT history_id, org_id,
           CASE WHEN coalesce(contains(lower(entry_point), 'sandbox'), true) THEN 'entry_point'
                WHEN list_contains(tags, 'internal') THEN 'internal'
                WHEN billing_suspended THEN 'suspended'
                WHEN regexp_matches(lower(concat(email, ' ', contact_email)), 'testaccount|@staff\.example')
                    THEN 'email'
           END AS reason
    FROM plan_history LEFT JOIN orgs USING (org_id)
)
