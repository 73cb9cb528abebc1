-- The history rows of real customers.
-- uses: exclude_accounts
SELECT * FROM plan_history
WHERE org_id IS NOT NULL AND history_id IN (SELECT history_id FROM exclude_accounts WHERE kept)
