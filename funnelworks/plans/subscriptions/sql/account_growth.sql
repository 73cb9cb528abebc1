-- Ending accounts against the month's opening balance.
-- uses: ending_accounts, loss_rates
SELECT date, tier, saas_ending_accounts AS accounts, opening_accounts,
       accounts - coalesce(opening_accounts, 0) AS growth
FROM ending_accounts JOIN loss_rates USING (date, tier)
