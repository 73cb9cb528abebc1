-- Every paying tier with every calendar period.
-- uses: calendar_periods, paying_tiers
SELECT * FROM calendar_periods, paying_tiers
