-- The tiers that subscription reports list.
SELECT coalesce(tier, 'legacy') AS tier FROM plan_history
EXCEPT
SELECT unnest(['free', 'trial', 'partner'])
