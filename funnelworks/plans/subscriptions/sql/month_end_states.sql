-- Every organization's latest history row at each month end, from the month before the calendar.
-- uses: calendar_months
SELECT DISTINCT ON (org_id, month)
       org_id, month, history_id, coalesce(tier, 'legacy') AS tier,
       coalesce(saas, 0) + coalesce(featuresum, 0) AS revenue
FROM plan_history
JOIN (SELECT month FROM calendar_months UNION SELECT DATE '2022-12-01') ON ts < month + INTERVAL 1 MONTH
WHERE org_id IS NOT NULL
ORDER BY ts DESC, history_id DESC
