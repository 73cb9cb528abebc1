-- Each account's latest closed deal that sold a subscription.
SELECT DISTINCT ON (account_id) account_id, opportunity_id, close_date AS enrollment_date, amount, pod, loss_type
FROM (SELECT *, unnest(line_items) AS item FROM opportunities)
WHERE record_type = 'Enrollment' AND is_closed AND NOT is_deleted
  AND account_id IS NOT NULL AND close_date IS NOT NULL
  AND NOT item.is_deleted AND NOT item.product_deleted
  AND lower(item.family) NOT IN ('hardware', 'services', 'fees')
ORDER BY close_date DESC, opportunity_id DESC
