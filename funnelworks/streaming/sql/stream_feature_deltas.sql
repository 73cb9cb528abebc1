-- The history rows on which the feature count moved.
SELECT history_id, org_id, ts, featurecount - lag(featurecount, 1, 0) OVER in_order AS count_delta,
       (coalesce(featuresum, 0) - coalesce(lag(featuresum) OVER in_order, 0))::DECIMAL(18, 2) AS fee_delta
FROM plan_history
WHERE org_id IS NOT NULL AND ts IS NOT NULL AND featurecount IS NOT NULL
WINDOW in_order AS (PARTITION BY org_id ORDER BY ts, history_id)
QUALIFY count_delta <> 0
