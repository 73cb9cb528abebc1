-- Each unbroken stretch of an organization on one plan.
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY ts, history_id) AS place,
           place - row_number() OVER (PARTITION BY org_id, plan_id ORDER BY ts, history_id) AS island
    FROM plan_history
    WHERE org_id IS NOT NULL AND ts IS NOT NULL
)
SELECT org_id, (row_number() OVER in_order)::INT AS version, plan_id, min(ts) AS valid_from,
       lead(min(ts)) OVER in_order AS valid_to, count(*) AS history_rows
FROM islands
GROUP BY org_id, plan_id, island
WINDOW in_order AS (PARTITION BY org_id ORDER BY min(place))
