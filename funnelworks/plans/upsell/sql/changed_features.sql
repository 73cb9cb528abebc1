-- The paid features that changed at each history row, with count deltas.
-- uses: feature_flags
WITH steps AS (
    SELECT history_id, org_id, featurecount,
           if(org_id IS NULL, NULL, lag(history_id) OVER (PARTITION BY org_id ORDER BY ts NULLS LAST, history_id))
               AS earlier_id
    FROM plan_history
),
differences AS (
    SELECT s.history_id, string_agg(later.feature, ',' ORDER BY later.place) AS names, count(*)::INT AS paid
    FROM steps s
    JOIN feature_flags later ON later.history_id = s.history_id
    JOIN feature_flags earlier ON earlier.history_id = s.earlier_id AND earlier.feature = later.feature
    WHERE later.flag NOT IN ('free', earlier.flag) AND later.feature <> 'sms_number'
    GROUP BY s.history_id
)
SELECT s.history_id, s.org_id, coalesce(d.names, '') AS changed,
       s.featurecount - if(s.earlier_id IS NULL, 0, earlier.featurecount) AS count_delta,
       coalesce(d.paid, 0) AS paid_delta, abs(count_delta) - paid_delta AS free_delta
FROM steps s
LEFT JOIN differences d ON d.history_id = s.history_id
LEFT JOIN plan_history earlier ON earlier.history_id = s.earlier_id
